"""Declared schemas of the inventory snapshot and the request logs.

All numbers are 64-bit: ids can exceed 32 bits and ``cost * size`` and its sums
overflow 32-bit integers.  Text is kept byte for byte, never normalised.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Inventory snapshot tables, with their key columns.
STORED_FILES = _struct(("file_id", L), ("file_type", S), ("size", L))
DISKS = _struct(("disk_id", L), ("company", S), ("speed", L), ("free_space", L), ("cost", L))
RAM_MODULES = _struct(("ram_id", L), ("company", S), ("size", L))
FILE_PLACEMENTS = _struct(("file_id", L), ("disk_id", L))
RAM_ATTACHMENTS = _struct(("ram_id", L), ("disk_id", L))

SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "stored_files": STORED_FILES,
    "disks": DISKS,
    "ram_modules": RAM_MODULES,
    "file_placements": FILE_PLACEMENTS,
    "ram_attachments": RAM_ATTACHMENTS,
}

SNAPSHOT_KEYS: dict[str, list[str]] = {
    "stored_files": ["file_id"],
    "disks": ["disk_id"],
    "ram_modules": ["ram_id"],
    "file_placements": ["file_id", "disk_id"],
    "ram_attachments": ["ram_id", "disk_id"],
}

# Request logs: every log has a seq (arrival order, shared by all logs) and a
# client timestamp that is ignored for ordering.
FILE_REQUESTS = _struct(("seq", L), ("action", S), ("file_id", L), ("file_type", S), ("size", L),
                        ("requested_at", TS))
DISK_REQUESTS = _struct(("seq", L), ("action", S), ("disk_id", L), ("company", S), ("speed", L),
                        ("free_space", L), ("cost", L), ("requested_at", TS))
RAM_REQUESTS = _struct(("seq", L), ("action", S), ("ram_id", L), ("company", S), ("size", L),
                       ("requested_at", TS))
PAIR_REQUESTS = _struct(("seq", L), ("file_id", L), ("file_type", S), ("size", L), ("disk_id", L),
                        ("company", S), ("speed", L), ("free_space", L), ("cost", L),
                        ("requested_at", TS))
PLACE_REQUESTS = _struct(("seq", L), ("action", S), ("file_id", L), ("disk_id", L), ("requested_at", TS))
LINK_REQUESTS = _struct(("seq", L), ("action", S), ("ram_id", L), ("disk_id", L), ("requested_at", TS))

LOG_SCHEMAS: dict[str, T.StructType] = {
    "file_requests": FILE_REQUESTS,
    "disk_requests": DISK_REQUESTS,
    "ram_requests": RAM_REQUESTS,
    "pair_requests": PAIR_REQUESTS,
    "place_requests": PLACE_REQUESTS,
    "link_requests": LINK_REQUESTS,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**SNAPSHOT_SCHEMAS, **LOG_SCHEMAS}

# Outcome statuses of a write request, as the inventory API reports them.
OK = "OK"
NOT_EXISTS = "NOT_EXISTS"
ALREADY_EXISTS = "ALREADY_EXISTS"
ERROR = "ERROR"
BAD_PARAMS = "BAD_PARAMS"

OUTCOME_SCHEMA = _struct(("seq", L), ("status", S))
