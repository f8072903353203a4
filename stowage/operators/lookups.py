"""Record lookups by id, for every id a request log names.

Each lookup takes the distinct ids first (combined map-side, so a hot id is
one row before any shuffle), then left-joins the entity table.  An id that
is not stored gets ``found = false`` and nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(ids: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """(key, found, <other columns of table>) for each distinct non-null id."""
    wanted = ids.select(key).where(F.col(key).isNotNull()).distinct()
    attrs = [c for c in table.columns if c != key]
    stored = table.select(key, *attrs, F.lit(True).alias("_hit"))
    return wanted.join(stored, key, "left").select(
        key, F.coalesce("_hit", F.lit(False)).alias("found"), *attrs)


def lookup_files(place_requests: DataFrame, files: DataFrame) -> DataFrame:
    """Stored record of every file the placement log names."""
    return lookup(place_requests, "file_id", files.select("file_id", "file_type", "size"))


def lookup_disks(place_requests: DataFrame, disks: DataFrame) -> DataFrame:
    """Stored record, with stored free space, of every disk the placement log names."""
    return lookup(place_requests, "disk_id", disks.select("disk_id", "company", "speed", "free_space", "cost"))


def lookup_rams(link_requests: DataFrame, rams: DataFrame) -> DataFrame:
    """Stored record of every RAM module the link log names."""
    return lookup(link_requests, "ram_id", rams.select("ram_id", "company", "size"))
