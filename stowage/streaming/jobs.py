"""Stream jobs over a folder holding the snapshot tables and the request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators import admission, mutations
from stowage.session import new_work_dir
from stowage.streaming.apply import StreamApplier, run_stream

_STATUS = ["seq", "status"]
_FILES = ["stored_files", "disks", "file_placements"]
_LINKS = ["ram_modules", "disks", "ram_attachments"]


def _place(inv, requests, stage):
    return admission.apply_place_log(inv, requests, None, stage)


def _files(inv, requests, stage):
    return mutations.apply_file_log(inv, requests)


def _links(inv, requests, stage):
    return mutations.apply_link_log(inv, requests)


def stream_place_requests(spark: SparkSession, folder: str, out_dir: str | None = None,
                          log_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Apply the placement log as it arrives, keeping placements and free space current."""
    out = out_dir or new_work_dir(spark, "stream-place")
    applier = StreamApplier(spark, folder, out, _place, _FILES, ["disks", "file_placements"], _STATUS)
    return run_stream(spark, log_folder or folder, "place_requests", applier, files_per_batch)


def stream_file_requests(spark: SparkSession, folder: str, out_dir: str | None = None,
                         log_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Apply the file insert and delete log as it arrives."""
    out = out_dir or new_work_dir(spark, "stream-file")
    applier = StreamApplier(spark, folder, out, _files, _FILES, _FILES, _STATUS)
    return run_stream(spark, log_folder or folder, "file_requests", applier, files_per_batch)


def stream_link_requests(spark: SparkSession, folder: str, out_dir: str | None = None,
                         log_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Apply the RAM attach and detach log as it arrives."""
    out = out_dir or new_work_dir(spark, "stream-link")
    applier = StreamApplier(spark, folder, out, _links, _LINKS, ["ram_attachments"], _STATUS)
    return run_stream(spark, log_folder or folder, "link_requests", applier, files_per_batch)
