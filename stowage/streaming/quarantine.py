"""Screen the six request logs as they arrive; divert rule breakers to a quarantine.

Insert rows of the file, disk and RAM logs, and every pair row, get the first
broken null or range rule (pair rows: the whole file half before the disk
half).  Placement and link rows get the first null id.  Delete rows and
``requested_at`` are never checked.

Each log is its own stream with its own checkpoint.  Every micro-batch
writes its quarantined rows and its passed rows under the batch id, after
dropping requests an earlier batch already screened, so a restart neither
loses nor repeats a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.rules import DISK_RULES, FILE_RULES, RAM_RULES, first_broken_rule, first_null_rule
from stowage.operators.checks import pair_rule
from stowage.schema import LOG_SCHEMAS
from stowage.session import new_work_dir, path_exists, touch
from stowage.streaming.apply import read_log_stream

MARKER = "_COMMITTED"

INSERT_RULES = {"file_requests": FILE_RULES, "disk_requests": DISK_RULES, "ram_requests": RAM_RULES}
ID_COLUMNS = {"place_requests": ["file_id", "disk_id"], "link_requests": ["ram_id", "disk_id"]}


def request_rule(log_name: str) -> Column:
    """The first broken rule of a row of ``log_name``, null when it passes."""
    if log_name in INSERT_RULES:
        return F.when(F.col("action") == "insert", first_broken_rule(INSERT_RULES[log_name]))
    if log_name == "pair_requests":
        return pair_rule()
    return first_null_rule(ID_COLUMNS[log_name])


def _committed_batches(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


class Screen:
    def __init__(self, spark: SparkSession, log_name: str, out_dir: str):
        self.spark = spark
        self.log_name = log_name
        self.out_dir = out_dir

    def _seen(self, batch_id: int, low: int) -> DataFrame | None:
        root = f"{self.out_dir}/screened/log_name={self.log_name}"
        done = [b for b in _committed_batches(self.spark, root) if b < batch_id]
        if not done:
            return None
        return self.spark.read.parquet(*[f"{root}/batch={b}" for b in done]).where(
            F.col("seq") >= low).select("seq")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        root = f"{self.out_dir}/screened/log_name={self.log_name}/batch={batch_id}"
        if path_exists(self.spark, f"{root}/{MARKER}"):
            return
        rows = batch.dropDuplicates(["seq"])
        low = rows.agg(F.min("seq")).first()[0]
        if low is None:
            return
        seen = self._seen(batch_id, low)
        if seen is not None:
            rows = rows.join(seen, "seq", "left_anti")
        judged = rows.withColumn("_rule", request_rule(self.log_name))
        judged.write.mode("overwrite").parquet(f"{self.out_dir}/work/{self.log_name}/batch={batch_id}")
        judged = self.spark.read.parquet(f"{self.out_dir}/work/{self.log_name}/batch={batch_id}")
        bad = f"{self.out_dir}/quarantine/log_name={self.log_name}/batch={batch_id}"
        good = f"{self.out_dir}/passed/log_name={self.log_name}/batch={batch_id}"
        judged.where(F.col("_rule").isNotNull()).select(
            "seq", F.col("_rule").alias("rule"), *[c for c in LOG_SCHEMAS[self.log_name].fieldNames() if c != "seq"]
        ).write.mode("overwrite").parquet(bad)
        judged.where(F.col("_rule").isNull()).drop("_rule").write.mode("overwrite").parquet(good)
        judged.select("seq").write.mode("overwrite").parquet(root)
        touch(self.spark, f"{root}/{MARKER}")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """(log_name, seq, rule) of every quarantined request."""
    parts = []
    for log_name in LOG_SCHEMAS:
        screened = f"{out_dir}/screened/log_name={log_name}"
        done = _committed_batches(spark, screened)
        paths = [f"{out_dir}/quarantine/log_name={log_name}/batch={b}" for b in done]
        if paths:
            parts.append(spark.read.parquet(*paths).select(F.lit(log_name).alias("log_name"), "seq", "rule"))
    if not parts:
        return spark.createDataFrame([], "log_name string, seq bigint, rule string")
    return reduce(DataFrame.unionByName, parts)


def stream_request_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None,
                              log_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Screen all six logs found in ``log_folder`` (default ``folder``) and return the quarantine."""
    out = out_dir or new_work_dir(spark, "stream-quarantine")
    queries = []
    for log_name in LOG_SCHEMAS:
        queries.append(read_log_stream(spark, log_folder or folder, log_name, files_per_batch).writeStream
                       .foreachBatch(Screen(spark, log_name, out))
                       .option("checkpointLocation", f"{out}/checkpoint/{log_name}")
                       .trigger(availableNow=True)
                       .start())
    for q in queries:
        q.awaitTermination()
    return quarantined(spark, out)
