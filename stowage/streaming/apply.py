"""Apply a request log as a stream, exactly once per request and in the order of seq.

The log is read with Structured Streaming's file source.  Each micro-batch
goes through ``foreachBatch``:

1. rows sharing a seq are one request, and requests that an earlier batch has
   answered are dropped;
2. the batch is applied with the same DataFrame operators as the batch jobs,
   starting from the newest state that holds no later request.  Requests that
   were applied after that state are applied again with the batch's own, so
   the result doesn't depend on the order in which files arrive;
3. the new requests, the rows that changed and the statuses are written under
   the batch id, then an empty file commits the batch.

Only the part of the inventory that a batch's requests can touch is replayed, so
a small batch costs one filtered scan of the tables and writes few rows (see
:mod:`stowage.streaming.state`).

A batch that failed half way is run again by Spark with the same id and rows;
it starts from the same committed state and overwrites its own partial output,
so no request is lost or reported twice.  Files in order cost one pass each; a
late file costs another pass over the requests that follow its first one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.inventory import Inventory
from stowage.operators.mutations import unique_by_key
from stowage.schema import LOG_SCHEMAS, SNAPSHOT_KEYS
from stowage.session import Stager
from stowage.streaming.state import Commit, StateTables, touched


def read_log_stream(spark: SparkSession, folder: str, log_name: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """The log in ``folder`` as a stream: files named ``<log_name>*.parquet``, or folders of part files so named."""
    reader = spark.readStream.schema(LOG_SCHEMAS[log_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{log_name}*.parquet")


class StreamApplier:
    """Keeps the state tables of one stream under ``out_dir``.

    ``apply_log(inventory, requests, stage)`` returns (outcomes, inventory);
    it reads the tables ``used`` and changes ``tables``.
    """

    def __init__(self, spark: SparkSession, snapshot_folder: str, out_dir: str,
                 apply_log: Callable, used: list[str], tables: list[str], columns: list[str]):
        self.spark = spark
        self.out_dir = out_dir
        self.state = StateTables(spark, snapshot_folder, out_dir)
        self.apply_log = apply_log
        self.used = used
        self.tables = tables
        self.columns = columns

    def _touched(self, commit: Commit, requests: DataFrame, stage: Stager) -> Inventory:
        """What ``requests`` can read or change of the inventory after ``commit``."""
        tables = touched(self.state.inventory(commit), requests).tables()
        return Inventory.from_tables({
            name: stage(unique_by_key(table, SNAPSHOT_KEYS[name]), name) if name in self.used else table
            for name, table in tables.items()})

    def _later(self, commits: list[Commit], low: int) -> tuple[Commit, DataFrame | None]:
        """The newest state before ``low``, and the requests applied since then."""
        base = [c for c in commits if c.high < low][-1]
        paths = [f"{self.out_dir}/requests/batch={c.batch}" for c in commits if c.batch > base.batch and c.state == c.batch]
        return base, self.spark.read.parquet(*paths) if paths else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        commits = self.state.commits()
        last = commits[-1]
        if last.batch >= batch_id:
            return
        stage = Stager(self.spark, f"{self.out_dir}/work/batch={batch_id}")
        new = stage(batch.dropDuplicates(["seq"]), "arrived")
        span = F.min("seq").alias("low"), F.max("seq").alias("high")
        seqs = new.agg(*span).first()
        if seqs.low is not None and seqs.low <= last.high:
            _, later = self._later(commits, seqs.low)
            new = stage(new.join(later.select("seq"), "seq", "left_anti"), "unanswered")
            seqs = new.agg(*span).first()
        if seqs.low is None:
            self.state.commit(last._replace(batch=batch_id))
            return
        new.write.mode("overwrite").parquet(f"{self.out_dir}/requests/batch={batch_id}")
        base, later = self._later(commits, seqs.low)
        requests = new if later is None else stage(new.unionByName(later), "requests")
        before = self._touched(base, requests, stage)
        outcomes, after = self.apply_log(before, requests, stage)
        self.state.write_changes(batch_id, before, after, self.tables)
        outcomes.select(*self.columns).write.mode("overwrite").parquet(f"{self.out_dir}/statuses/batch={batch_id}")
        self.state.commit(Commit(batch_id, max(last.high, seqs.high), batch_id, base.state))
        self.state.compact(self.tables)

    def statuses(self) -> DataFrame:
        """One row per request: its status by the last batch that applied it."""
        paths = [f"{self.out_dir}/statuses/batch={c.batch}" for c in self.state.commits() if c.batch >= 0 and c.state == c.batch]
        if not paths:
            return self.spark.createDataFrame([], "seq bigint, status string")
        answers = self.spark.read.option("basePath", f"{self.out_dir}/statuses").parquet(*paths)
        others = [c for c in self.columns if c != "seq"]
        return answers.groupBy("seq").agg(F.max(F.struct("batch", *others)).alias("last")).select(
            "seq", *[F.col(f"last.{c}").alias(c) for c in others])


def run_stream(spark: SparkSession, log_folder: str, log_name: str, applier: StreamApplier,
               files_per_batch: int | None = None) -> DataFrame:
    """Process everything the log folder holds now, then stop; returns all statuses.

    Calling it again with the same ``applier.out_dir`` resumes from the
    stream checkpoint and picks up only files that arrived since.
    """
    query = (read_log_stream(spark, log_folder, log_name, files_per_batch).writeStream
             .foreachBatch(applier)
             .option("checkpointLocation", f"{applier.out_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return applier.statuses()
