"""Session helpers: the shared work folder and a configured local session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or from the SparkContext's checkpoint
    directory.  Jobs that must survive lost executors write their
    intermediate tables here, never to a machine-local folder.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return str(opt.get()).rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is as shared as it gets.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stowage-"))
        return checkpoint_root(spark)
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir "
        "or call SparkContext.setCheckpointDir before running write jobs")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/stowage/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "stowage") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to mark a finished write)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


class Stager:
    """Materialises intermediate results under one work folder.

    A result used by several outputs is written once and read back, so it
    is computed once and its lineage is cut; the folder is on the shared
    checkpoint storage, so a lost executor never loses it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __call__(self, df, name: str):
        path = f"{self.folder}/stage/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
