"""Session-level helpers: shared work folders and local sessions for tests.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage (HDFS, S3, ...); a folder is only invented for a local master.

Tables, landed exports, refreshes and streams that later runs replace or continue
live below the folder named by ``spark.ticketlens.home``. Without that setting each
run starts anew in a work folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


HOME_SETTING = "spark.ticketlens.home"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. If unset, a local master gets a new one and a cluster an error."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ticketlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a work folder of its own and read it back.

    Later steps then read these files, however often they need the rows, and so does
    a lost executor's work.
    """
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def home(spark: SparkSession) -> str | None:
    """The folder of everything that outlives a run, or None if the session names none."""
    folder = spark.conf.get(HOME_SETTING, None)
    return folder.rstrip("/") if folder else None


def lasting_dir(spark: SparkSession, purpose: str) -> str:
    """The folder for ``purpose`` that the next run finds again; a new one where the session names no home."""
    folder = home(spark)
    return f"{folder}/{purpose}" if folder else new_work_dir(spark, purpose)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and benchmarks: AQE on, UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ticketlens")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark
