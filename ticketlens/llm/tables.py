"""Intermediate tables that cut the lineage of corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.session import new_work_dir

_made: list[str] = []


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below ``spark.checkpoint.dir``, which every executor can reach."""
    folder = new_work_dir(spark, purpose)
    _made.append(folder)
    return folder


def written(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to a new shared folder once and read it back, so that lost executors recompute nothing before it.

    Writing and reading hold a row group in memory. Where rows are megabytes long,
    ``rows_at_once`` limits how many are in one.
    """
    spark = df.sparkSession
    folder = shared_folder(spark, purpose)
    options = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def qualified(spark: SparkSession, folder: str) -> str:
    """The URI of a folder as Spark understands it, for libraries that would look on the local disk."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return "file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri


def clear_tables(spark: SparkSession) -> None:
    """Delete the intermediate folders that this process made. Results that still read them must be saved first."""
    jvm = spark.sparkContext._jvm
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
