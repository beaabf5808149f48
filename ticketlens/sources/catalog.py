"""Publishing models: session views, documented Parquet tables and their descriptions.

Tables are external Parquet tables under a caller-chosen location, registered in a
database per layer. Every run writes a snapshot folder of its own and then points
the table to it. A query that has begun keeps reading the snapshot it began with,
and a run that stops half-way leaves the table as it was. Older snapshots stay until
the owner of the storage removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticketlens.docs import COLUMN_DOCS, TABLE_DOCS


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a model as a session view without storing rows."""
    df.createOrReplaceTempView(name)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def publish_table(
    df: DataFrame,
    database: str,
    name: str,
    path: str,
    doc: str | None = None,
    column_docs: dict[str, str] | None = None,
    row_counts: dict[str, int] | None = None,
) -> DataFrame:
    """Replace the rows of table ``database.name`` by a new snapshot below ``path`` and store its descriptions.

    The number of rows is taken while they are written and added to ``row_counts``, if given.
    """
    spark = df.sparkSession
    docs = COLUMN_DOCS if column_docs is None else column_docs
    documented = df
    for c in df.columns:
        if c in docs:
            documented = documented.withMetadata(c, {"comment": docs[c]})
    snapshot = f"{path}/snapshot-{uuid.uuid4().hex}"
    written = Observation()
    documented.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(snapshot)
    if row_counts is not None:
        row_counts[name] = written.get["rows"]

    table = f"{database}.{name}"
    # A table with the same columns only moves to the new files; readers never find it missing.
    same = spark.catalog.tableExists(table) and spark.table(table).schema.simpleString() == documented.schema.simpleString()
    if same:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{_sql_text(snapshot)}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=snapshot, source="parquet", schema=documented.schema)
    text = doc if doc is not None else TABLE_DOCS.get(name)
    if text:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = '{_sql_text(text)}')")
    return spark.table(table)


def list_docs(spark: SparkSession, databases: list[str]) -> DataFrame:
    """Stored description of every table (column_name NULL) and column in ``databases``.

    Reads catalog metadata only: one row per table and column, never data rows.
    """
    rows = []
    for db in databases:
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            rows.append((db, t.name, None, t.description))
            for c in spark.catalog.listColumns(f"{db}.{t.name}"):
                rows.append((db, t.name, c.name, c.description))
    schema = "database string, table_name string, column_name string, description string"
    return spark.createDataFrame(rows, schema).orderBy("database", "table_name", F.asc_nulls_first("column_name"))
