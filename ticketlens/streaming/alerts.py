"""Alerts for tickets that pass the SLA target while still open, kept up to date by a stream.

Every micro-batch adds its ticket versions to a log and then looks again at the
tickets that it touched, all their logged versions included. A version that
arrives late can therefore move, add or withdraw an alert. Only rows of touched
tickets are written. Whether an alert is due yet depends on the newest load stamp
alone, so that is decided when alerts are read, and an alert becomes due without
news of its ticket.

The rows of a batch stand in a folder named for it, which a replay after a stop
overwrites with the same rows; readers see committed batches only.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.operators import staging
from ticketlens.operators.history import SLA_TARGET_DAYS, TICKET_HISTORY_SQL
from ticketlens.plans.incremental import StateStore

VERSIONS = (
    "ticket_id string, source_load_timestamp timestamp_ntz, ticket_date date, resolution_days int, agent_id bigint, "
    "request_category string"
)
ALERTS = (
    "ticket_id string, alerted_at timestamp_ntz, agent_id bigint, request_category string, ticket_date date, "
    "still_open boolean"
)


def first_overdue(versions: DataFrame) -> DataFrame:
    """When each ticket was first overdue, with the columns of that version; alerted_at is NULL if it never is.

    A version is overdue from midnight after the last day of the SLA target, or from
    its load if that is later, unless the next version has replaced it by then.
    """
    stamp = F.col("source_load_timestamp")
    following = F.lead(stamp).over(Window.partitionBy("ticket_id").orderBy(stamp))
    deadline = F.date_add("ticket_date", SLA_TARGET_DAYS + 1).cast("timestamp_ntz")
    is_open = F.col("resolution_days").isNull()
    periods = versions.dropDuplicates(["ticket_id", "source_load_timestamp"]).select(
        "*", following.alias("valid_to"), F.greatest(deadline, stamp).alias("alerted_at")
    )
    overdue = is_open & F.col("ticket_date").isNotNull() & (
        F.col("valid_to").isNull() | (F.col("alerted_at") < F.col("valid_to"))
    )
    alert = F.struct("alerted_at", "agent_id", "request_category", "ticket_date")
    return periods.groupBy("ticket_id").agg(
        F.min(F.when(overdue, alert)).alias("alert"), F.max(F.when(F.col("valid_to").isNull(), is_open)).alias("still_open")
    ).select("ticket_id", "alert.*", "still_open")


@dataclass(frozen=True)
class AlertTable:
    """The logs and commits of one alert stream below ``root``."""

    root: str

    @property
    def commits(self) -> StateStore:
        return StateStore(self.root)

    def write(self, name: str, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def read(self, spark: SparkSession, name: str, schema: str, last_batch: int) -> DataFrame:
        log = spark.read.schema(f"{schema}, batch int").parquet(f"{self.root}/{name}")
        return log.filter(F.col("batch") <= last_batch)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch of staged ticket rows and renew the alerts of its tickets."""
        spark = rows.sparkSession
        self.write("versions", batch_id, rows)
        versions = self.read(spark, "versions", VERSIONS, batch_id)
        added = versions.filter(F.col("batch") == batch_id)
        touched = added.select("ticket_id").distinct()
        self.write("alerts", batch_id, first_overdue(versions.drop("batch").join(touched, "ticket_id", "left_semi")))
        # Rows without a ticket id count here as well: they tell how far the loads have come.
        newest = added.agg(F.max("source_load_timestamp")).first()[0]
        before = self.commits.last_committed(spark)
        known = [t for t in (newest, before and _time(before[1])) if t]
        self.commits.commit(spark, batch_id, {"newest": max(known).isoformat() if known else None})

    def due(self, spark: SparkSession) -> DataFrame:
        """The alerts that are due by the newest load stamp, one row per ticket."""
        last = self.commits.last_committed(spark)
        if last is None:
            return spark.createDataFrame([], ALERTS)
        latest = F.row_number().over(Window.partitionBy("ticket_id").orderBy(F.desc("batch")))
        alerts = self.read(spark, "alerts", ALERTS, last[0]).withColumn("_age", latest).filter("_age = 1")
        return alerts.filter(F.col("alerted_at") <= F.lit(_time(last[1])).cast("timestamp_ntz")).drop("_age", "batch")


def _time(record: dict) -> dt.datetime | None:
    return dt.datetime.fromisoformat(record["newest"]) if record["newest"] else None


def start_alert_stream(raw_stream: DataFrame, table: AlertTable, available_now: bool = True):
    """Start the query that keeps ``table`` up to date with the raw ticket rows; returns it."""
    staged = staging.stage_tickets(raw_stream).select(*[c.split()[0] for c in VERSIONS.split(", ")])
    writer = staged.writeStream.foreachBatch(table.apply).option("checkpointLocation", f"{table.root}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# Reference SQL (DuckDB), over the staged models.
OVERDUE_ALERTS_SQL = f"""
WITH history AS ({TICKET_HISTORY_SQL}),
moments AS (
  SELECT *, greatest(valid_from, (ticket_date + 4)::TIMESTAMP) AS alerted_at
  FROM history WHERE resolution_days IS NULL AND ticket_date IS NOT NULL
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY alerted_at) AS place
  FROM moments
  WHERE (valid_to IS NULL OR alerted_at < valid_to)
    AND alerted_at <= (SELECT max(source_load_timestamp) FROM stg_tickets)
)
SELECT f.ticket_id, f.alerted_at, f.agent_id, f.request_category, f.ticket_date, c.resolution_days IS NULL AS still_open
FROM firsts f JOIN history c ON c.ticket_id = f.ticket_id AND c.is_current
WHERE f.place = 1
"""
