"""Source profiling: freshness, landing counts, sync batches, repeats, late and reopened rows.

These read the raw sync rows directly, because they describe how the loader
delivered data rather than what the tickets say.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.calendar import closure_date, month_start

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 72
# Reference time of the freshness grading, wall clock without time zone.
DEFAULT_FRESHNESS_AS_OF = dt.datetime(2025, 1, 4, 12, 0, 0)


def source_freshness(
    sources: dict[str, DataFrame],
    as_of: dt.datetime = DEFAULT_FRESHNESS_AS_OF,
    warn_hours: int = WARN_AFTER_HOURS,
    error_hours: int = ERROR_AFTER_HOURS,
    stamp: str = "_fivetran_synced",
) -> DataFrame:
    """Grade each source by the age of its newest load stamp: pass, warn or error.

    Limits are exclusive (exactly 24 hours passes); an empty source is an error.
    """
    parts = []
    for name, df in sources.items():
        newest = df.agg(F.max(stamp).alias("max_loaded_at"))
        parts.append(newest.select(F.lit(name).alias("source_name"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), F.lit(as_of).cast("timestamp_ntz"))
    out = out.withColumn("age_seconds", age.cast("long"))
    status = (
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(F.col("age_seconds") > error_hours * 3600, F.lit("error"))
        .when(F.col("age_seconds") > warn_hours * 3600, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return out.withColumn("status", status).select("source_name", "max_loaded_at", "age_seconds", "status")


def source_row_counts(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows, distinct non-NULL keys and NULL keys per source (repeats included)."""
    parts = []
    for name, (df, key) in sources.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        )
        parts.append(counts.select(F.lit(name).alias("source_name"), "row_count", "distinct_keys", "null_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sync_batch_summary(raw_tickets: DataFrame) -> DataFrame:
    """Per load stamp: rows landed, NULL ids, distinct, new and updated ids, replayed rows.

    Every part is an aggregation keyed by the stamp (or by the id, then the
    stamp), so exact repeats are combined map-side before any shuffle.
    """
    stamp, ticket = F.col("_fivetran_synced"), F.col("id_ticket")
    landed = raw_tickets.groupBy("_fivetran_synced").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(ticket.isNull()).alias("null_id_rows")
    )
    # Rows of one ticket and stamp are told apart by a hash, which also sees where the NULLs are.
    content = F.xxhash64(*raw_tickets.columns, *[F.col(c).isNull() for c in raw_tickets.columns])
    versions = raw_tickets.select("_fivetran_synced", "id_ticket", content.alias("_content")).distinct()
    distinct_rows = versions.groupBy("_fivetran_synced").agg(
        F.count(F.lit(1)).alias("_distinct_rows")
    )
    ids = (
        raw_tickets.filter(ticket.isNotNull())
        .select("_fivetran_synced", "id_ticket")
        .distinct()
        .groupBy("_fivetran_synced")
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    first_seen = (
        raw_tickets.filter(ticket.isNotNull())
        .groupBy("id_ticket")
        .agg(F.min(stamp).alias("_fivetran_synced"))
        .groupBy("_fivetran_synced")
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    out = (
        landed.join(distinct_rows, "_fivetran_synced", "left")
        .join(ids, "_fivetran_synced", "left")
        .join(first_seen, "_fivetran_synced", "left")
    )
    distinct_ids = F.coalesce(F.col("distinct_ids"), F.lit(0))
    new_ids = F.coalesce(F.col("new_ids"), F.lit(0))
    return out.select(
        "_fivetran_synced",
        "rows",
        "null_id_rows",
        distinct_ids.alias("distinct_ids"),
        new_ids.alias("new_ids"),
        (distinct_ids - new_ids).alias("updated_ids"),
        (F.col("rows") - F.col("_distinct_rows")).alias("repeat_rows"),
    )


def duplicate_sync_rows(raw_tickets: DataFrame) -> DataFrame:
    """Raw rows landed two or more times, identical in every column (NULL equals NULL)."""
    counted = raw_tickets.groupBy(*raw_tickets.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1).select("id_ticket", "_fivetran_synced", "copies")


def late_arrival_profile(stg_tickets: DataFrame, current: DataFrame) -> DataFrame:
    """Per closure month: resolved tickets and how many days after closure the resolution landed."""
    seen = (
        stg_tickets.filter(F.col("ticket_id").isNotNull() & F.col("resolution_days").isNotNull())
        .groupBy("ticket_id")
        .agg(F.min("source_load_timestamp").alias("resolved_seen_at"))
    )
    resolved = current.filter(F.col("resolution_days").isNotNull() & F.col("ticket_date").isNotNull()).select(
        "ticket_id", closure_date(F.col("ticket_date"), F.col("resolution_days")).alias("closure_date")
    )
    joined = resolved.join(seen, "ticket_id")
    lag = F.datediff(F.to_date("resolved_seen_at"), F.col("closure_date"))
    return (
        joined.withColumn("lag_days", lag)
        .groupBy(month_start(F.col("closure_date")).alias("closure_month"))
        .agg(
            F.count(F.lit(1)).alias("resolved_tickets"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.count_if(F.col("lag_days") > 7).alias("late_over_7_days"),
            F.count_if(F.col("lag_days") > 30).alias("late_over_30_days"),
        )
    )


def reopened_tickets(stg_tickets: DataFrame, current: DataFrame) -> DataFrame:
    """Tickets synced as resolved and later synced as open again."""
    keyed = stg_tickets.filter(F.col("ticket_id").isNotNull())
    first_resolved = keyed.groupBy("ticket_id").agg(
        F.min(F.when(F.col("resolution_days").isNotNull(), F.col("source_load_timestamp"))).alias("first_resolved_at")
    ).filter(F.col("first_resolved_at").isNotNull())
    open_rows = keyed.filter(F.col("resolution_days").isNull()).select(
        "ticket_id", F.col("source_load_timestamp").alias("_open_at")
    )
    reopened = (
        open_rows.join(first_resolved, "ticket_id")
        .filter(F.col("_open_at") > F.col("first_resolved_at"))
        .groupBy("ticket_id", "first_resolved_at")
        .agg(F.min("_open_at").alias("reopened_at"))
    )
    now = current.select("ticket_id", F.col("resolution_days").isNull().alias("open_now"))
    return reopened.join(now, "ticket_id", "left").select("ticket_id", "first_resolved_at", "reopened_at", "open_now")


# Reference SQL (DuckDB).
SOURCE_FRESHNESS_SQL = """
SELECT source_name, max_loaded_at, age_seconds,
       CASE WHEN max_loaded_at IS NULL OR age_seconds > 259200 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT source_name, max_loaded_at,
         date_diff('second', max_loaded_at, TIMESTAMP '2025-01-04 12:00:00') AS age_seconds
  FROM (SELECT 'tickets' AS source_name, max(_fivetran_synced) AS max_loaded_at FROM tickets
        UNION ALL SELECT 'agents', max(_fivetran_synced) FROM agents)
)
"""

SOURCE_ROW_COUNTS_SQL = """
SELECT 'tickets' AS source_name, count(*) AS row_count, count(DISTINCT id_ticket) AS distinct_keys,
       count(*) FILTER (WHERE id_ticket IS NULL) AS null_keys FROM tickets
UNION ALL
SELECT 'agents', count(*), count(DISTINCT agent_id), count(*) FILTER (WHERE agent_id IS NULL) FROM agents
"""

SYNC_BATCH_SUMMARY_SQL = """
WITH landed AS (
  SELECT _fivetran_synced, count(*) AS rows, count(*) FILTER (WHERE id_ticket IS NULL) AS null_id_rows,
         count(DISTINCT id_ticket) AS distinct_ids
  FROM tickets GROUP BY _fivetran_synced
), uniq AS (
  SELECT _fivetran_synced, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM tickets) GROUP BY 1
), firsts AS (
  SELECT first_stamp AS _fivetran_synced, count(*) AS new_ids
  FROM (SELECT id_ticket, min(_fivetran_synced) AS first_stamp FROM tickets
        WHERE id_ticket IS NOT NULL GROUP BY id_ticket) GROUP BY 1
)
SELECT l._fivetran_synced, l.rows, l.null_id_rows, l.distinct_ids, coalesce(f.new_ids, 0) AS new_ids,
       l.distinct_ids - coalesce(f.new_ids, 0) AS updated_ids, l.rows - u.distinct_rows AS repeat_rows
FROM landed l JOIN uniq u USING (_fivetran_synced) LEFT JOIN firsts f USING (_fivetran_synced)
"""

DUPLICATE_SYNC_ROWS_SQL = """
SELECT id_ticket, _fivetran_synced, count(*) AS copies FROM tickets
GROUP BY ALL HAVING count(*) > 1
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_trunc('month', closure_date) AS DATE) AS closure_month, count(*) AS resolved_tickets,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 7) AS late_over_7_days,
       count(*) FILTER (WHERE lag_days > 30) AS late_over_30_days
FROM (
  SELECT c.ticket_date + c.resolution_days AS closure_date,
         date_diff('day', c.ticket_date + c.resolution_days, CAST(s.seen AS DATE)) AS lag_days
  FROM current_tickets c
  JOIN (SELECT ticket_id, min(source_load_timestamp) AS seen FROM stg_tickets
        WHERE ticket_id IS NOT NULL AND resolution_days IS NOT NULL GROUP BY ticket_id) s USING (ticket_id)
  WHERE c.resolution_days IS NOT NULL AND c.ticket_date IS NOT NULL
)
GROUP BY 1
"""

REOPENED_TICKETS_SQL = """
SELECT r.ticket_id, r.first_resolved_at, min(o.source_load_timestamp) AS reopened_at,
       c.resolution_days IS NULL AS open_now
FROM (SELECT ticket_id, min(source_load_timestamp) AS first_resolved_at FROM stg_tickets
      WHERE ticket_id IS NOT NULL AND resolution_days IS NOT NULL GROUP BY ticket_id) r
JOIN stg_tickets o ON o.ticket_id = r.ticket_id AND o.resolution_days IS NULL
                  AND o.source_load_timestamp > r.first_resolved_at
LEFT JOIN current_tickets c ON c.ticket_id = r.ticket_id
GROUP BY r.ticket_id, r.first_resolved_at, c.resolution_days IS NULL
"""
