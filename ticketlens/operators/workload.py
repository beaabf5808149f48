"""How much work agents have open at once, and how much is coming in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.calendar import closure_date

DEFAULT_AS_OF = dt.date(2025, 1, 3)
FORECAST_START = dt.date(2024, 7, 1)
FORECAST_WEEKS = 13
FORECAST_CATEGORIES = ("System", "Hardware", "Login Access", "Software")


def agent_peak_workload(current: DataFrame, agents: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per current agent: the most tickets open at the end of one day up to ``as_of``, the first such day, and those open now.

    A ticket adds one on its opening day and takes one off on its closure day; one that
    is closed by the end of its opening day never counts. The changes of a day are summed
    before the running total, so that a window holds one row per agent and day at most.
    """
    opened = current.filter(
        "agent_id IS NOT NULL AND ticket_date IS NOT NULL AND (resolution_days IS NULL OR resolution_days > 0)"
    )
    closed = closure_date(F.col("ticket_date"), F.col("resolution_days"))
    changes = F.array(
        F.struct(F.col("ticket_date").alias("day"), F.lit(1).alias("change")), F.struct(closed.alias("day"), F.lit(-1).alias("change"))
    )
    daily = (
        opened.select("agent_id", F.inline(changes)).filter(F.col("day") <= F.lit(as_of))
        .groupBy("agent_id", "day").agg(F.sum("change").alias("change"))
    )
    open_tickets = F.sum("change").over(Window.partitionBy("agent_id").orderBy("day"))
    per_agent = daily.withColumn("open", open_tickets).groupBy("agent_id").agg(
        F.max("open").alias("peak"), F.min(F.struct((-F.col("open")).alias("fewer"), "day")).alias("first"), F.max_by("open", "day").alias("now")
    )
    return agents.join(per_agent, "agent_id", "left").select(
        "agent_id",
        F.col("full_name").alias("agent_name"),
        F.coalesce("peak", F.lit(0)).cast("long").alias("peak_open"),
        F.when(F.col("peak") > 0, F.col("first.day")).alias("peak_date"),
        F.coalesce("now", F.lit(0)).cast("long").alias("open_now"),
    )


def intake_forecast(
    current_then: DataFrame,
    start: dt.date = FORECAST_START,
    weeks: int = FORECAST_WEEKS,
    categories: tuple[str, ...] = FORECAST_CATEGORIES,
) -> DataFrame:
    """Tickets expected per category in each of the ``weeks`` from ``start``, a Monday.

    ``current_then`` holds the current tickets as known before ``start``. The forecast is
    flat: the mean weekly intake of as many weeks before. Categories without tickets get 0.
    """
    since = start - dt.timedelta(weeks=weeks)
    recent = current_then.filter(F.col("ticket_date").between(F.lit(since), F.lit(start - dt.timedelta(days=1))))
    means = recent.groupBy("request_category").agg((F.count("*") / F.lit(weeks)).alias("mean"))
    rows = [(start + dt.timedelta(weeks=i), c) for i in range(weeks) for c in categories]
    wanted = current_then.sparkSession.createDataFrame(rows, "week_start date, request_category string")
    return wanted.join(means, "request_category", "left").select(
        "week_start", "request_category", F.coalesce("mean", F.lit(0.0)).alias("predicted_tickets")
    )


# Reference SQL (DuckDB), over the current tickets and agents.
AGENT_PEAK_WORKLOAD_SQL = """
WITH t AS (
  SELECT agent_id, ticket_date AS opened, ticket_date + resolution_days AS closed
  FROM current_tickets WHERE ticket_date <= DATE '2025-01-03'
),
days AS (
  SELECT d.agent_id, d.day, count(*) AS n
  FROM (SELECT DISTINCT agent_id, opened AS day FROM t UNION SELECT DISTINCT agent_id, DATE '2025-01-03' FROM t) d
  JOIN t ON t.agent_id = d.agent_id AND t.opened <= d.day AND (t.closed IS NULL OR t.closed > d.day)
  GROUP BY ALL
)
SELECT a.agent_id, a.full_name AS agent_name, coalesce(max(n), 0)::BIGINT AS peak_open,
       arg_max(day, n * 1000000 - (day - DATE '1900-01-01')) AS peak_date,
       coalesce(max(n) FILTER (WHERE day = DATE '2025-01-03'), 0)::BIGINT AS open_now
FROM current_agents a LEFT JOIN days d ON d.agent_id = a.agent_id
GROUP BY ALL
"""
