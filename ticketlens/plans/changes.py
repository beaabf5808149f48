"""Applying new loads to published marts and keeping a record of every row that changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.plans.incremental import StateStore, apply_batch, initial_build, loaded_on, models_at, reopened_days
from ticketlens.plans.refresh import MART_MODELS, Layout, publish_model

_SEVERITY = ["severity", "severity_tier", "severity_sort"]
_PRIORITY = ["priority", "priority_code", "priority_tier", "priority_sort"]

#: Columns that name a row of each mart.
MART_KEYS = {
    "mart_ticket_mix": [*_SEVERITY, *_PRIORITY, "is_resolved"],
    "mart_agent_throughput": ["agent_id", "week_start"],
    "mart_resolution_time": ["issue_type", "request_category"],
    "mart_sla_compliance": ["month_start", "issue_type", "request_category", *_SEVERITY],
    "mart_csat_by_category": ["request_category"],
    "mart_first_week_resolution_rate": ["month_start", "request_category", *_SEVERITY],
}


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that differ between two states of a table: keys, change, and the other columns as old and new.

    ``change`` is added, removed or changed. NULL equals NULL, in keys as in values.
    """
    values = F.struct(*[c for c in before.columns if c not in keys])
    sides = before.select(*keys, values.alias("old")).unionByName(
        after.select(*keys, values.alias("new")), allowMissingColumns=True
    )
    both = sides.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(*keys, change.alias("change"), "old", "new")


def refresh_changes(
    raw_tickets: DataFrame, raw_agents: DataFrame, store: StateStore, since: dt.datetime, layout: Layout
) -> DataFrame:
    """Apply the rows that have landed since the last committed state to the published marts and count what changed.

    Without any committed state, one is built first from the rows loaded up to
    ``since``. Each mart's changed rows are published beside it as ``<mart>_changes``.
    Returns one row per mart: rows_before, rows_after, added, removed, changed, unchanged.
    """
    spark, stamp = raw_tickets.sparkSession, F.col("_fivetran_synced")
    resumed = store.last_committed(spark) is not None
    if not resumed:
        known = stamp <= F.lit(since)
        initial_build(store, raw_tickets.filter(known), raw_agents.filter(known))
        store.commit(spark, 0, {"watermark": since.isoformat()})
    version, record = store.last_committed(spark)
    done = dt.datetime.fromisoformat(record["watermark"])

    rows_before: dict[str, int] = {}
    models = models_at(store, spark, version)
    before = {name: publish_model(name, models[name], layout, rows_before) for name in MART_MODELS}

    newest = [df.agg(F.max(stamp)).first()[0] for df in (raw_tickets, raw_agents)]
    until = max([done, *(t for t in newest if t is not None)])
    late = reopened_days(store, version, raw_tickets, raw_agents, done) if resumed else []
    news = (stamp <= F.lit(until)) & ((stamp > F.lit(done)) | loaded_on(late))
    apply_batch(store, version + 1, raw_tickets.filter(news), raw_agents.filter(news), late)
    store.commit(spark, version + 1, {"watermark": until.isoformat()})

    rows_after: dict[str, int] = {}
    models = models_at(store, spark, version + 1)
    summary = []
    for name in MART_MODELS:
        after = publish_model(name, models[name], layout, rows_after)
        changes = publish_model(f"{name}_changes", changed_rows(before[name], after, MART_KEYS[name]), layout)
        n = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}  # at most three rows
        added, removed, changed = (n.get(kind, 0) for kind in ("added", "removed", "changed"))
        unchanged = rows_before[name] - removed - changed
        summary.append((name, rows_before[name], rows_after[name], added, removed, changed, unchanged))
    return spark.createDataFrame(
        summary,
        "mart string, rows_before bigint, rows_after bigint, added bigint, removed bigint, changed bigint, unchanged bigint",
    )
