"""A quick look at built models: a few rows of each mart and the dimensions in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Grain of each mart, used to make the preview deterministic.
MART_GRAINS = {
    "mart_ticket_mix": ["severity_sort", "priority_sort", "is_resolved", "severity", "priority"],
    "mart_agent_throughput": ["agent_id", "week_start"],
    "mart_resolution_time": ["issue_type", "request_category"],
    "mart_sla_compliance": ["month_start", "issue_type", "request_category", "severity_sort", "severity"],
    "mart_csat_by_category": ["request_category"],
    "mart_first_week_resolution_rate": ["month_start", "request_category", "severity_sort", "severity"],
}
DIMENSIONS = {"dim_severity": ["sort_key", "raw_label"], "dim_priority": ["sort_key", "raw_label"]}


def preview(models: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """(model, row_number, row) with the first ``n`` rows of each mart by grain and every dimension row.

    Each mart contributes a bounded top-n; rows are rendered as JSON text so
    models of different shapes fit one result.
    """
    parts = []
    for name, grain in {**MART_GRAINS, **DIMENSIONS}.items():
        df = models[name]
        order = [F.asc_nulls_first(c) for c in grain]
        rows = df.orderBy(*order).limit(n) if name in MART_GRAINS else df
        numbered = rows.select(F.to_json(F.struct(*df.columns)).alias("row"), *grain)
        parts.append(numbered.select(F.lit(name).alias("model"), "row", *[F.col(c).alias(f"_k{i}") for i, c in enumerate(grain)]))
    out = None
    for p in parts:
        p = p.select("model", "row")
        out = p if out is None else out.unionByName(p)
    return out.orderBy("model", "row")
