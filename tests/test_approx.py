"""Approximate queries stay within their stated error bounds (checked against exact answers)."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticketlens import jobs


@pytest.fixture(scope="module")
def scale_folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_requesters_within_5_percent(spark, scale_folder):
    got = jobs.approx_distinct_requesters(spark, scale_folder).collect()
    exact = {
        r["month_start"]: r["exact"]
        for r in jobs.current_tickets(spark, scale_folder)
        .filter("ticket_date IS NOT NULL")
        .selectExpr("trunc(ticket_date, 'month') AS month_start", "employee_id")
        .groupBy("month_start")
        .agg(F.count_distinct("employee_id").alias("exact"))
        .collect()
    }
    assert got and all(abs(r["approx_requesters"] - exact[r["month_start"]]) <= 0.05 * exact[r["month_start"]] for r in got)


def test_approx_percentiles_rank_error_within_1_percent(spark, scale_folder):
    got = jobs.approx_resolution_percentiles(spark, scale_folder).collect()
    days = (
        jobs.current_tickets(spark, scale_folder)
        .filter("resolution_days IS NOT NULL")
        .select("issue_type", "request_category", "resolution_days")
        .toPandas()
    )
    groups = {}
    for it, rc, d in days.itertuples(index=False):
        groups.setdefault((it, rc), []).append(int(d))
    for r in got:
        values = pd.Series(groups.get((r["issue_type"], r["request_category"]), []))
        n = len(values)
        assert n == r["tickets_resolved"]
        for p, v in ((0.5, r["approx_median"]), (0.75, r["approx_p75"]), (0.95, r["approx_p95"])):
            assert v in set(values)
            assert (values <= v).sum() >= (p - 0.01) * n
            assert (values >= v).sum() >= (1 - p - 0.01) * n
