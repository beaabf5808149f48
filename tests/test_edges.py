"""Edge cases of parsing, checks, marts and reports on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import LOAD, agents_df, tickets_df
from ticketlens.operators import marts, profiling, quality, reports, staging
from ticketlens.plans.models import Models

T = ("IT Request", "Hardware", "1 - Low", "2 - Normal")


def ticket(tid, date="1/5/2016", days=1, score=4, agent=1, priority="1 - Low", severity="2 - Normal"):
    return (tid, agent, date, "IT Request", "Hardware", priority, severity, score, days)


def test_bad_dates_become_null_and_rows_stay(spark):
    raw = tickets_df(spark, [ticket("A", "02/30/2016"), ticket("B", "2016-01-05"), ticket("C", "1/5/16"),
                             ticket("D", "001/05/2016"), ticket("E", "12/31/2054")])
    got = {r["ticket_id"]: r["ticket_date"] for r in staging.stage_tickets(raw).collect()}
    assert got == {"A": None, "B": None, "C": None, "D": None, "E": dt.date(2054, 12, 31)}


def test_rejects_and_reasons(spark):
    raw = tickets_df(spark, [ticket("X" * 21), ticket("B", priority="High"), ticket("C", days=12000),
                             ticket("D", severity="x - Normal", score=12), ticket("E")])
    staged = {r["ticket_id"] for r in staging.stage_tickets(raw).collect()}
    assert staged == {"E"}
    reasons = {r["record_id"]: r["reasons"] for r in staging.ticket_rejects(raw).collect()}
    assert reasons == {
        "X" * 21: ["id_too_long"],
        "B": ["bad_level"],
        "C": ["number_out_of_range"],
        "D": ["bad_level", "number_out_of_range"],
    }


def test_names_capitalise_after_hyphen_not_apostrophe(spark):
    # Made-up agent emails for the test.
    agents = agents_df(spark, [(1, "mary-jane.o'brien@example.com", 1990, 1, 1, LOAD), (2, "nodot@example.com", None, None, None, LOAD)])
    got = {r["agent_id"]: r["full_name"] for r in staging.stage_agents(agents).collect()}
    assert got == {1: "Mary-Jane O'brien", 2: "Nodot "}


def test_level_label_pairs_three_valued(spark):
    raw = tickets_df(spark, [ticket("A", priority=None), ticket("B", priority="9 - "), ticket("C", priority="2 - Regular"),
                             ticket("D", severity=None)])
    current = Models(raw, agents_df(spark, [])).current_tickets
    current = current.withColumn("priority_label", F.when(F.col("ticket_id") == "B", F.lit(None)).otherwise(F.col("priority_label")))
    flagged = {(r["ticket_id"], r["field"]) for r in quality.check_level_label_pairs(current).collect()}
    assert flagged == {("B", "priority"), ("C", "priority")}


def test_date_of_birth_and_email_checks(spark):
    # Made-up agents for the test.
    agents = agents_df(spark, [
        (1, "a.b@example.com", 2000, 2, 29, LOAD),
        (2, "a.b@example.com", 1900, 2, 29, LOAD),
        (3, "a.b@exampleXcom", 1990, None, 1, LOAD),
        (4, "a.b@example.com\n", 1990, 13, 1, LOAD),
        (5, "nodot@example.com", 1990, 4, 31, LOAD),
    ])
    cur = staging.stage_agents(agents)
    assert {r["agent_id"] for r in quality.check_agent_date_of_birth(cur).collect()} == {2, 4, 5}
    assert {r["agent_id"] for r in quality.check_agent_email_format(cur).collect()} == {3, 4, 5}


def test_two_labels_for_one_level_double_count(spark):
    raw = tickets_df(spark, [ticket("A", severity="2 - Normal"), ticket("B", severity="2 - Regular")])
    m = Models(raw, agents_df(spark, []))
    assert m.mart_sla_compliance.agg(F.sum("resolved_ticket_count")).collect()[0][0] == 4
    dup = quality.check_dim_sort_key_unique(m.dim_severity, m.dim_priority).collect()
    assert [(r["dimension"], r["sort_key"], r["n_records"]) for r in dup] == [("severity", 2, 2)]


@pytest.mark.parametrize(
    "rows",
    [[], [ticket("A", days=None)], [ticket("A", date="1/31/2016", days=-30)]],
    ids=["no_tickets", "only_open", "inverted_bounds"],
)
def test_empty_spine_without_error(spark, rows):
    m = Models(tickets_df(spark, rows), agents_df(spark, [(1, "a.b@example.com", 1990, 1, 1, LOAD)]))
    assert m.int_date_spine.count() == 0
    assert m.mart_agent_throughput.count() == 0
    assert reports.agent_ranking(m.mart_agent_throughput).count() == 0


def test_median_interpolates_and_mean_rounds_half_up(spark):
    raw = tickets_df(spark, [ticket(f"M{i}", days=d) for i, d in enumerate([0, 3, 4, 7])])
    r = marts.resolution_time(Models(raw, agents_df(spark, [])).current_tickets).collect()[0]
    assert r["median_resolution_days"] == 3.5
    scores = [ticket(f"S{i}", score=1) for i in range(199)] + [ticket("S199", score=2)]
    c = marts.csat_by_category(Models(tickets_df(spark, scores), agents_df(spark, [])).current_tickets).collect()[0]
    assert (c["responses"], c["csat_points_sum"], str(c["avg_csat"])) == (200, 201, "1.01")


def test_not_in_future_and_freshness_bounds(spark):
    raw = tickets_df(spark, [ticket("A", date="1/3/2025"), ticket("B", date="1/4/2025")])
    cur = Models(raw, agents_df(spark, [])).current_tickets
    assert [r["ticket_id"] for r in quality.check_ticket_date_not_in_future(cur, dt.date(2025, 1, 3)).collect()] == ["B"]
    stamp = dt.datetime(2025, 1, 1, 0, 0)
    src = tickets_df(spark, [ticket("A")], load=stamp)
    empty = tickets_df(spark, [])
    graded = {r["source_name"]: r["status"] for r in profiling.source_freshness(
        {"exact_24h": src, "empty": empty}, as_of=stamp + dt.timedelta(hours=24)).collect()}
    assert graded == {"exact_24h": "pass", "empty": "error"}
    later = profiling.source_freshness({"t": src}, as_of=stamp + dt.timedelta(hours=24, seconds=1)).collect()[0]
    assert later["status"] == "warn" and later["age_seconds"] == 86401


def test_filter_matching_nothing(spark):
    raw = tickets_df(spark, [ticket("A")])
    sla = Models(raw, agents_df(spark, [])).mart_sla_compliance.filter(F.lit(False))
    assert reports.sla_rate(sla, ["request_category"]).count() == 0
    overall = reports.sla_rate_overall(sla).collect()[0]
    assert (overall["resolved_ticket_count"], overall["sla_pct"]) == (0, None)
