"""Hand-worked expected outputs on eight tickets and three agents."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixtures import GOLDEN_AGENTS, GOLDEN_TICKETS, agents_df, tickets_df
from ticketlens.operators import quality, reports
from ticketlens.plans.models import MODEL_NAMES, Models

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    return Models(tickets_df(spark, GOLDEN_TICKETS), agents_df(spark, GOLDEN_AGENTS))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_names_from_email(golden):
    assert rows(golden.current_agents, "agent_id", "full_name") == [(1, "Ana Lopez"), (2, "Bo Chen"), (3, "Cy De")]


def test_dimensions(golden):
    assert rows(golden.dim_severity, "sort_key", "raw_label", "display_label", "business_tier") == [
        (0, "Unclasified", "Unclassified", "Unknown"),
        (1, "Minor", "Minor", "Low"),
        (2, "Normal", "Normal", "Medium"),
        (3, "Mayor", "Major", "High"),
        (4, "Urgent", "Urgent", "Critical"),
    ]
    assert rows(golden.dim_priority, "sort_key", "display_label", "p_code", "business_tier") == [
        (0, "Unassigned", "P4", "Unassigned"),
        (1, "Low", "P3", "Low"),
        (2, "Medium", "P2", "Medium"),
        (3, "High", "P1", "High"),
    ]


def test_spine_ignores_open_ticket_for_upper_bound(golden):
    weeks = [r["week_start"] for r in golden.int_date_spine.orderBy("week_start").collect()]
    assert weeks[0] == D(2015, 12, 28) and weeks[-1] == D(2016, 2, 8) and len(weeks) == 7


def test_ticket_mix(golden):
    assert rows(golden.mart_ticket_mix, "severity", "priority", "is_resolved", "ticket_count") == sorted(
        [
            ("Normal", "High", True, 2),
            ("Normal", "Medium", True, 2),
            ("Major", "Unassigned", True, 1),
            ("Unclassified", "Low", True, 1),
            ("Minor", "Low", False, 1),
            ("Urgent", "High", True, 1),
        ]
    )


def test_agent_throughput(golden):
    mart = golden.mart_agent_throughput
    assert mart.count() == 21
    nonzero = rows(mart.filter("tickets_resolved > 0"), "agent_id", "week_start", "tickets_resolved")
    assert nonzero == [
        (1, D(2015, 12, 28), 1),
        (1, D(2016, 1, 4), 1),
        (1, D(2016, 2, 8), 1),
        (2, D(2016, 1, 4), 1),
        (2, D(2016, 1, 11), 1),
        (2, D(2016, 2, 1), 1),
    ]


def test_resolution_time(golden):
    got = rows(golden.mart_resolution_time, "issue_type", "request_category", "tickets_resolved",
               "median_resolution_days", "p75_resolution_days", "p95_resolution_days")
    assert got == sorted(
        [
            ("IT Request", "Hardware", 4, 3.5, Decimal("4.75"), Decimal("6.55")),
            ("IT Error", "System", 2, 4.5, Decimal("6.25"), Decimal("7.65")),
            ("IT Request", "Login Access", 1, 0.0, Decimal("0.00"), Decimal("0.00")),
        ]
    )


def test_sla_and_first_week(golden):
    jan, feb = D(2016, 1, 1), D(2016, 2, 1)
    assert rows(golden.mart_sla_compliance, "month_start", "request_category", "severity", "resolved_ticket_count",
                "tickets_within_sla", "tickets_breached_sla") == sorted(
        [
            (jan, "Hardware", "Normal", 4, 2, 2),
            (jan, "System", "Major", 1, 0, 1),
            (feb, "System", "Unclassified", 1, 1, 0),
            (feb, "Login Access", "Urgent", 1, 1, 0),
        ]
    )
    assert rows(golden.mart_first_week_resolution_rate, "month_start", "request_category", "severity",
                "total_resolved", "resolved_within_7_days") == sorted(
        [
            (jan, "Hardware", "Normal", 4, 4),
            (jan, "System", "Major", 1, 0),
            (feb, "System", "Unclassified", 1, 1),
            (feb, "Login Access", "Urgent", 1, 1),
        ]
    )
    assert rows(reports.sla_rate_monthly(golden.mart_sla_compliance), "month_start", "sla_pct") == [
        (jan, 40.0),
        (feb, 100.0),
    ]


def test_csat(golden):
    assert rows(golden.mart_csat_by_category, "request_category", "responses", "csat_points_sum", "avg_csat",
                "promoters", "detractors") == sorted(
        [
            ("Hardware", 4, 14, Decimal("3.50"), 2, 1),
            ("System", 1, 1, Decimal("1.00"), 0, 1),
            ("Software", 1, 5, Decimal("5.00"), 1, 0),
            ("Login Access", 1, 4, Decimal("4.00"), 1, 0),
        ]
    )
    overall = reports.csat_overall(golden.mart_csat_by_category).collect()[0]
    assert overall["responses"] == 7
    assert overall["avg_csat"] == pytest.approx(24 / 7)
    assert overall["promoter_pct"] == pytest.approx(400 / 7)


def test_agent_ranking(golden):
    got = rows(reports.agent_ranking(golden.mart_agent_throughput), "agent_id", "tickets_resolved", "avg_per_week", "rank")
    assert got == [(1, 3, pytest.approx(3 / 7), 1), (2, 3, pytest.approx(3 / 7), 1), (3, 0, 0.0, 3)]


def test_quality_report_passes_with_one_warning(golden):
    models = {name: golden.model(name) for name in MODEL_NAMES}
    report = quality.run_checks(models, quality.declared_checks(as_of=dt.date(2016, 3, 2)))
    statuses = rows(report, "status")
    assert len(statuses) == 111
    assert statuses.count(("pass",)) == 110 and statuses.count(("warn",)) == 1
    warned = report.filter("status = 'warn'").collect()[0]
    assert (warned["model"], warned["check"], warned["failures"]) == ("current_tickets", "relationships", 1)
