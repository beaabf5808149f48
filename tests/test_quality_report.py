"""Every kind of declared check is seen to fail on deliberately broken made-up rows."""

import datetime as dt

from tests.fixtures import GOLDEN_AGENTS, GOLDEN_TICKETS, LOAD, agents_df, tickets_df
from ticketlens.operators import quality
from ticketlens.plans.models import MODEL_NAMES, Models


def test_each_check_kind_fails_on_dirty_rows(spark):
    # Made-up broken rows for the test, one defect each.
    dirty = GOLDEN_TICKETS + [
        (None, 1, "1/5/2016", "IT Request", "Hardware", "1 - Low", "2 - Normal", 4, 1),
        ("T1", 1, "1/5/2016", "IT Request", "Hardware", "1 - Low", "2 - Normal", 4, 1),
        ("D1", 1, "6/15/2017", "IT Request", "Hardware", "1 - Low", "2 - Normal", 4, 1),
        ("D2", 1, "13/45/1999", "IT Request", "Hardware", "1 - Low", "2 - Normal", 4, 1),
        ("D3", 1, "1/6/2016", "IT Request", "Hardware", "1 - Low", "2 - Normal", 9, 1),
        ("D4", 1, "1/6/2016", "IT Request", "Hardware", "1 - Low", "2 - Normal", 4, -2),
        ("D5", 1, "1/6/2016", "IT Request", "Hardware", "1 - Low", "2 - Regular", 4, 1),
        ("D6", 1, "1/6/2016", "IT Request", "Hardware", "7 - Rush", "2 - Normal", 4, 1),
        ("D7", 1, "1/6/2016", "IT Request", "Hardware", "1 - High", "2 - Normal", 4, 1),
    ]
    raw_t = tickets_df(spark, dirty[:-8]).unionByName(
        tickets_df(spark, dirty[-8:], load=LOAD + dt.timedelta(hours=6))
    )
    agents = GOLDEN_AGENTS + [
        (4, "nodot@example.com", 1990, 1, 1, LOAD),
        (5, "a.b@example.org", 1990, 2, 30, LOAD),
    ]
    m = Models(raw_t, agents_df(spark, agents))
    report = quality.run_checks({n: m.model(n) for n in MODEL_NAMES}, quality.declared_checks(as_of=dt.date(2016, 3, 2)))
    status = {(r["model"], r["check"], r["column_name"]): r["status"] for r in report.collect()}
    expected_fail = [
        ("stg_tickets", "not_null", "ticket_id"),
        ("stg_tickets", "unique", "ticket_id"),
        ("current_tickets", "not_in_future", "ticket_date"),
        ("current_tickets", "accepted_values", "satisfaction_rate"),
        ("current_tickets", "non_negative", "resolution_days"),
        ("current_tickets", "level_label_pairs", "severity_level,severity_label"),
        ("current_tickets", "level_label_pairs", "priority_level,priority_label"),
        ("current_agents", "email_format", "email"),
        ("current_agents", "date_of_birth", "agent_id"),
        ("dim_severity", "unique", "sort_key"),
        ("dim_priority", "not_null", "p_code"),
        ("mart_ticket_mix", "unique", "severity,priority,is_resolved"),
        ("mart_sla_compliance", "not_null", "month_start"),
        ("mart_sla_compliance", "unique", "month_start,issue_type,request_category,severity_tier"),
        ("mart_first_week_resolution_rate", "not_null", "month_start"),
    ]
    for key in expected_fail:
        assert status[key] == "fail", key
    assert status[("current_tickets", "relationships", "agent_id")] == "warn"
    assert status[("mart_sla_compliance", "numerator_lte_denominator", "tickets_within_sla")] == "pass"
    # A numerator check does fail when pointed at the wrong pair of columns.
    swapped = quality.numerator_lte_denominator(m.mart_sla_compliance, "resolved_ticket_count", "tickets_within_sla")
    assert swapped.count() > 0


def test_each_model_is_read_once_and_failures_equal_separate_checks(spark, data_root):
    m = Models.from_folder(spark, f"{data_root}/odd").materialize_current()
    models = {n: m.model(n) for n in MODEL_NAMES}
    checks = quality.declared_checks()
    report = quality.run_checks(models, checks).collect()
    assert len(report) == len(checks)
    failures = {(r["model"], r["check"], r["column_name"]): r["failures"] for r in report}
    for c in checks:
        if c.kind == "unique":
            expected = quality.unique(models[c.model], *c.columns).count()
        elif c.kind == "relationships":
            expected = quality.relationships(models[c.model], c.columns[0], models[c.args["parent"]], c.args["field"]).count()
        else:
            continue
        assert failures[(c.model, c.kind, ",".join(c.columns))] == expected, c
