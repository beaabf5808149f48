"""Predictions keep their error bounds on tickets that they have not seen."""

import datetime as dt


from ticketlens import jobs
from ticketlens.operators import drivers, workload
from ticketlens.plans.models import Models


def test_breach_risk_is_as_good_as_category_shares(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tickets = Models.from_folder(spark, folder).current_tickets.select("ticket_id", "ticket_date", "request_category", "resolution_days")
    rows = tickets.join(jobs.sla_breach_risk(spark, folder), "ticket_id", "left").toPandas()
    rows["breach"] = (rows.resolution_days > 3).astype(float)
    year = rows[[d is not None and d.year == 2024 for d in rows.ticket_date]]
    assert year.breach_probability.between(0, 1).all() and rows.breach_probability.notna().sum() == len(year)
    learned = rows[rows.resolution_days.notna() & [d is not None and d.year < 2024 for d in rows.ticket_date]]
    closed = year[year.resolution_days.notna()]
    plain = closed.request_category.map(learned.groupby("request_category").breach.mean()).fillna(learned.breach.mean())
    assert len(learned) >= 1000 and len(closed) >= 500
    assert ((closed.breach_probability - closed.breach) ** 2).mean() <= 1.05 * ((plain - closed.breach) ** 2).mean()


COLUMNS = "ticket_id string, ticket_date date, resolution_days int, request_category string, issue_type string, severity_level int, priority_level int"


def test_breach_risk_of_new_labels_and_without_a_past(spark):
    past, new = dt.date(2023, 5, 1), dt.date(2024, 5, 1)
    rows = [(f"P{i}", past, 9 if i % 4 == 0 else 1, "System", "IT Error", 1, 1) for i in range(400)]
    rows += [("A", new, None, "System", "IT Error", 1, 1), ("B", new, 30, None, None, None, None), ("C", None, 1, "System", None, 1, 1)]
    scores = {r[0]: r[1] for r in drivers.sla_breach_risk(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert set(scores) == {"A", "B"} and all(abs(p - 0.25) < 1e-9 for p in scores.values())
    alone = drivers.sla_breach_risk(spark.createDataFrame(rows[-2:], COLUMNS)).collect()
    assert [tuple(r) for r in alone] == [("B", None)]


def test_forecast_uses_only_what_was_known(spark, data_root):
    found = jobs.intake_forecast(spark, f"{data_root}/sf0.01").collect()
    assert len(found) == 52 and all(r.predicted_tickets > 0 for r in found)
    start = workload.FORECAST_START
    rows = [("System", start - dt.timedelta(days=d)) for d in (1, 2, 91, 92)] + [("System", start), (None, start)]
    made = workload.intake_forecast(spark.createDataFrame(rows, "request_category string, ticket_date date")).collect()
    assert {(r.request_category, r.predicted_tickets) for r in made} == {
        ("System", 3 / 13), ("Hardware", 0.0), ("Login Access", 0.0), ("Software", 0.0)
    }
