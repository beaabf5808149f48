"""Alerts of overdue tickets follow from all versions, however these are dealt to batches."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same
from ticketlens.plans.models import over_models
from ticketlens.streaming import alerts, maintain


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_equal_history_after_restarts(spark, data_root, scale, tmp_path):
    folder, incoming = f"{data_root}/{scale}", tmp_path / "incoming"
    incoming.mkdir()
    table, raw = alerts.AlertTable(str(tmp_path / "alerts")), pq.read_table(f"{folder}/tickets.parquet")
    for part in (2, 0, 1):  # each run finds a third of the rows, not in their order
        pq.write_table(raw.take(list(range(part, raw.num_rows, 3))), incoming / f"tickets_{part}.parquet")
        stream = maintain.read_source_stream(spark, str(incoming), "tickets")
        maintain.run_available([alerts.start_alert_stream(stream, table)])
    assert_same(table.due(spark), folder, over_models(alerts.OVERDUE_ALERTS_SQL))


def _versions(spark, *rows):
    day = lambda n: dt.datetime(2024, 5, 1) + dt.timedelta(days=n)
    data = [(t, day(loaded), opened and dt.date(2024, 5, opened), days, 1, "System") for t, loaded, opened, days in rows]
    return spark.createDataFrame(data, alerts.VERSIONS)


def test_late_news_moves_and_withdraws_alerts(spark, tmp_path):
    table = alerts.AlertTable(str(tmp_path))
    assert table.due(spark).count() == 0

    def due():
        return {r.ticket_id: (r.alerted_at.day, r.still_open) for r in table.due(spark).collect()}

    # A and B are open; C has no date; the newest load is of 4 May.
    table.apply(_versions(spark, ("A", 0, 1, None), ("B", 0, 1, None), ("C", 0, None, None), (None, 3, 1, None)), 0)
    assert due() == {}
    table.apply(_versions(spark, (None, 9, 1, None)), 1)  # time passes without news of a ticket
    assert due() == {"A": (5, True), "B": (5, True)}
    news = _versions(spark, ("A", 2, 1, 1), ("B", 6, 1, 5))  # A was closed in time, B too late
    for _ in range(2):  # replayed after a stop
        table.apply(news, 2)
        assert due() == {"B": (5, False)}
    table.apply(_versions(spark, ("A", 7, 1, None)), 3)  # reopened
    assert due() == {"A": (8, True), "B": (5, False)}
