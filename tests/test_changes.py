"""Changed rows of the marts after later loads."""

import datetime as dt

import pytest

from tests.compare import normalized
from ticketlens.plans.changes import MART_KEYS, refresh_changes
from ticketlens.plans.incremental import StateStore
from ticketlens.plans.models import Models
from ticketlens.plans.refresh import Layout
from ticketlens.sources.raw import raw_agents, raw_tickets

SINCE = dt.datetime(2024, 12, 27)


def _rows(df, keys):
    """Values of the other columns by key."""
    others = [c for c in df.columns if c not in keys]
    return {tuple(r[k] for k in keys): tuple(normalized([[r[c]]])[0] for c in others) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_equal_two_full_builds(spark, data_root, scale, tmp_path):
    folder, layout = f"{data_root}/{scale}", Layout(str(tmp_path / "tables"), "changes_stage", "changes_marts")
    store, tickets, agents = StateStore(str(tmp_path / "state")), raw_tickets(spark, folder), raw_agents(spark, folder)
    try:
        found = {r.mart: tuple(r)[1:] for r in refresh_changes(tickets, agents, store, SINCE, layout).collect()}
        old = Models(*[df.filter(df["_fivetran_synced"] <= SINCE) for df in (tickets, agents)])
        new = Models(tickets, agents)
        assert list(found) == list(MART_KEYS)
        for mart, keys in MART_KEYS.items():
            before, after = _rows(old.model(mart), keys), _rows(new.model(mart), keys)
            assert _rows(spark.table(f"changes_marts.{mart}"), keys) == after
            changed = {k for k in before.keys() & after.keys() if before[k] != after[k]}
            added, removed = after.keys() - before.keys(), before.keys() - after.keys()
            unchanged = len(before) - len(removed) - len(changed)
            assert found[mart] == (len(before), len(after), len(added), len(removed), len(changed), unchanged), mart
            logged = {tuple(r[k] for k in keys): r.change for r in spark.table(f"changes_marts.{mart}_changes").collect()}
            kinds = [(added, "added"), (removed, "removed"), (changed, "changed")]
            assert logged == {k: kind for group, kind in kinds for k in group}
        again = refresh_changes(tickets, agents, store, SINCE, layout).collect()  # nothing new has landed
        assert [(r.added, r.removed, r.changed, r.unchanged) for r in again] == [(0, 0, 0, r.rows_after) for r in again]
    finally:
        for db in ("changes_stage", "changes_marts"):
            spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
