"""Incremental refresh equals a full build, also after a stop and restart."""

import datetime as dt

import pytest

from tests.compare import assert_same, normalized
from tests.fixtures import GOLDEN_AGENTS, GOLDEN_TICKETS, LOAD, agents_df, tickets_df
from ticketlens.plans import incremental
from ticketlens.plans.models import Models
from ticketlens.plans.refresh import full_refresh_sql
from ticketlens.sources.raw import raw_agents, raw_tickets

COMPARED = [
    "current_tickets",
    "current_agents",
    "int_date_spine",
    "dim_severity",
    "dim_priority",
    "mart_ticket_mix",
    "mart_agent_throughput",
    "mart_resolution_time",
    "mart_sla_compliance",
    "mart_csat_by_category",
    "mart_first_week_resolution_rate",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_equals_full_build_with_restart(spark, data_root, scale, tmp_path):
    folder = f"{data_root}/{scale}"
    store = incremental.StateStore(str(tmp_path / "state"))
    t, a = raw_tickets(spark, folder), raw_agents(spark, folder)
    w = dt.datetime(2024, 7, 1)
    # Stop after the first phase, then after two batches, then finish.
    incremental.incremental_refresh(t, a, store, w, batch_days=45, stop_after=0)
    assert store.last_committed(spark)[0] == 0
    incremental.incremental_refresh(t, a, store, w, batch_days=45, stop_after=2)
    assert store.last_committed(spark)[0] == 2
    counts = incremental.incremental_refresh(t, a, store, w, batch_days=45)
    assert_same(counts, folder, full_refresh_sql())
    version = store.last_committed(spark)[0]
    got = incremental.models_at(store, spark, version)
    full = Models.from_folder(spark, folder)
    for name in COMPARED:
        assert normalized(got[name].select(*full.model(name).columns).collect()) == normalized(
            full.model(name).collect()
        ), name


def test_rerunning_a_batch_gives_the_same_version(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    store = incremental.StateStore(str(tmp_path / "state"))
    t, a = raw_tickets(spark, folder), raw_agents(spark, folder)
    w = dt.datetime(2024, 7, 1)
    incremental.incremental_refresh(t, a, store, w, batch_days=60, stop_after=1)
    before = normalized(incremental.models_at(store, spark, 1)["mart_sla_compliance"].collect())
    # Re-apply batch 1 as if the run had stopped before its commit record.
    lo, hi = incremental.batch_bounds(w, dt.datetime(2025, 1, 4), 60)[0]
    stamp = t["_fivetran_synced"]
    incremental.apply_batch(store, 1, t.filter((stamp > lo) & (stamp <= hi)), a.filter((a["_fivetran_synced"] > lo) & (a["_fivetran_synced"] <= hi)))
    assert normalized(incremental.models_at(store, spark, 1)["mart_sla_compliance"].collect()) == before


def test_a_batch_writes_only_the_tickets_it_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_EVERY", 2)
    store, agents = incremental.StateStore(str(tmp_path)), agents_df(spark, GOLDEN_AGENTS)
    incremental.initial_build(store, tickets_df(spark, GOLDEN_TICKETS), agents)
    rows, landed = {t[0]: t for t in GOLDEN_TICKETS}, tickets_df(spark, GOLDEN_TICKETS)
    for version in range(1, 4):  # ticket T7 is synced again each day, and a new ticket is added
        batch = [(*rows["T7"][:8], version), (f"N{version}", *rows["T1"][1:])]
        raw = tickets_df(spark, batch, load=LOAD + dt.timedelta(days=version))
        landed = landed.unionByName(raw)
        incremental.apply_batch(store, version, raw, agents.limit(0))
        written = {p.name for p in (tmp_path / f"v{version:06d}").iterdir()}
        assert ("current_tickets" in written) == (version == 2)
        assert store.read(spark, version, "changes").count() == 2
        full = Models(landed, agents)
        got = incremental.models_at(store, spark, version)
        for name in ("current_tickets", "mart_sla_compliance"):
            assert normalized(got[name].collect()) == normalized(full.model(name).collect()), (name, version)


def test_rows_that_land_late_with_old_stamps_are_applied(spark, tmp_path):
    store, agents = incremental.StateStore(str(tmp_path)), agents_df(spark, GOLDEN_AGENTS)
    rows = {t[0]: t for t in GOLDEN_TICKETS}
    day = lambda n: LOAD + dt.timedelta(days=n)
    landed = tickets_df(spark, GOLDEN_TICKETS[:6]).unionByName(tickets_df(spark, [rows["T1"]], load=day(4)))
    incremental.incremental_refresh(landed, agents, store, day(1))
    # A file of the first day, a version between two known ones, a refused row, repeated rows, and a new load.
    late = [
        tickets_df(spark, GOLDEN_TICKETS[5:]),
        tickets_df(spark, [(*rows["T1"][:8], 9), (*rows["T2"][:8], 6), ("T9", 1, "1/1/2016", *rows["T1"][3:8], 123456)], load=day(2)),
        tickets_df(spark, [rows["T1"], rows["T3"]], load=day(4)),
    ]
    for df in late:
        landed = landed.unionByName(df)
    more_agents = agents.unionByName(agents_df(spark, [(4, "di.old@example.com", 1980, 1, 1, LOAD)]))
    landed = landed.unionByName(tickets_df(spark, [rows["T7"]], load=day(9)))
    counts = incremental.incremental_refresh(landed, more_agents, store, day(1))
    version = store.last_committed(spark)[0]
    full = Models(landed, more_agents)
    got = incremental.models_at(store, spark, version)
    for name in ("current_tickets", "current_agents", "mart_sla_compliance"):
        assert normalized(got[name].select(*full.model(name).columns).collect()) == normalized(full.model(name).collect()), name
    n = {r.model: r.row_count for r in counts.collect()}
    assert all(n[name] == full.model(name).count() for name in ("stg_tickets", "stg_agents", "staging_rejects"))
    incremental.incremental_refresh(landed, more_agents, store, day(1))
    assert store.last_committed(spark)[0] == version  # nothing more to apply


def test_versions_applied_before_change_nothing(spark, tmp_path):
    store = incremental.StateStore(str(tmp_path))
    raw = tickets_df(spark, GOLDEN_TICKETS)
    incremental.initial_build(store, raw, agents_df(spark, GOLDEN_AGENTS))
    incremental.apply_batch(store, 1, raw, agents_df(spark, []))
    assert store.read(spark, 1, "changes").count() == 0
    assert normalized(store.current_tickets(spark, 1).collect()) == normalized(store.current_tickets(spark, 0).collect())
