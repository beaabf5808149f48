"""How often, and how wide, ticket rows are shuffled. All rows are made up."""

import datetime as dt
import re

import pytest

from tests.fixtures import GOLDEN_AGENTS, agents_df, tickets_df
from ticketlens.operators import current, history, marts, outcomes, profiling
from ticketlens.plans import incremental
from ticketlens.plans.models import Models

TICKETS = [
    ("A", 1, "1/5/2016", "IT Request", "Hardware", "1 - Low", "2 - Normal", 4, 1),
    ("A", 1, "1/5/2016", "IT Request", "Hardware", "1 - Low", "2 - Normal", 4, 1),
    ("B", 1, "1/5/2016", "IT Request", "Hardware", "1 - Low", "2 - Normal", None, None),
]


@pytest.fixture
def models(spark):
    return Models(tickets_df(spark, TICKETS), agents_df(spark, GOLDEN_AGENTS))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("merge", [current.current_tickets, history.ticket_history, incremental.stored_tickets])
def test_versions_are_merged_with_one_shuffle(models, merge):
    merged = merge(models.stg_tickets)
    assert plan(merged).count("Exchange hashpartitioning") == 1
    assert sorted(r.ticket_id for r in merged.collect()) == ["A", "B"]


def test_unused_columns_of_current_tickets_are_not_shuffled(models):
    found = plan(models.current_tickets.select("ticket_id", "agent_id"))
    assert "dense_rank" not in found and not re.search("HashAggregate.*request_category", found)
    assert found.count("Exchange hashpartitioning") == 1


def test_repeat_requests_look_up_no_days(models):
    assert "Join" not in plan(outcomes.repeat_requests(models.current_tickets))


def test_replayed_rows_are_found_without_grouping_by_every_column(spark):
    raw = tickets_df(spark, TICKETS)
    summary = profiling.sync_batch_summary(raw)
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*request_category", plan(summary))
    assert [r.repeat_rows for r in summary.collect()] == [1]


def test_weeks_of_agents_are_made_in_several_tasks(spark, models):
    spine = spark.createDataFrame([(dt.date(2016, 1, 4),), (dt.date(2016, 3, 7),)], "week_start date")
    grid = marts.agent_week_grid(models.current_agents.coalesce(1), spine)
    assert grid.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert grid.count() == 3 * 10


def test_versions_with_their_stamps_are_sorted_once(models):
    assert plan(incremental.stored_tickets(models.stg_tickets)).count("Sort [") == 1


def test_tickets_of_a_first_batch_are_read_back_without_a_shuffle(spark, models, tmp_path):
    store = incremental.StateStore(str(tmp_path))
    incremental.initial_build(store, models.raw_tickets.limit(0), models.raw_agents.limit(0))
    incremental.apply_ticket_versions(store, 1, 0, models.stg_tickets)
    now = store.current_tickets(spark, 1)
    assert "Exchange" not in plan(now)
    assert sorted((r.ticket_id, r.version_count) for r in now.collect()) == [("A", 1), ("B", 1)]
