"""Full refresh publishes every model, with descriptions, and is repeatable."""

from tests.compare import assert_same, normalized
from ticketlens.plans import refresh
from ticketlens.plans.models import MODEL_NAMES, Models
from ticketlens.sources.catalog import list_docs
from ticketlens.sources.raw import raw_agents, raw_tickets


def test_full_refresh_counts_and_rerun(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    layout = refresh.Layout(str(tmp_path / "pub"), stage_db="t_stage", marts_db="t_marts")
    counts = refresh.full_refresh(raw_tickets(spark, folder), raw_agents(spark, folder), layout)
    assert_same(counts, folder, refresh.full_refresh_sql())
    before = {n: normalized(spark.table(f"t_marts.{n}").collect()) for n in ("mart_sla_compliance", "dim_severity")}
    again = refresh.full_refresh(raw_tickets(spark, folder), raw_agents(spark, folder), layout)
    assert normalized(again.collect()) == normalized(counts.collect())
    for n, rows in before.items():
        assert normalized(spark.table(f"t_marts.{n}").collect()) == rows
    docs = list_docs(spark, ["t_stage", "t_marts"]).collect()
    tables = {r["table_name"] for r in docs if r["column_name"] is None and r["description"]}
    assert tables == set(MODEL_NAMES) - {"stg_tickets", "stg_agents"}
    described = [r for r in docs if r["table_name"] == "mart_sla_compliance" and r["column_name"] == "tickets_within_sla"]
    assert described and described[0]["description"]


def test_published_marts_equal_lazy_models(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    layout = refresh.Layout(str(tmp_path / "pub"), stage_db="o_stage", marts_db="o_marts")
    published = refresh.publish_models(Models.from_folder(spark, folder), layout)
    lazy = Models.from_folder(spark, folder)
    for name in ("mart_agent_throughput", "mart_ticket_mix", "mart_resolution_time"):
        a = normalized(published[name].collect())
        b = normalized(lazy.model(name).collect())
        assert a == b, name
