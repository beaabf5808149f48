"""Full refresh: rebuild and publish every model from the raw sources in one run.

Staged models are published as session views. Rejects and the current-state
tables are written first and read back, so the dimensions, spine and marts are
computed from stored current rows (the lineage is cut there and a lost
executor recomputes from those files, not from the raw sources). Then the
dimensions and spine are written and read back, and the marts are built from
the stored tables. Every table is replaced on each run, so a rerun on
unchanged input leaves the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ticketlens.operators import current, marts
from ticketlens.plans.models import MODEL_NAMES, Models
from ticketlens.sources.catalog import ensure_database, publish_table, publish_view

DIMENSION_MODELS = ["int_date_spine", "dim_severity", "dim_priority"]
MART_MODELS = [
    "mart_ticket_mix",
    "mart_agent_throughput",
    "mart_resolution_time",
    "mart_sla_compliance",
    "mart_csat_by_category",
    "mart_first_week_resolution_rate",
]


@dataclass(frozen=True)
class Layout:
    """Where a refresh publishes: a base folder and one database per layer."""

    location: str
    stage_db: str = "helpdesk_stage"
    marts_db: str = "helpdesk_marts"

    def path(self, database: str, name: str) -> str:
        return f"{self.location.rstrip('/')}/{database}/{name}"

    def database_of(self, name: str) -> str:
        model = name.removesuffix("_changes")  # changed rows stand beside their mart
        return self.marts_db if model in DIMENSION_MODELS + MART_MODELS else self.stage_db


def publish_model(name: str, df: DataFrame, layout: Layout, row_counts: dict[str, int] | None = None) -> DataFrame:
    """Write one model as a table of its layer, in place of the previous one, and read it back."""
    db = layout.database_of(name)
    ensure_database(df.sparkSession, db, f"{layout.location.rstrip('/')}/{db}")
    return publish_table(df, db, name, layout.path(db, name), row_counts=row_counts)


def publish_models(models: Models, layout: Layout, row_counts: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Publish all models; returns each published model as a DataFrame.

    ``row_counts``, if given, gets each model's number of rows. They are counted while
    the tables are written, so that no table and no source is read again for them.
    """
    counts = {} if row_counts is None else row_counts
    published: dict[str, DataFrame] = {}
    publish_view(models.stg_tickets, "stg_tickets")
    publish_view(models.stg_agents, "stg_agents")
    published["stg_tickets"] = models.stg_tickets
    published["stg_agents"] = models.stg_agents

    def write(name: str, df: DataFrame) -> DataFrame:
        published[name] = publish_model(name, df, layout, counts)
        return published[name]

    # The staged rows pass by on their way into the current tables.
    staged_tickets, staged_agents = Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    tickets = current.current_tickets(models.stg_tickets.observe(staged_tickets, rows))
    agents = current.current_agents(models.stg_agents.observe(staged_agents, rows))

    write("staging_rejects", models.staging_rejects)
    current_t = write("current_tickets", tickets)
    current_a = write("current_agents", agents)
    counts |= {"stg_tickets": staged_tickets.get["rows"], "stg_agents": staged_agents.get["rows"]}
    models.use_current(current_t, current_a)

    spine = write("int_date_spine", models.int_date_spine)
    sev = write("dim_severity", models.dim_severity)
    pri = write("dim_priority", models.dim_priority)

    write("mart_ticket_mix", marts.ticket_mix(current_t, sev, pri))
    write("mart_agent_throughput", marts.agent_throughput(current_t, current_a, spine))
    write("mart_resolution_time", marts.resolution_time(current_t))
    write("mart_sla_compliance", marts.sla_compliance(current_t, sev))
    write("mart_csat_by_category", marts.csat_by_category(current_t))
    write("mart_first_week_resolution_rate", marts.first_week_resolution(current_t, sev))
    return published


def full_refresh(raw_tickets: DataFrame, raw_agents: DataFrame, layout: Layout) -> DataFrame:
    """Rebuild and publish every model; returns (model, row_count)."""
    counts: dict[str, int] = {}
    publish_models(Models(raw_tickets, raw_agents), layout, counts)
    rows = [(name, counts[name]) for name in MODEL_NAMES]
    return raw_tickets.sparkSession.createDataFrame(rows, "model string, row_count bigint")


def full_refresh_sql() -> str:
    """Reference SQL (DuckDB): the row count of every model after a refresh."""
    from ticketlens.plans.models import over_models

    body = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS model, count(*)::BIGINT AS row_count FROM {name}" for name in MODEL_NAMES
    )
    return over_models(body)
