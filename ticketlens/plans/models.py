"""The model graph: every staged, dimension, spine and mart model from the raw sources.

``Models`` composes the operators lazily and memoises each model, so one job
reads each source once and Catalyst sees the whole plan. Call
``materialize_current`` to cut the lineage under the current-state tables when
many models are built from them in one run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators import current, dims, marts, staging
from ticketlens.session import stored
from ticketlens.sources.raw import raw_agents, raw_tickets

# Model names in build order.
MODEL_NAMES = [
    "stg_tickets",
    "stg_agents",
    "staging_rejects",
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


class Models:
    """Lazily built models over one pair of raw ticket and agent DataFrames."""

    def __init__(self, raw_tickets: DataFrame, raw_agents: DataFrame):
        self.raw_tickets = raw_tickets
        self.raw_agents = raw_agents
        self._current_tickets: DataFrame | None = None
        self._current_agents: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Models":
        return cls(raw_tickets(spark, folder), raw_agents(spark, folder))

    @cached_property
    def stg_tickets(self) -> DataFrame:
        return staging.stage_tickets(self.raw_tickets)

    @cached_property
    def stg_agents(self) -> DataFrame:
        return staging.stage_agents(self.raw_agents)

    @cached_property
    def staging_rejects(self) -> DataFrame:
        return staging.staging_rejects(self.raw_tickets, self.raw_agents)

    @property
    def current_tickets(self) -> DataFrame:
        if self._current_tickets is None:
            self._current_tickets = current.current_tickets(self.stg_tickets)
        return self._current_tickets

    def tickets_with(self, *columns: str) -> DataFrame:
        """These columns of the current tickets, merged without the others unless the table is there already."""
        if self._current_tickets is None:
            return current.current_ticket_columns(self.stg_tickets, list(columns))
        return self._current_tickets.select(*columns)

    @property
    def current_agents(self) -> DataFrame:
        if self._current_agents is None:
            self._current_agents = current.current_agents(self.stg_agents)
        return self._current_agents

    def materialize_current(self) -> "Models":
        """Write the current-state tables once to a shared folder and read them back.

        Later models then read the stored rows instead of re-running the
        staging and merge plans once per branch, and a lost executor recomputes
        from those files rather than from the raw sources. Each run has files of
        its own, so that results of earlier runs stay readable.
        """
        return self.use_current(
            stored(self.current_tickets, "current-tickets"), stored(self.current_agents, "current-agents")
        )

    def use_current(self, tickets: DataFrame, agents: DataFrame) -> "Models":
        """Build every later model from the given (for example published) current tables."""
        self._current_tickets = tickets
        self._current_agents = agents
        for name in [n for n in MODEL_NAMES if n not in ("stg_tickets", "stg_agents", "staging_rejects")]:
            self.__dict__.pop(name, None)
        return self

    @cached_property
    def int_date_spine(self) -> DataFrame:
        return dims.week_spine(self.tickets_with("ticket_date", "resolution_days"))

    @cached_property
    def dim_severity(self) -> DataFrame:
        return dims.severity_dim(self.tickets_with("severity_level", "severity_label"))

    @cached_property
    def dim_priority(self) -> DataFrame:
        return dims.priority_dim(self.tickets_with("priority_level", "priority_label"))

    @cached_property
    def mart_ticket_mix(self) -> DataFrame:
        return marts.ticket_mix_alone(
            self.tickets_with("severity_level", "severity_label", "priority_level", "priority_label", "resolution_days")
        )

    @cached_property
    def mart_agent_throughput(self) -> DataFrame:
        # Small, and read for the weeks' bounds as well as for the counts.
        weeks = stored(marts.agent_weeks(self.tickets_with("agent_id", "ticket_date", "resolution_days")), "agent-weeks")
        return marts.agent_throughput_from_weeks(weeks, self.current_agents)

    @cached_property
    def mart_resolution_time(self) -> DataFrame:
        return marts.resolution_time(self.tickets_with("issue_type", "request_category", "resolution_days"))

    @cached_property
    def mart_sla_compliance(self) -> DataFrame:
        return marts.sla_compliance_alone(
            self.tickets_with(
                "ticket_date", "issue_type", "request_category", "severity_level", "severity_label", "resolution_days"
            )
        )

    @cached_property
    def mart_csat_by_category(self) -> DataFrame:
        return marts.csat_by_category(self.tickets_with("request_category", "satisfaction_rate"))

    @cached_property
    def mart_first_week_resolution_rate(self) -> DataFrame:
        return marts.first_week_resolution_alone(
            self.tickets_with("ticket_date", "request_category", "severity_level", "severity_label", "resolution_days")
        )

    def model(self, name: str) -> DataFrame:
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)


def model_ctes() -> list[tuple[str, str]]:
    """Reference SQL (DuckDB) of every model, as CTEs over the raw tables."""
    from ticketlens.operators.current import CURRENT_AGENTS_SQL, CURRENT_TICKETS_SQL
    from ticketlens.operators.dims import DIM_PRIORITY_SQL, DIM_SEVERITY_SQL, INT_DATE_SPINE_SQL
    from ticketlens.operators.marts import (
        MART_AGENT_THROUGHPUT_SQL,
        MART_CSAT_BY_CATEGORY_SQL,
        MART_FIRST_WEEK_RESOLUTION_RATE_SQL,
        MART_RESOLUTION_TIME_SQL,
        MART_SLA_COMPLIANCE_SQL,
        MART_TICKET_MIX_SQL,
    )
    from ticketlens.operators.staging import STAGING_CTES, STAGING_REJECTS_SQL

    return STAGING_CTES + [
        ("staging_rejects", STAGING_REJECTS_SQL),
        ("current_tickets", CURRENT_TICKETS_SQL),
        ("current_agents", CURRENT_AGENTS_SQL),
        ("dim_severity", DIM_SEVERITY_SQL),
        ("dim_priority", DIM_PRIORITY_SQL),
        ("int_date_spine", INT_DATE_SPINE_SQL),
        ("mart_ticket_mix", MART_TICKET_MIX_SQL),
        ("mart_agent_throughput", MART_AGENT_THROUGHPUT_SQL),
        ("mart_resolution_time", MART_RESOLUTION_TIME_SQL),
        ("mart_sla_compliance", MART_SLA_COMPLIANCE_SQL),
        ("mart_csat_by_category", MART_CSAT_BY_CATEGORY_SQL),
        ("mart_first_week_resolution_rate", MART_FIRST_WEEK_RESOLUTION_RATE_SQL),
    ]


def over_models(body: str) -> str:
    """A full reference query: ``body`` may read any model by name."""
    from ticketlens.functions.sqltext import with_ctes

    return with_ctes(body, model_ctes())
