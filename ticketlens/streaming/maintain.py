"""Continuous maintenance of current tickets, the SLA mart and agent throughput.

Raw sync rows are read as file streams. Each micro-batch is staged with the
batch rules; refused rows go to a Parquet quarantine through Spark's
exactly-once file sink. ``foreachBatch`` applies accepted rows to versioned state:
micro-batch ``b`` turns the last committed version into version ``b + 1`` and
then records a commit. A restarted query replays an uncommitted micro-batch
with the same rows, so rewriting that version gives the same tables: nothing is
lost or applied twice. A row that a later file repeats changes nothing, since every
stored ticket knows the load stamps of its versions. The query itself keeps no state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import staging
from ticketlens.plans import incremental
from ticketlens.schemas import RAW_AGENTS, RAW_TICKETS


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one maintained installation: state, quarantine and checkpoints."""

    root: str

    @property
    def tickets_state(self) -> incremental.StateStore:
        return incremental.StateStore(f"{self.root}/tickets_state")

    @property
    def agents_state(self) -> incremental.StateStore:
        return incremental.StateStore(f"{self.root}/agents_state")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def read_source_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream source ``name`` in ``folder``, oldest file first: ``name*.parquet``, files or folders of part files."""
    schema = {"tickets": RAW_TICKETS, "agents": RAW_AGENTS}[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _ensure_initial(store: incremental.StateStore, spark: SparkSession, raw_t: DataFrame, raw_a: DataFrame) -> None:
    """Version 0: every table, empty."""
    if store.last_committed(spark) is None:
        incremental.initial_build(store, raw_t.limit(0), raw_a.limit(0))
        store.commit(spark, 0, {"batch": -1})


def _empty_raw(spark: SparkSession):
    return spark.createDataFrame([], RAW_TICKETS), spark.createDataFrame([], RAW_AGENTS)


def start_ticket_quarantine(raw_stream: DataFrame, layout: StreamLayout, available_now: bool = True):
    """Start the query that appends refused ticket rows to the quarantine; returns it."""
    writer = (
        staging.ticket_rejects(raw_stream).writeStream.format("parquet")
        .option("path", f"{layout.quarantine}/tickets")
        .option("checkpointLocation", layout.checkpoint("ticket_rejects"))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_ticket_stream(
    spark: SparkSession,
    raw_stream: DataFrame,
    layout: StreamLayout,
    available_now: bool = True,
    after_batch: Callable[[SparkSession], object] | None = None,
):
    """Start the two ticket queries (quarantine and versions); returns them.

    ``after_batch`` is called after each committed batch, for example to publish a mart.
    """
    store = layout.tickets_state
    _ensure_initial(store, spark, *_empty_raw(spark))
    versions = staging.stage_tickets(raw_stream).filter(F.col("ticket_id").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        prev = min(store.last_committed(batch.sparkSession)[0], version - 1)
        # The micro-batch is read twice where earlier tickets are looked up, so it is staged once and
        # written for that. Version 0 has no tickets.
        rows = store.write(version, "batch_rows", batch) if prev else batch
        incremental.apply_ticket_versions(store, version, prev, rows)
        store.commit(batch.sparkSession, version, {"batch": batch_id})
        if after_batch:
            after_batch(batch.sparkSession)

    q_versions = versions.writeStream.foreachBatch(apply).option("checkpointLocation", layout.checkpoint("ticket_versions"))
    if available_now:
        q_versions = q_versions.trigger(availableNow=True)
    return [start_ticket_quarantine(raw_stream, layout, available_now), q_versions.start()]


def start_agent_stream(spark: SparkSession, raw_stream: DataFrame, layout: StreamLayout, available_now: bool = True):
    """Start the agent queries (quarantine and current agents); returns them."""
    store = layout.agents_state
    _ensure_initial(store, spark, *_empty_raw(spark))

    refused = staging.agent_rejects(raw_stream)
    q_rejects = (
        refused.writeStream.format("parquet")
        .option("path", f"{layout.quarantine}/agents")
        .option("checkpointLocation", layout.checkpoint("agent_rejects"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        prev = min(store.last_committed(batch.sparkSession)[0], version - 1)
        rows = store.write(version, "batch_rows", batch)
        incremental.apply_agent_rows(store, version, prev, rows)
        store.commit(batch.sparkSession, version, {"batch": batch_id})

    q_agents = (
        staging.stage_agents(raw_stream)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", layout.checkpoint("agent_versions"))
    )
    if available_now:
        q_rejects, q_agents = q_rejects.trigger(availableNow=True), q_agents.trigger(availableNow=True)
    return [q_rejects.start(), q_agents.start()]


def run_available(queries) -> None:
    """Wait until the available-now queries have processed everything."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def current_tickets_now(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    store = layout.tickets_state
    return store.current_tickets(spark, store.last_committed(spark)[0])


def models_now(spark: SparkSession, layout: StreamLayout) -> dict[str, DataFrame]:
    """Published models from the latest committed ticket and agent state."""
    t_store, a_store = layout.tickets_state, layout.agents_state
    state = {
        name: t_store.read(spark, t_store.last_committed(spark)[0], name)
        for name in incremental.STATE_TABLES
        if name != "row_counts"
    }
    a_version = a_store.last_committed(spark)
    agents = (
        a_store.read(spark, a_version[0], "current_agents")
        if a_version is not None
        else spark.createDataFrame([], "agent_id bigint, full_name string")
    )
    return incremental.publish_from_state(state, agents)


def quarantine(spark: SparkSession, layout: StreamLayout, source: str) -> DataFrame:
    return spark.read.schema("source string, record_id string, source_load_timestamp timestamp_ntz, reasons array<string>").parquet(
        f"{layout.quarantine}/{source}"
    )
