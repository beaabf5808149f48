"""Streaming maintenance equals the batch models, across restarts and out-of-order files."""

import os

import pyarrow.parquet as pq

from tests.compare import normalized
from ticketlens.plans.models import Models
from ticketlens.streaming import maintain


def _split(src: str, dst: str, name: str, parts: int, first: int, last: int) -> None:
    """Copy rows of ``src`` into files ``name_<i>.parquet`` for parts first..last-1, rows dealt round robin."""
    table = pq.read_table(src)
    for i in range(first, last):
        rows = [j for j in range(table.num_rows) if j % parts == i]
        pq.write_table(table.take(rows), os.path.join(dst, f"{name}_{i:03d}.parquet"))


def test_stream_restart_equals_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    layout = maintain.StreamLayout(str(tmp_path / "stream"))

    def run():
        tickets = maintain.read_source_stream(spark, str(incoming), "tickets", max_files_per_trigger=1)
        agents = maintain.read_source_stream(spark, str(incoming), "agents", max_files_per_trigger=1)
        maintain.run_available(
            maintain.start_ticket_stream(spark, tickets, layout) + maintain.start_agent_stream(spark, agents, layout)
        )

    _split(f"{folder}/tickets.parquet", str(incoming), "tickets", 4, 0, 2)
    _split(f"{folder}/agents.parquet", str(incoming), "agents", 2, 0, 1)
    run()
    _split(f"{folder}/tickets.parquet", str(incoming), "tickets", 4, 2, 4)
    _split(f"{folder}/agents.parquet", str(incoming), "agents", 2, 1, 2)
    run()
    run()  # nothing new: nothing changes

    full = Models.from_folder(spark, folder)
    got = maintain.models_now(spark, layout)
    for name in ("mart_sla_compliance", "mart_agent_throughput", "int_date_spine", "dim_severity"):
        assert normalized(got[name].collect()) == normalized(full.model(name).collect()), name
    assert normalized(maintain.current_tickets_now(spark, layout).collect()) == normalized(
        full.current_tickets.collect()
    )
    rejects = maintain.quarantine(spark, layout, "tickets")
    expected = full.staging_rejects.filter("source = 'tickets'")
    assert normalized(rejects.collect()) == normalized(expected.collect())
