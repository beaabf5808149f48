"""Jobs run twice with a home folder replace or continue what the first run left."""

import pytest

from tests.compare import assert_same, normalized
from ticketlens import jobs
from ticketlens.plans.models import over_models
from ticketlens.session import HOME_SETTING


@pytest.fixture
def home(spark, tmp_path):
    spark.conf.set(HOME_SETTING, str(tmp_path))
    yield tmp_path
    spark.conf.unset(HOME_SETTING)
    for db in ("helpdesk_stage", "helpdesk_marts"):
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")


def test_tables_are_replaced_under_fixed_names(spark, data_root, home):
    jobs.mart_resolution_time(spark, f"{data_root}/odd")
    folder = f"{data_root}/sf0.001"
    jobs.mart_resolution_time(spark, folder)
    assert_same(spark.table("helpdesk_marts.mart_resolution_time"), folder, over_models("SELECT * FROM mart_resolution_time"))
    # A catalog that has forgotten the table, as a new session without a metastore has.
    spark.sql("DROP TABLE helpdesk_marts.mart_resolution_time")
    again = jobs.mart_resolution_time(spark, folder)
    assert_same(again, folder, over_models("SELECT * FROM mart_resolution_time"))


def test_exports_are_landed_once(spark, data_root, home):
    folder = f"{data_root}/sf0.001"
    first = jobs.ingest_sheet_export(spark, folder).count()
    assert jobs.ingest_sheet_export(spark, folder).count() == first > 0
    assert spark.read.parquet(str(home / "sheet-exports/landed")).count() == first
    merged = normalized(jobs.merge_sheet_exports(spark, folder).collect())
    jobs.current_tickets(spark, folder)  # merges synced rows alone and leaves the exports' table as it is
    assert normalized(spark.table("helpdesk_stage.current_tickets_with_exports").collect()) == merged


def test_quarantine_stream_resumes(spark, data_root, home):
    folder = f"{data_root}/odd"
    sql = over_models("SELECT * FROM staging_rejects WHERE source = 'tickets'")
    assert_same(jobs.stream_ticket_rejects(spark, folder), folder, sql)
    assert_same(jobs.stream_ticket_rejects(spark, folder), folder, sql)
