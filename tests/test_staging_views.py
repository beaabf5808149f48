"""Lasting views show the staged rows to any session, also rows that land later."""

import shutil

import pytest

from tests.compare import assert_same, duckdb_rows, normalized
from ticketlens.plans.models import Models, over_models
from ticketlens.plans.staging_views import STAGING_VIEWS_SQL, VIEW_NAMES, publish_staging_views


@pytest.fixture
def database(spark):
    spark.sql("CREATE DATABASE lasting_views")
    yield "lasting_views"
    spark.sql("DROP DATABASE lasting_views CASCADE")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_views_equal_the_models(spark, data_root, scale, database):
    folder = f"{data_root}/{scale}"
    for _ in range(2):  # again, in place of the first views
        described = publish_staging_views(spark, f"{folder}/tickets.parquet", f"{folder}/agents.parquet", database)
    assert_same(described, folder, over_models(STAGING_VIEWS_SQL))
    models, later = Models.from_folder(spark, folder), spark.newSession()
    for name in VIEW_NAMES:
        view = later.table(f"{database}.{name}")
        assert view.dtypes == models.model(name).dtypes
        assert normalized(view.collect()) == normalized(models.model(name).collect()), name


def test_rows_that_land_later_show(spark, data_root, tmp_path, database):
    landing = tmp_path / "tickets.parquet"
    landing.mkdir()
    agents = f"{data_root}/odd/agents.parquet"
    spark.read.parquet(f"{data_root}/odd/tickets.parquet").limit(0).write.mode("overwrite").parquet(str(landing))
    described = publish_staging_views(spark, str(landing), agents, database).filter("model <> 'stg_agents'").collect()
    assert len(described) == 15 and {(r.row_count, r.filled_count) for r in described} == {(0, 0)}
    shutil.copy(f"{data_root}/odd/tickets.parquet", landing / "part-late.parquet")
    _, expected = duckdb_rows(f"{data_root}/odd", over_models("SELECT * FROM int_date_spine"))
    assert normalized(spark.newSession().table(f"{database}.int_date_spine").collect()) == normalized(expected)
