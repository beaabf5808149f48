"""Reading sources and replacing published tables."""

import pytest

from ticketlens.plans import refresh
from ticketlens.sources.raw import raw_agents


def test_a_missing_column_stops_the_job_and_is_named(spark, data_root, tmp_path):
    agents = spark.read.parquet(f"{data_root}/sf0.001/agents.parquet").withColumnRenamed("email", "mail")
    agents.write.parquet(str(tmp_path / "agents.parquet"))
    with pytest.raises(ValueError, match="no column email"):
        raw_agents(spark, str(tmp_path))


def test_replacing_a_table_does_not_disturb_its_readers(spark, tmp_path):
    layout = refresh.Layout(str(tmp_path), stage_db="s_stage", marts_db="s_marts")
    counts = {}
    before = refresh.publish_model("dim_severity", spark.range(5).toDF("sort_key"), layout, counts)
    again = refresh.publish_model("dim_severity", spark.range(3).toDF("sort_key"), layout, counts)
    assert (before.count(), again.count(), counts) == (5, 3, {"dim_severity": 3})
    assert spark.newSession().table("s_marts.dim_severity").count() == 3
    # Other columns make another table under the same name.
    other = refresh.publish_model("dim_severity", spark.range(2).toDF("level"), layout)
    assert other.columns == ["level"] and other.count() == 2 and before.count() == 5


def test_a_failed_run_leaves_the_table_as_it_was(spark, tmp_path):
    layout = refresh.Layout(str(tmp_path), stage_db="f_stage", marts_db="f_marts")
    refresh.publish_model("dim_severity", spark.range(5).toDF("sort_key"), layout)
    with pytest.raises(Exception, match="made to fail"):
        refresh.publish_model("dim_severity", spark.sql("SELECT raise_error('made to fail') AS sort_key"), layout)
    assert spark.table("f_marts.dim_severity").count() == 5
