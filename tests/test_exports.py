"""Landing and merging spreadsheet exports."""

import datetime as dt

import pytest

from tests.compare import assert_same
from ticketlens import jobs
from ticketlens.operators.current import merge_sheet_exports_sql
from ticketlens.plans.models import over_models
from ticketlens.sources import sheet_export
from ticketlens.sources.sheet_export import INGEST_SHEET_EXPORT_SQL


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(jobs.ingest_sheet_export(spark, folder), folder, INGEST_SHEET_EXPORT_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(jobs.merge_sheet_exports(spark, folder), folder, over_models(merge_sheet_exports_sql()))


def _lines(spark, rows):
    stamp = dt.datetime(2024, 10, 1, 6, 0)
    return spark.createDataFrame(
        [(f, stamp, n, line) for f, n, line in rows], "export_file string, exported_at timestamp_ntz, line_no int, line string"
    )


def test_parse_edge_lines(spark):
    # Made-up export lines: BOM header, CR endings, quotes, blank, repeated header, short and long lines.
    header = "ID Ticket,Agent ID,Employee ID,Date,Issue Type,Request Category,Priority,Severity,Satisfaction Rate,Resolution Time (Days)"
    rows = [
        ("a.csv", 1, "﻿" + header + "\r"),
        ("a.csv", 2, 'HD1,1,2,1/5/2024,"IT ""Request""",System,"1 - Low",2 - Normal,4.0, 3\r'),
        ("a.csv", 3, "\r"),
        ("a.csv", 4, header + "\r"),
        ("a.csv", 5, "HD2,1,2\r"),
        ("a.csv", 6, "HD3,1,2,1/5/2024,IT Error,System,1 - Low,2 - Normal,,,extra\r"),
        ("a.csv", 7, 'HD4,,2,1/5/2024,IT Error,"Sys,tem",1 - Low,2 - Normal,,\r'),
    ]
    landed, quarantine = sheet_export.parse_exports(_lines(spark, rows))
    got = {r["line_no"]: r for r in landed.collect()}
    assert sorted(got) == [2, 7]
    assert got[2]["issue_type"] == 'IT "Request"'
    assert got[2]["satisfaction_rate"] == "4.0" and got[2]["resolution_time_days_"] == " 3"
    assert got[7]["agent_id"] is None and got[7]["request_category"] == "Sys,tem"
    assert sorted(r["line_no"] for r in quarantine.collect()) == [5, 6]
    typed, refused = sheet_export.typed_exports(landed)
    t = {r["line_no"]: r for r in typed.collect()}
    assert t[2]["satisfaction_rate"] == 4 and t[2]["resolution_time_days_"] == 3
    assert refused.count() == 0


def test_landing_twice_adds_nothing(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/sheet_export_lines.parquet")
    landing, quarantine = str(tmp_path / "landing"), str(tmp_path / "quarantine")
    sheet_export.land_exports(lines, landing, quarantine)
    first = spark.read.parquet(landing).count()
    sheet_export.land_exports(lines, landing, quarantine)
    assert spark.read.parquet(landing).count() == first > 0


def test_a_corrected_file_clears_its_quarantine(spark, tmp_path):
    landing, quarantine = str(tmp_path / "landed"), str(tmp_path / "malformed")
    header = "ID Ticket,Agent ID"
    # Made-up files: a.csv is corrected later, b.csv is not.
    first = [("a.csv", 1, header), ("a.csv", 2, "HD1"), ("b.csv", 1, header), ("b.csv", 2, "HD2"), ("b.csv", 3, "HD3,1")]
    sheet_export.land_exports(_lines(spark, first), landing, quarantine)
    still = lambda: sorted(map(tuple, sheet_export.quarantined(spark, quarantine, landing).select("export_file", "line_no").collect()))
    assert still() == [("a.csv", 2), ("b.csv", 2)]
    again = sheet_export.land_exports(_lines(spark, [("a.csv", 1, header), ("a.csv", 2, "HD1,7")]), landing, quarantine)
    assert [(r["export_file"], r["id_ticket"], r["agent_id"]) for r in again.collect()] == [("a.csv", "HD1", "7")]
    assert still() == [("b.csv", 2)]
