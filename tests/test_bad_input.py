"""Input that must not bend or stop a job; all of it is made up."""

import datetime as dt

from pyspark.sql import functions as F

from ticketlens.functions import parsing
from ticketlens.operators import reports
from ticketlens.schemas import RAW_TICKETS
from ticketlens.sources import sheet_export
from ticketlens.streaming import maintain

from .fixtures import GOLDEN_TICKETS, tickets_df


def test_level_and_label_text(spark):
    texts = ["1 - Low", "1 - - x", "-2147483648 - y", "High", "2 - a - b", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    c = F.col("t")
    got = [tuple(r) for r in df.select(parsing.level_value(c), parsing.label_value(c), parsing.level_is_valid(c)).collect()]
    assert got == [
        (1, "Low", True), (1, "- x", True), (-2147483648, "y", False), (None, "", False), (2, "a", True),
        (None, None, False), (None, "", False),
    ]


def test_fields_of_odd_lines(spark):
    lines = ['a,"b,c', 'a,"b,c",d', "", ",,", 'x"y,z"w,v', ",".join(['"q,q"'] * 10_000)]
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    got = [r[0] for r in df.select(sheet_export.split_fields(F.col("t"))).collect()]
    assert got[:5] == [["a", '"b,c'], ["a", '"b,c"', "d"], [""], ["", "", ""], ['x"y,z"w', "v"]]
    assert got[5] == ['"q,q"'] * 10_000


def test_numbers_too_large_for_their_column_are_refused(spark):
    columns = ["export_file", *sheet_export.RAW_TICKET_TEXT_COLUMNS]
    schema = ", ".join(f"{c} string" for c in columns) + ", line_no int, _fivetran_synced timestamp_ntz"
    rows = [
        tuple(days if c == "resolution_time_days_" else None for c in columns) + (i, dt.datetime(2020, 1, 1))
        for i, days in enumerate(["9" * 25, " 4.0", None, "x"])
    ]
    typed, refused = sheet_export.typed_exports(spark.createDataFrame(rows, schema))
    assert {r.line_no for r in refused.collect()} == {0, 3}
    assert {r.line_no: r.resolution_time_days_ for r in typed.collect()} == {1: 4, 2: None}


def test_streams_read_files_and_folders_of_part_files(spark, tmp_path):
    rows = tickets_df(spark, GOLDEN_TICKETS)
    rows.repartition(3).write.parquet(f"{tmp_path}/in/tickets.parquet")
    stream = maintain.read_source_stream(spark, f"{tmp_path}/in", "tickets")
    query = (
        stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state")
        .trigger(availableNow=True).start(f"{tmp_path}/out")
    )
    query.awaitTermination(120)
    assert spark.read.schema(RAW_TICKETS).parquet(f"{tmp_path}/out").count() == len(GOLDEN_TICKETS)


def test_ticket_mix_reports(spark):
    # One level seen with two labels, and one without a dimension row.
    mart = spark.createDataFrame(
        [("Minor", 1, "Low", 1, "P4", True, 6), ("Minor", 1, "Lowest", 1, "P4", True, 2), (None, None, "Low", 1, "P4", True, 2),
         ("Minor", 1, "Low", 1, "P4", False, 10)],
        "severity string, severity_sort int, priority string, priority_sort int, priority_code string, is_resolved boolean, "
        "ticket_count bigint",
    )
    columns = ["severity", "severity_sort", "priority", "priority_sort", "ticket_count", "pct_of_total"]
    share = reports.ticket_mix_share(mart)
    assert share.columns == columns
    assert {tuple(r) for r in share.collect()} == {
        ("Minor", 1, "Low", 1, 6, 60.0), ("Minor", 1, "Lowest", 1, 2, 20.0), (None, None, "Low", 1, 2, 20.0)
    }
    matrix = reports.ticket_mix_matrix(mart)
    assert matrix.columns == ["status", *columns]
    assert ("all", "Minor", 1, "Low", 1, 16, 80.0) in {tuple(r) for r in matrix.collect()}
