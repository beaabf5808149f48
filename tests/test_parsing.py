"""Dates, levels and labels of ticket rows. All texts are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketlens.functions import parsing


@pytest.mark.parametrize("text, level, label", [
    ("3 - High", 3, "High"), ("-2 -  a  - b", -2, "a"), ("4", 4, ""), ("1 - ", 1, ""), ("x - - - y", None, "-"),
    ("1 - Ünï - z", 1, "Ünï"), ("1-Low", None, ""), ("", None, ""), (None, None, None),
])
def test_level_and_label(spark, text, level, label):
    rows = spark.createDataFrame([(text,)], "t string")
    assert tuple(rows.select(parsing.level_value(F.col("t")), parsing.label_value(F.col("t"))).first()) == (level, label)


@pytest.mark.parametrize("text, date", [
    ("2/29/2016", dt.date(2016, 2, 29)), ("02/09/2016", dt.date(2016, 2, 9)), ("2/29/2015", None), ("13/1/2016", None),
    ("2016-01-02", None), ("1/2/16", None), ("1/2/12016", None), (" 1/2/2016", None), (None, None),
])
def test_month_day_year(spark, text, date):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(parsing.parse_month_day_year(F.col("t"))).first()[0] == date


def test_staging_makes_no_arrays_and_formats_no_dates(spark):
    rows = spark.createDataFrame([("3 - High", "1/2/2016")], "p string, d string")
    parsed = rows.select(parsing.level_value(rows.p), parsing.label_value(rows.p), parsing.parse_month_day_year(rows.d))
    found = parsed._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "split" not in found and "gettimestamp" not in found
