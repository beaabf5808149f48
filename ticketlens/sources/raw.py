"""Readers for the raw sources, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlens.schemas import RAW_SCHEMAS


def read_source(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read one raw source.

    ``location`` is either a catalog table name or a Parquet path (anything
    containing '/'). The declared schema is applied so columns are never inferred; a
    source that lacks one of them is an error, since Parquet would give NULLs for it.
    """
    found = spark.read.parquet(location) if "/" in location else spark.table(location)
    if missing := [f.name for f in schema.fields if f.name not in found.columns]:
        raise ValueError(f"{location} has no column {', '.join(missing)}; its columns are {', '.join(found.columns)}")
    if "/" in location:
        return spark.read.schema(schema).parquet(location)
    return found.select(*[found[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def source_path(folder: str, name: str) -> str:
    """Path of the Parquet file of source ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw source ``name`` (tickets, agents, sheet_export_lines, sla_targets) from ``folder``."""
    return read_source(spark, source_path(folder, name), RAW_SCHEMAS[name])


def raw_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "tickets")


def raw_agents(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "agents")


def sheet_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "sheet_export_lines")


def sla_targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "sla_targets")
