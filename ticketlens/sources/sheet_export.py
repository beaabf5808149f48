"""Landing spreadsheet CSV exports that arrive as raw text lines.

Each export file is one CSV document split into (file, line number, line)
rows. Parsing is done with built-in expressions on every line in parallel:
the header of each file is joined to its lines (one small row per file), and
fields are split on commas outside double quotes with a regular expression,
so no line ever passes through Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ticketlens.schemas import RAW_TICKET_TEXT_COLUMNS

# A comma and the field after it, in which quoted stretches may hold commas; an open quote runs to the end of the line.
# Possessive repeats keep the match linear and its stack flat on lines of any length.
FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+"?+)*+)'
# A whole field wrapped in double quotes.
QUOTED_FIELD = r'(?s)\A"(.*)"\z'
BYTE_ORDER_MARK = "﻿"
# Numbers as exported: optional spaces and sign, digits, optionally a fraction of zeros.
EXPORTED_INTEGER = r"\A *([+-]?[0-9]+)(\.0+)? *\z"
NUMERIC_TEXT_COLUMNS = ["agent_id", "employee_id", "satisfaction_rate", "resolution_time_days_"]

LANDED_COLUMNS = ["export_file", "line_no"] + RAW_TICKET_TEXT_COLUMNS + ["_fivetran_synced"]


def header_name(display: Column) -> Column:
    """Display name to column name: lower case, runs of other characters become '_'."""
    return F.regexp_replace(F.lower(display), "[^a-z0-9]+", "_")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line; quotes stay on the fields (see ``unquote``)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_AFTER_COMMA), F.lit(1))


def unquote(field: Column) -> Column:
    """Strip surrounding double quotes and turn doubled quotes into one."""
    inner = F.regexp_extract(field, QUOTED_FIELD, 1)
    return F.when(field.rlike(QUOTED_FIELD), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _clean(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)
    return lines.select("export_file", "exported_at", "line_no", text.alias("text"))


def parse_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed raw-ticket rows and quarantined lines of export files.

    Returns ``(landed, quarantine)``. Line 1 of each file is its header; blank
    lines and lines equal to the header are skipped; a line whose field count
    differs from the header's is quarantined with its file and line number.
    """
    cleaned = _clean(lines)
    headers = cleaned.filter(F.col("line_no") == 1).select(
        "export_file",
        F.col("text").alias("_header_text"),
        F.transform(split_fields(F.col("text")), lambda f: header_name(unquote(f))).alias("_header"),
    )
    body = cleaned.filter((F.col("line_no") > 1) & (F.col("text") != ""))
    joined = body.join(headers, "export_file").filter(F.col("text") != F.col("_header_text"))
    joined = joined.withColumn("_fields", split_fields(F.col("text")))
    well_formed = F.size("_fields") == F.size("_header")

    quarantine = joined.filter(~well_formed).select(
        "export_file",
        "line_no",
        "text",
        F.lit("field_count").alias("reason"),
    )

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), F.lit(name))
        value = unquote(F.element_at(F.col("_fields"), F.greatest(pos, F.lit(1)).cast("int")))
        return F.when((pos > 0) & (value != ""), value)

    landed = joined.filter(well_formed).select(
        "export_file",
        F.col("line_no").cast("int").alias("line_no"),
        *[field(c).alias(c) for c in RAW_TICKET_TEXT_COLUMNS],
        F.col("exported_at").alias("_fivetran_synced"),
    )
    return landed, quarantine


def replace_files(df: DataFrame, path: str, landing: str) -> None:
    """Write the rows of one landing by export file; only partitions of the files in ``df`` are replaced."""
    df.withColumn("landing", F.lit(landing)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export_file").parquet(path)


def of_last_landing(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """The rows that the last landing of their export file wrote.

    ``manifest`` names each file's last landing. A file that was corrected may have no
    quarantined line any more, so that nothing replaces its old ones; they no longer count.
    """
    return rows.join(manifest.select("export_file", "landing"), ["export_file", "landing"], "left_semi").drop("landing")


def land_exports(lines: DataFrame, landing_path: str, quarantine_path: str, landing: str | None = None) -> DataFrame:
    """Write landed rows and quarantined lines by export file; returns the landed rows of these files.

    Landing the same files again adds nothing. Last of all, the manifest beside the
    landed rows names this landing for each of its files; ``quarantined`` reads the
    lines that are still refused. ``landing`` is a new name unless given.
    """
    spark, landing = lines.sparkSession, landing or uuid.uuid4().hex
    landed, quarantine = parse_exports(lines)
    replace_files(landed, landing_path, landing)
    replace_files(quarantine, quarantine_path, landing)
    files = lines.groupBy("export_file").agg(F.max("exported_at").alias("exported_at"))
    replace_files(files, manifest_path(landing_path), landing)
    stored = spark.read.schema(StructType([*landed.schema, StructField("landing", StringType())])).parquet(landing_path)
    return stored.filter(F.col("landing") == landing).select(landed.columns)


def manifest_path(landing_path: str) -> str:
    return f"{landing_path}-files"


def quarantined(spark: SparkSession, quarantine_path: str, landing_path: str) -> DataFrame:
    """The quarantined lines of each export file's last landing: export_file, line_no, text (if kept), reason."""
    return of_last_landing(spark.read.parquet(quarantine_path), spark.read.parquet(manifest_path(landing_path)))


def typed_exports(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed text rows in the raw ticket types, and lines refused for non-numeric text.

    Numeric fields may carry spaces and a zero fraction (``' 4'``, ``'4.0'``).
    """

    def number(c: str) -> Column:
        return F.regexp_extract(F.col(c), EXPORTED_INTEGER, 1).try_cast("long")

    bad = F.lit(False)
    for c in NUMERIC_TEXT_COLUMNS:  # no number, or one too large for the column
        bad = bad | (F.col(c).isNotNull() & number(c).isNull())
    refused = landed.filter(bad).select(
        "export_file", "line_no", F.lit("non_numeric").alias("reason")
    )
    typed = landed.filter(~bad).select(
        "export_file",
        "line_no",
        "id_ticket",
        number("agent_id").alias("agent_id"),
        number("employee_id").alias("employee_id"),
        "date",
        "issue_type",
        "request_category",
        "priority",
        "severity",
        number("satisfaction_rate").alias("satisfaction_rate"),
        number("resolution_time_days_").alias("resolution_time_days_"),
        "_fivetran_synced",
    )
    return typed, refused


# Reference SQL (DuckDB) over the raw export lines: the landed rows.
LANDED_EXPORTS_SQL = r"""
SELECT export_file, line_no, exported_at, text,
       list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
         lambda f: CASE WHEN regexp_full_match(f, '"(.*)"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                        ELSE f END) AS fields
FROM (
  SELECT export_file, line_no, exported_at,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM sheet_export_lines
)
"""

INGEST_SHEET_EXPORT_SQL = r"""
WITH parsed AS (""" + LANDED_EXPORTS_SQL + r"""),
headers AS (
  SELECT export_file, text AS header_text,
         list_transform(fields, lambda f: regexp_replace(lower(f), '[^a-z0-9]+', '_', 'g')) AS header
  FROM parsed WHERE line_no = 1
)
SELECT p.export_file, p.line_no,
       nullif(p.fields[list_position(h.header, 'id_ticket')], '') AS id_ticket,
       nullif(p.fields[list_position(h.header, 'agent_id')], '') AS agent_id,
       nullif(p.fields[list_position(h.header, 'employee_id')], '') AS employee_id,
       nullif(p.fields[list_position(h.header, 'date')], '') AS date,
       nullif(p.fields[list_position(h.header, 'issue_type')], '') AS issue_type,
       nullif(p.fields[list_position(h.header, 'request_category')], '') AS request_category,
       nullif(p.fields[list_position(h.header, 'priority')], '') AS priority,
       nullif(p.fields[list_position(h.header, 'severity')], '') AS severity,
       nullif(p.fields[list_position(h.header, 'satisfaction_rate')], '') AS satisfaction_rate,
       nullif(p.fields[list_position(h.header, 'resolution_time_days_')], '') AS resolution_time_days_,
       p.exported_at AS _fivetran_synced
FROM parsed p JOIN headers h USING (export_file)
WHERE p.line_no > 1 AND p.text <> '' AND p.text <> h.header_text AND len(p.fields) = len(h.header)
"""
