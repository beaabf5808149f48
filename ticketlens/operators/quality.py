"""Data checks: each returns the offending rows, so an empty result is a pass.

The generic checks (not NULL, unique, accepted values, relationships, ...) are
plain DataFrame functions; the named checks apply them to the staged, current
and mart models; ``run_checks`` evaluates every declared check and reports
failures per check, combining all row-level checks of a model into one pass.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import labels

COMPANY_EMAIL_DOMAIN = "example.com"
# Reference date for open dates: nothing may be opened after it.
DEFAULT_AS_OF = dt.date(2025, 1, 3)


# ------------------------------------------------------------ predicates
def email_format_ok(email: Column, domain: str = COMPANY_EMAIL_DOMAIN) -> Column:
    """``first.last@domain`` with further dots allowed; the domain is literal."""
    pattern = r"\A[^@\s]+\.[^@\s]+@" + re.escape(domain) + r"\z"
    return email.rlike(pattern)


def date_parts_invalid(year: Column, month: Column, day: Column) -> Column:
    """True when all three parts are present but form no real calendar date."""
    present = year.isNotNull() & month.isNotNull() & day.isNotNull()
    text = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), month.cast("string"), F.lit("-"), day.cast("string"))
    return present & F.try_to_date(text, "yyyy-M-d").isNull()


# -------------------------------------------------------- generic checks
def not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def unique(df: DataFrame, *cols: str, count_name: str = "n_records") -> DataFrame:
    """Each value (or composite grain) with no NULL part that occurs more than once."""
    rows = df
    for c in cols:
        rows = rows.filter(F.col(c).isNotNull())
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Each distinct non-NULL value outside ``values``, with its count."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def relationships(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    keyed = child.filter(F.col(col).isNotNull())
    return keyed.join(keys, keyed[col] == F.col("_parent_key"), "left_anti")


def non_negative(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col) < 0)


def not_in_future(df: DataFrame, col: str, as_of: dt.date | None = None) -> DataFrame:
    limit = F.lit(as_of) if as_of is not None else F.current_date()
    return df.filter(F.col(col) > limit)


def numerator_lte_denominator(df: DataFrame, numerator: str, denominator: str) -> DataFrame:
    return df.filter(F.col(numerator) > F.col(denominator)).select(numerator, denominator)


# ----------------------------------------------------------- named checks
def check_ticket_id_not_null(stg_tickets: DataFrame) -> DataFrame:
    return not_null(stg_tickets, "ticket_id")


def check_ticket_id_unique(stg_tickets: DataFrame) -> DataFrame:
    return unique(stg_tickets, "ticket_id")


def check_ticket_accepted_values(current: DataFrame) -> DataFrame:
    """(column_name, value, n_records) for issue type, category and score outside their lists."""
    parts = []
    for col, values in (
        ("issue_type", labels.ISSUE_TYPES),
        ("request_category", labels.REQUEST_CATEGORIES),
        ("satisfaction_rate", labels.SATISFACTION_SCORES),
    ):
        bad = accepted_values(current, col, values)
        parts.append(bad.select(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value"), "n_records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_ticket_agent_relationship(current: DataFrame, agents: DataFrame) -> DataFrame:
    return relationships(current, "agent_id", agents, "agent_id").select("ticket_id", "agent_id")


def check_resolution_non_negative(current: DataFrame) -> DataFrame:
    return non_negative(current, "resolution_days").select("ticket_id", "resolution_days")


def check_ticket_date_not_in_future(current: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return not_in_future(current, "ticket_date", as_of).select("ticket_id", "ticket_date")


SLA_GROUP_COLUMNS = ["month_start", "issue_type", "request_category", "severity", "severity_tier", "severity_sort"]


def check_sla_counts_within_total(sla_mart: DataFrame) -> DataFrame:
    parts = []
    for col in ("tickets_within_sla", "tickets_breached_sla"):
        bad = sla_mart.filter(F.col(col) > F.col("resolved_ticket_count"))
        parts.append(
            bad.select(
                *SLA_GROUP_COLUMNS,
                F.lit(col).alias("check_column"),
                F.col(col).alias("numerator"),
                F.col("resolved_ticket_count").alias("denominator"),
            )
        )
    return parts[0].unionByName(parts[1])


def check_level_label_pairs(current: DataFrame) -> DataFrame:
    """One row per ticket and field whose (level, label) matches no allowed pair."""
    fields = F.array(
        F.struct(
            F.lit("priority").alias("field"),
            F.col("priority_level").alias("level"),
            F.col("priority_label").alias("label"),
            labels.pair_is_allowed(F.col("priority_level"), F.col("priority_label"), labels.ALLOWED_PRIORITY_PAIRS).alias(
                "ok"
            ),
        ),
        F.struct(
            F.lit("severity").alias("field"),
            F.col("severity_level").alias("level"),
            F.col("severity_label").alias("label"),
            labels.pair_is_allowed(F.col("severity_level"), F.col("severity_label"), labels.ALLOWED_SEVERITY_PAIRS).alias(
                "ok"
            ),
        ),
    )
    flagged = current.select("ticket_id", F.inline(F.filter(fields, lambda f: ~f["ok"])))
    return flagged.select("ticket_id", "field", "level", "label")


def check_agent_email_format(agents: DataFrame, domain: str = COMPANY_EMAIL_DOMAIN) -> DataFrame:
    return agents.filter(F.col("email").isNotNull() & ~email_format_ok(F.col("email"), domain)).select(
        "agent_id", "email"
    )


def check_agent_date_of_birth(agents: DataFrame) -> DataFrame:
    return agents.filter(
        date_parts_invalid(F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth"))
    ).select("agent_id", "year_of_birth", "month_of_birth", "day_of_birth")


SLA_DECLARED_GRAIN = ["month_start", "issue_type", "request_category", "severity_tier"]


def check_sla_grain_unique(sla_mart: DataFrame) -> DataFrame:
    return unique(sla_mart, *SLA_DECLARED_GRAIN, count_name="n_rows")


def check_dim_sort_key_unique(dim_severity: DataFrame, dim_priority: DataFrame) -> DataFrame:
    sev = unique(dim_severity, "sort_key").select(F.lit("severity").alias("dimension"), "sort_key", "n_records")
    pri = unique(dim_priority, "sort_key").select(F.lit("priority").alias("dimension"), "sort_key", "n_records")
    return sev.unionByName(pri)


# ------------------------------------------------------- the check report
@dataclass(frozen=True)
class Check:
    """One declared check of a model column (or grain)."""

    model: str
    kind: str
    columns: tuple[str, ...]
    args: dict = field(default_factory=dict, hash=False, compare=False)
    severity: str = "error"


def _row_predicate(check: Check) -> Column:
    """For row-level checks: true on an offending row."""
    cols = [F.col(c) for c in check.columns]
    if check.kind == "not_null":
        return cols[0].isNull()
    if check.kind == "accepted_values":
        return cols[0].isNotNull() & ~cols[0].isin(check.args["values"])
    if check.kind == "non_negative":
        return cols[0] < 0
    if check.kind == "not_in_future":
        return cols[0] > F.lit(check.args["as_of"])
    if check.kind == "numerator_lte_denominator":
        return cols[0] > F.col(check.args["denominator"])
    if check.kind == "level_label_pairs":
        return ~labels.pair_is_allowed(cols[0], cols[1], check.args["pairs"])
    if check.kind == "email_format":
        return cols[0].isNotNull() & ~email_format_ok(cols[0], check.args["domain"])
    if check.kind == "date_of_birth":
        return date_parts_invalid(F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth"))
    raise ValueError(check.kind)


SET_KINDS = ("unique", "relationships")


def declared_checks(as_of: dt.date = DEFAULT_AS_OF, domain: str = COMPANY_EMAIL_DOMAIN) -> list[Check]:
    """All declared checks of the staged, spine, dimension and mart models."""
    L = labels
    checks: list[Check] = []

    def add(model, kind, *cols, severity="error", **args):
        checks.append(Check(model, kind, tuple(cols), args, severity))

    # staged tickets
    add("stg_tickets", "unique", "ticket_id")
    add("stg_tickets", "not_null", "ticket_id")
    # Ticket contents are checked on the current version of each ticket.
    add("current_tickets", "relationships", "agent_id", severity="warn", parent="current_agents", field="agent_id")
    add("current_tickets", "not_in_future", "ticket_date", as_of=as_of)
    add("current_tickets", "accepted_values", "satisfaction_rate", values=L.SATISFACTION_SCORES)
    add("current_tickets", "non_negative", "resolution_days")
    add("current_tickets", "level_label_pairs", "priority_level", "priority_label", pairs=L.ALLOWED_PRIORITY_PAIRS)
    add("current_tickets", "level_label_pairs", "severity_level", "severity_label", pairs=L.ALLOWED_SEVERITY_PAIRS)
    # staged agents
    add("stg_agents", "unique", "agent_id")
    add("stg_agents", "not_null", "agent_id")
    add("current_agents", "date_of_birth", "agent_id")
    add("current_agents", "email_format", "email", domain=domain)
    # week spine
    add("int_date_spine", "unique", "week_start")
    for c in ("week_start", "month_start"):
        add("int_date_spine", "not_null", c)
    # dimensions
    add("dim_severity", "unique", "sort_key")
    add("dim_severity", "unique", "raw_label")
    for c in ("sort_key", "raw_label", "display_label", "business_tier"):
        add("dim_severity", "not_null", c)
    add("dim_severity", "accepted_values", "business_tier", values=L.SEVERITY_TIER_VALUES)
    add("dim_priority", "unique", "sort_key")
    add("dim_priority", "unique", "raw_label")
    for c in ("sort_key", "raw_label", "display_label", "p_code", "business_tier"):
        add("dim_priority", "not_null", c)
    add("dim_priority", "accepted_values", "p_code", values=L.PRIORITY_CODE_VALUES)
    add("dim_priority", "accepted_values", "business_tier", values=L.PRIORITY_TIER_VALUES)
    # ticket mix
    add("mart_ticket_mix", "unique", "severity", "priority", "is_resolved")
    for c in ("severity", "severity_sort", "priority", "priority_sort", "is_resolved", "ticket_count"):
        add("mart_ticket_mix", "not_null", c)
    add("mart_ticket_mix", "accepted_values", "severity", values=L.SEVERITY_DISPLAY_VALUES)
    add("mart_ticket_mix", "accepted_values", "severity_tier", values=L.SEVERITY_TIER_VALUES)
    add("mart_ticket_mix", "accepted_values", "priority", values=L.PRIORITY_DISPLAY_VALUES)
    add("mart_ticket_mix", "accepted_values", "priority_code", values=L.PRIORITY_CODE_VALUES)
    add("mart_ticket_mix", "accepted_values", "priority_tier", values=L.PRIORITY_TIER_VALUES)
    add("mart_ticket_mix", "accepted_values", "is_resolved", values=[True, False])
    add("mart_ticket_mix", "non_negative", "ticket_count")
    # agent throughput
    add("mart_agent_throughput", "unique", "agent_id", "week_start")
    for c in ("agent_id", "agent_name", "week_start", "tickets_resolved"):
        add("mart_agent_throughput", "not_null", c)
    add(
        "mart_agent_throughput", "relationships", "agent_id", severity="warn", parent="current_agents", field="agent_id"
    )
    add("mart_agent_throughput", "non_negative", "tickets_resolved")
    # resolution time
    add("mart_resolution_time", "unique", "issue_type", "request_category")
    for c in ("issue_type", "request_category", "tickets_resolved"):
        add("mart_resolution_time", "not_null", c)
    add("mart_resolution_time", "accepted_values", "issue_type", values=L.ISSUE_TYPES)
    add("mart_resolution_time", "accepted_values", "request_category", values=L.REQUEST_CATEGORIES)
    for c in ("tickets_resolved", "median_resolution_days", "p75_resolution_days", "p95_resolution_days"):
        add("mart_resolution_time", "non_negative", c)
    # SLA compliance
    add("mart_sla_compliance", "unique", *SLA_DECLARED_GRAIN)
    sla_cols = (
        "month_start", "issue_type", "request_category", "severity", "severity_tier", "severity_sort",
        "sla_target_days", "resolved_ticket_count", "tickets_within_sla", "tickets_breached_sla",
    )
    for c in sla_cols:
        add("mart_sla_compliance", "not_null", c)
    add("mart_sla_compliance", "accepted_values", "issue_type", values=L.ISSUE_TYPES)
    add("mart_sla_compliance", "accepted_values", "request_category", values=L.REQUEST_CATEGORIES)
    add("mart_sla_compliance", "accepted_values", "severity", values=L.SEVERITY_DISPLAY_VALUES)
    add("mart_sla_compliance", "accepted_values", "severity_tier", values=L.SEVERITY_TIER_VALUES)
    add("mart_sla_compliance", "accepted_values", "sla_target_days", values=[3])
    for c in ("resolved_ticket_count", "tickets_within_sla", "tickets_breached_sla"):
        add("mart_sla_compliance", "non_negative", c)
    for c in ("tickets_within_sla", "tickets_breached_sla"):
        add("mart_sla_compliance", "numerator_lte_denominator", c, denominator="resolved_ticket_count")
    # CSAT
    add("mart_csat_by_category", "unique", "request_category")
    add("mart_csat_by_category", "accepted_values", "request_category", values=L.REQUEST_CATEGORIES)
    for c in ("request_category", "responses", "csat_points_sum", "avg_csat", "promoters", "detractors"):
        add("mart_csat_by_category", "not_null", c)
    for c in ("responses", "csat_points_sum", "promoters", "detractors"):
        add("mart_csat_by_category", "non_negative", c)
    for c in ("promoters", "detractors"):
        add("mart_csat_by_category", "numerator_lte_denominator", c, denominator="responses")
    # first-week resolution
    add("mart_first_week_resolution_rate", "unique", "month_start", "request_category", "severity_tier")
    fw_cols = (
        "month_start", "request_category", "severity", "severity_tier", "severity_sort", "total_resolved",
        "resolved_within_7_days",
    )
    for c in fw_cols:
        add("mart_first_week_resolution_rate", "not_null", c)
    add("mart_first_week_resolution_rate", "accepted_values", "request_category", values=L.REQUEST_CATEGORIES)
    add("mart_first_week_resolution_rate", "accepted_values", "severity", values=L.SEVERITY_DISPLAY_VALUES)
    add("mart_first_week_resolution_rate", "accepted_values", "severity_tier", values=L.SEVERITY_TIER_VALUES)
    for c in ("total_resolved", "resolved_within_7_days"):
        add("mart_first_week_resolution_rate", "non_negative", c)
    add(
        "mart_first_week_resolution_rate",
        "numerator_lte_denominator",
        "resolved_within_7_days",
        denominator="total_resolved",
    )
    return checks


REPORT_COLUMNS = ["model", "check", "column_name", "severity", "failures", "status"]


def _findings(check: Check, number: int) -> Column:
    """What one row contributes to a check: its number and a key, or NULL for nothing.

    Set checks need every complete key; row checks count their offending rows under one key.
    """
    if check.kind not in SET_KINDS:
        return F.when(_row_predicate(check), F.struct(F.lit(number).alias("number"), F.lit("").alias("key")))
    complete = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in check.columns))
    parts = [F.col(c).cast("string") for c in check.columns]
    key = parts[0] if len(parts) == 1 else F.to_json(F.array(*parts))
    return F.when(complete, F.struct(F.lit(number).alias("number"), key.alias("key")))


def run_checks(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` and return one report row per check.

    Each model is read once, whatever the number of its checks: a row yields a key for
    every grain and reference and a mark for every rule it breaks, and these are counted
    together, map-side first. Relationships then look up their few different keys.
    """
    spark = next(iter(models.values())).sparkSession
    numbered = list(enumerate(checks))
    groups, known = [], []
    for model in dict.fromkeys(c.model for c in checks):
        found = F.array_compact(F.array(*(_findings(c, i) for i, c in numbered if c.model == model)))
        groups.append(models[model].select(F.inline(found)).groupBy("number", "key").agg(F.count(F.lit(1)).alias("n")))
    for i, check in numbered:
        if check.kind == "relationships":
            parent = models[check.args["parent"]].select(F.col(check.args["field"]).cast("string").alias("key"))
            known.append(parent.filter("key IS NOT NULL").distinct().select(F.lit(i).alias("number"), "key"))
    counted = reduce(DataFrame.unionByName, groups)
    if known:
        matched = reduce(DataFrame.unionByName, known).withColumn("matched", F.lit(True))
        counted = counted.join(matched, ["number", "key"], "left")
    else:
        counted = counted.withColumn("matched", F.lit(None).cast("boolean"))

    rows = [(i, c.model, c.kind, ",".join(c.columns), c.severity) for i, c in numbered]
    declared = spark.createDataFrame(rows, "number int, model string, check string, column_name string, severity string")
    failures = (
        F.when(F.col("check") == "unique", (F.col("n") > 1).cast("long"))
        .when(F.col("check") == "relationships", F.when(F.col("matched").isNull(), F.col("n")))
        .otherwise(F.col("n"))
    )
    report = declared.join(counted, "number", "left").groupBy("number", "model", "check", "column_name", "severity").agg(
        F.coalesce(F.sum(failures), F.lit(0)).alias("failures")
    )
    status = (
        F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail").alias("status")
    )
    return report.select("model", "check", "column_name", "severity", "failures", status)


# Reference SQL (DuckDB) of the named checks, over the models.
CHECK_TICKET_ID_NOT_NULL_SQL = "SELECT * FROM stg_tickets WHERE ticket_id IS NULL"

CHECK_TICKET_ID_UNIQUE_SQL = """
SELECT ticket_id, count(*) AS n_records FROM stg_tickets WHERE ticket_id IS NOT NULL
GROUP BY ticket_id HAVING count(*) > 1
"""

CHECK_TICKET_ACCEPTED_VALUES_SQL = """
SELECT 'issue_type' AS column_name, issue_type AS value, count(*) AS n_records FROM current_tickets
WHERE issue_type NOT IN ('IT Request', 'IT Error') GROUP BY issue_type
UNION ALL
SELECT 'request_category', request_category, count(*) FROM current_tickets
WHERE request_category NOT IN ('System', 'Hardware', 'Login Access', 'Software') GROUP BY request_category
UNION ALL
SELECT 'satisfaction_rate', CAST(satisfaction_rate AS VARCHAR), count(*) FROM current_tickets
WHERE satisfaction_rate NOT IN (1, 2, 3, 4, 5) GROUP BY satisfaction_rate
"""

CHECK_TICKET_AGENT_RELATIONSHIP_SQL = """
SELECT ticket_id, agent_id FROM current_tickets t
WHERE agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM current_agents a WHERE a.agent_id = t.agent_id)
"""

CHECK_RESOLUTION_NON_NEGATIVE_SQL = "SELECT ticket_id, resolution_days FROM current_tickets WHERE resolution_days < 0"

CHECK_TICKET_DATE_NOT_IN_FUTURE_SQL = """
SELECT ticket_id, ticket_date FROM current_tickets WHERE ticket_date > DATE '2025-01-03'
"""

CHECK_SLA_COUNTS_WITHIN_TOTAL_SQL = """
SELECT month_start, issue_type, request_category, severity, severity_tier, severity_sort,
       'tickets_within_sla' AS check_column, tickets_within_sla AS numerator, resolved_ticket_count AS denominator
FROM mart_sla_compliance WHERE tickets_within_sla > resolved_ticket_count
UNION ALL
SELECT month_start, issue_type, request_category, severity, severity_tier, severity_sort,
       'tickets_breached_sla', tickets_breached_sla, resolved_ticket_count
FROM mart_sla_compliance WHERE tickets_breached_sla > resolved_ticket_count
"""

CHECK_LEVEL_LABEL_PAIRS_SQL = """
SELECT ticket_id, 'priority' AS field, priority_level AS level, priority_label AS label FROM current_tickets
WHERE NOT EXISTS (
  SELECT 1 FROM (VALUES (0, 'Unassiged'), (1, 'Low'), (2, 'Mid'), (3, 'High')) p(l, s)
  WHERE (priority_level IS NULL OR priority_level = p.l) AND (priority_label IS NULL OR priority_label = p.s))
UNION ALL
SELECT ticket_id, 'severity', severity_level, severity_label FROM current_tickets
WHERE NOT EXISTS (
  SELECT 1 FROM (VALUES (0, 'Unclasified'), (1, 'Minor'), (2, 'Normal'), (3, 'Mayor'), (4, 'Urgent')) p(l, s)
  WHERE (severity_level IS NULL OR severity_level = p.l) AND (severity_label IS NULL OR severity_label = p.s))
"""

CHECK_AGENT_EMAIL_FORMAT_SQL = r"""
SELECT agent_id, email FROM current_agents
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\s]+\.[^@\s]+@example\.com')
"""

CHECK_AGENT_DATE_OF_BIRTH_SQL = """
SELECT agent_id, year_of_birth, month_of_birth, day_of_birth FROM current_agents
WHERE year_of_birth IS NOT NULL AND month_of_birth IS NOT NULL AND day_of_birth IS NOT NULL
  AND TRY_CAST(lpad(CAST(year_of_birth AS VARCHAR), 4, '0') || '-' || lpad(CAST(month_of_birth AS VARCHAR), 2, '0')
               || '-' || lpad(CAST(day_of_birth AS VARCHAR), 2, '0') AS DATE) IS NULL
"""

CHECK_SLA_GRAIN_UNIQUE_SQL = """
SELECT month_start, issue_type, request_category, severity_tier, count(*) AS n_rows
FROM mart_sla_compliance
WHERE month_start IS NOT NULL AND issue_type IS NOT NULL AND request_category IS NOT NULL
  AND severity_tier IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_DIM_SORT_KEY_UNIQUE_SQL = """
SELECT 'severity' AS dimension, sort_key, count(*) AS n_records FROM dim_severity
WHERE sort_key IS NOT NULL GROUP BY sort_key HAVING count(*) > 1
UNION ALL
SELECT 'priority', sort_key, count(*) FROM dim_priority
WHERE sort_key IS NOT NULL GROUP BY sort_key HAVING count(*) > 1
"""
