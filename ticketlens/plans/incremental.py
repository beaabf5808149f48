"""Incremental maintenance of every model from newly loaded rows.

The marts, dimensions and spine are all derived from small *additive* state
tables keyed by the groups they report on (for example SLA counts per open
month, type, category and severity level, or resolution-day histograms per
type and category). A batch of new ticket versions changes the current row
of some tickets; each changed ticket contributes ``-1`` for its previous
current row and ``+1`` for its new one, so a late correction, a reopened
ticket or a moved category revises exactly the groups it touches, old months
included. Exact percentiles are recomputed from the histograms, so they stay
exact.

Every batch ``k`` reads version ``k-1`` of the current tables and state and
writes version ``k``, then records a commit marker with its watermark.
Versions are immutable, so re-running a batch after a stop rewrites the same
version from the same inputs: nothing is lost or counted twice. A restart
resumes after the last committed batch.

Every stored ticket carries the load stamps of the versions it has had, so a version
that comes again changes nothing, however late, and no list of seen rows is needed
beside the tickets. A ledger of rows per load day shows where rows have landed behind
the watermark; those days are then applied again.

The current tickets are the one large table. A batch writes only the tickets that it
changes; readers lay the changes since the last whole copy over that copy, and every
``COMPACT_EVERY`` versions a new whole copy is written.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ticketlens.functions.calendar import closure_date, month_start, week_start
from ticketlens.operators import current as current_ops
from ticketlens.operators import dims, marts, staging
from ticketlens.schemas import CURRENT_TICKET_COLUMNS, STAGED_AGENT_COLUMNS, STAGED_TICKET_COLUMNS

SLA_TARGET_DAYS = 3
FIRST_WEEK_DAYS = 7
COMPACT_EVERY = 32
#: Columns of a stored ticket; ``load_stamps`` has one entry per version, which the sync schedule bounds.
STORED_TICKET_COLUMNS = [*CURRENT_TICKET_COLUMNS, "load_stamps"]

# Additive state: name -> (key columns, measure columns). The first measure
# counts tickets; a group whose first measure is 0 no longer exists.
STATE_TABLES = {
    "mix": (["severity_level", "priority_level", "is_resolved"], ["n"]),
    "severity_pairs": (["severity_level", "severity_label"], ["n"]),
    "priority_pairs": (["priority_level", "priority_label"], ["n"]),
    "sla": (
        ["month_start", "issue_type", "request_category", "severity_level"],
        ["resolved", "within", "breached"],
    ),
    "first_week": (["month_start", "request_category", "severity_level"], ["resolved", "within"]),
    "csat": (["request_category"], ["responses", "csat_points_sum", "promoters", "detractors"]),
    "resolution_hist": (["issue_type", "request_category", "resolution_days"], ["n"]),
    "closures": (["agent_id", "week_start"], ["n"]),
    "open_weeks": (["week_start"], ["n"]),
    "closure_weeks": (["week_start"], ["n"]),
    "row_counts": (["model", "load_day"], ["n"]),
}


def contributions(rows: DataFrame) -> dict[str, DataFrame]:
    """Signed contributions of current-ticket rows (column ``_sign``) to every state table."""
    sign = F.col("_sign")
    days, score, date = F.col("resolution_days"), F.col("satisfaction_rate"), F.col("ticket_date")
    resolved = days.isNotNull()

    def signed_if(cond: Column) -> Column:
        return F.sum(F.when(cond, sign).otherwise(F.lit(0))).cast("long")

    def total() -> Column:
        return F.sum(sign).cast("long")

    closed_week = week_start(closure_date(date, days))
    return {
        "mix": rows.groupBy("severity_level", "priority_level", resolved.alias("is_resolved")).agg(total().alias("n")),
        "severity_pairs": rows.groupBy("severity_level", "severity_label").agg(total().alias("n")),
        "priority_pairs": rows.groupBy("priority_level", "priority_label").agg(total().alias("n")),
        "sla": rows.filter(resolved)
        .groupBy(month_start(date).alias("month_start"), "issue_type", "request_category", "severity_level")
        .agg(
            total().alias("resolved"),
            signed_if(days <= SLA_TARGET_DAYS).alias("within"),
            signed_if(days > SLA_TARGET_DAYS).alias("breached"),
        ),
        "first_week": rows.filter(resolved)
        .groupBy(month_start(date).alias("month_start"), "request_category", "severity_level")
        .agg(total().alias("resolved"), signed_if(days <= FIRST_WEEK_DAYS).alias("within")),
        "csat": rows.filter(score.isNotNull())
        .groupBy("request_category")
        .agg(
            total().alias("responses"),
            F.sum(sign * score).cast("long").alias("csat_points_sum"),
            signed_if(score >= marts.PROMOTER_MIN).alias("promoters"),
            signed_if(score <= marts.DETRACTOR_MAX).alias("detractors"),
        ),
        "resolution_hist": rows.filter(resolved)
        .groupBy("issue_type", "request_category", "resolution_days")
        .agg(total().alias("n")),
        "closures": rows.filter(resolved & date.isNotNull() & F.col("agent_id").isNotNull())
        .groupBy("agent_id", closed_week.alias("week_start"))
        .agg(total().alias("n")),
        "open_weeks": rows.filter(date.isNotNull()).groupBy(week_start(date).alias("week_start")).agg(total().alias("n")),
        "closure_weeks": rows.filter(resolved & date.isNotNull())
        .groupBy(closed_week.alias("week_start"))
        .agg(total().alias("n")),
    }


def merge_state(previous: DataFrame | None, delta: DataFrame, name: str) -> DataFrame:
    """Add ``delta`` to ``previous`` per key and drop groups that no longer hold tickets."""
    keys, measures = STATE_TABLES[name]
    both = delta if previous is None else previous.select(*keys, *measures).unionByName(delta.select(*keys, *measures))
    summed = both.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    return summed.filter(F.col(measures[0]) != 0)


def publish_from_state(state: dict[str, DataFrame], agents: DataFrame) -> dict[str, DataFrame]:
    """Spine, dimensions and marts derived from the additive state and the current agents."""
    last_week = state["closure_weeks"].agg(F.max("week_start")).scalar()
    bounds = state["open_weeks"].agg(F.min("week_start").alias("first_week")).select(
        "first_week", last_week.alias("last_week")
    )
    spine = dims.spine_from_bounds(bounds)
    sev = dims.severity_dim(state["severity_pairs"])
    pri = dims.priority_dim(state["priority_pairs"])
    return {
        "int_date_spine": spine,
        "dim_severity": sev,
        "dim_priority": pri,
        "mart_ticket_mix": marts.ticket_mix_from_counts(state["mix"], sev, pri),
        "mart_agent_throughput": marts.agent_throughput_from_counts(state["closures"], agents, spine),
        "mart_resolution_time": marts.resolution_time_from_histogram(state["resolution_hist"]),
        "mart_sla_compliance": marts.sla_compliance_from_counts(state["sla"], sev),
        "mart_csat_by_category": marts.csat_from_counts(state["csat"]),
        "mart_first_week_resolution_rate": marts.first_week_from_counts(state["first_week"], sev),
    }


def _rows_by_day(models: dict[str, DataFrame]) -> DataFrame:
    """model, load_day and n of staged or refused rows."""
    day = F.to_date("source_load_timestamp").alias("load_day")
    return reduce(DataFrame.unionByName, [
        df.groupBy(day).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("model"), "load_day", "n")
        for name, df in models.items()
    ])


def stored_tickets(stg_tickets: DataFrame) -> DataFrame:
    """The current row of each staged ticket with the load stamps of all its versions."""
    versions = stg_tickets.select(*STAGED_TICKET_COLUMNS).filter(F.col("ticket_id").isNotNull())
    # In the order in which the newest row is found, so that rows are sorted once.
    newest_first = Window.partitionBy("ticket_id").orderBy(F.desc("source_load_timestamp"))
    whole = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stamps = F.collect_set("source_load_timestamp").over(whole)
    latest = current_ops.latest_by_key(
        versions.withColumn("load_stamps", stamps), "ticket_id", [*STAGED_TICKET_COLUMNS, "load_stamps"], False
    )
    return latest.withColumns({
        "is_resolved": F.col("resolution_days").isNotNull(), "version_count": F.size("load_stamps").cast("long")
    }).select(*STORED_TICKET_COLUMNS)


def last_states(changed: DataFrame, batches: int) -> DataFrame:
    """Each changed ticket in its last state, the one that counts the most versions. One batch changes a ticket once."""
    if batches == 1:
        return changed.select(*STORED_TICKET_COLUMNS)
    return current_ops.latest_by_key(changed, "ticket_id", STORED_TICKET_COLUMNS, False, order=("version_count",))


def overlay(tickets: DataFrame, changed: DataFrame, batches: int) -> DataFrame:
    """``tickets`` with each ticket that ``batches`` have changed in its last state; the others are filtered by their ids."""
    return tickets.join(changed.select("ticket_id"), "ticket_id", "left_anti").unionByName(last_states(changed, batches))


@dataclass
class StateStore:
    """Versioned current tables and additive state under one folder."""

    root: str

    def _path(self, version: int, name: str) -> str:
        return f"{self.root}/v{version:06d}/{name}"

    def last_committed(self, spark: SparkSession) -> tuple[int, dict] | None:
        """The newest committed version and its commit record, if any.

        A commit record is a one-row JSON dataset written by Spark (so on any
        shared file system) only after every table of its version is complete.
        """
        try:
            commits = spark.read.schema("version int, record string").json(f"{self.root}/_commits/*")
            newest = commits.orderBy(F.desc("version")).limit(1).collect()
        except AnalysisException:
            return None
        if not newest:
            return None
        return newest[0]["version"], json.loads(newest[0]["record"])

    def commit(self, spark: SparkSession, version: int, record: dict) -> None:
        row = spark.createDataFrame([(version, json.dumps(record))], "version int, record string")
        row.coalesce(1).write.mode("overwrite").json(f"{self.root}/_commits/v{version:06d}")

    def write(self, version: int, name: str, df: DataFrame) -> DataFrame:
        path = self._path(version, name)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    def read(self, spark: SparkSession, version: int, name: str) -> DataFrame:
        return spark.read.parquet(self._path(version, name))

    def current_tickets(self, spark: SparkSession, version: int) -> DataFrame:
        """The current tickets at ``version``."""
        return self.stored_tickets(spark, version).select(*CURRENT_TICKET_COLUMNS)

    def stored_tickets(self, spark: SparkSession, version: int, only: DataFrame | None = None) -> DataFrame:
        """The current tickets with their load stamps; with ``only``, a table of ticket ids, no others."""
        copy = version - version % COMPACT_EVERY
        tickets = self.read(spark, copy, "current_tickets").select(*STORED_TICKET_COLUMNS)
        changes = [self._path(v, "changes") for v in range(copy + 1, version + 1)]
        begun_empty = tickets.isEmpty()  # then all tickets are among the changes
        if not changes:
            return tickets if only is None or begun_empty else tickets.join(only, "ticket_id", "left_semi")
        changed = spark.read.parquet(*changes).select("ticket_id", "_cur.*")
        if only is not None:
            tickets = tickets.join(only, "ticket_id", "left_semi")
            changed = changed.join(only, "ticket_id", "left_semi")
        return last_states(changed, len(changes)) if begun_empty else overlay(tickets, changed, len(changes))

    def read_all(self, spark: SparkSession, version: int) -> dict[str, DataFrame]:
        state = {name: self.read(spark, version, name) for name in ["current_agents", *STATE_TABLES]}
        return state | {"current_tickets": self.current_tickets(spark, version)}


def initial_build(store: StateStore, raw_tickets: DataFrame, raw_agents: DataFrame, version: int = 0) -> None:
    """Build version ``version`` of every table from whole raw DataFrames."""
    stg_t = staging.stage_tickets(raw_tickets)
    stg_a = staging.stage_agents(raw_agents)
    rejects = staging.staging_rejects(raw_tickets, raw_agents)
    cur_t = store.write(version, "current_tickets", stored_tickets(stg_t))
    store.write(version, "current_agents", current_ops.current_agents(stg_a))
    signed = cur_t.withColumn("_sign", F.lit(1))
    for name, df in contributions(signed).items():
        store.write(version, name, merge_state(None, df, name))
    counts = _rows_by_day({"stg_tickets": stg_t, "stg_agents": stg_a, "staging_rejects": rejects})
    store.write(version, "row_counts", merge_state(None, counts, "row_counts"))


def apply_ticket_versions(store: StateStore, version: int, prev_version: int, stg_tickets: DataFrame) -> None:
    """Apply staged ticket rows on top of ``prev_version`` as ``version``.

    Versions (ticket id and load stamp) that have been applied before change nothing.
    A new version older than the current row only raises ``version_count``; a newer
    one replaces the row and moves its contributions between groups.
    """
    spark = stg_tickets.sparkSession
    old = store.stored_tickets(spark, prev_version, only=stg_tickets.select("ticket_id"))
    fields = [c for c in STORED_TICKET_COLUMNS if c != "ticket_id"]
    o = old.select("ticket_id", F.struct(*fields).alias("_old"))
    b = stored_tickets(stg_tickets).select("ticket_id", F.struct(*fields).alias("_new"))
    newer = F.col("_old").isNull() | (F.col("_new.source_load_timestamp") > F.col("_old.source_load_timestamp"))
    known = F.coalesce("_old.load_stamps", F.array().cast("array<timestamp_ntz>"))
    joined = b.join(o, "ticket_id", "left").select(
        "*", newer.alias("_replaced"), F.array_union(known, "_new.load_stamps").alias("_stamps")
    )
    kept = F.when(F.col("_replaced"), F.col("_new")).otherwise(F.col("_old"))
    merged = joined.filter(F.col("_replaced") | (F.size("_stamps") > F.size("_old.load_stamps"))).select(
        "ticket_id",
        "_old",
        kept.withField("version_count", F.size("_stamps").cast("long")).withField("load_stamps", F.col("_stamps")).alias("_cur"),
        "_replaced",
    )
    changes = store.write(version, "changes", merged)

    if version % COMPACT_EVERY == 0:
        changed = changes.select("ticket_id", "_cur.*")
        store.write(version, "current_tickets", overlay(store.stored_tickets(spark, prev_version), changed, 1))

    replaced = changes.filter(F.col("_replaced"))
    minus = replaced.filter(F.col("_old").isNotNull()).select(
        "ticket_id", *[F.col(f"_old.{c}").alias(c) for c in fields], F.lit(-1).alias("_sign")
    )
    plus = replaced.select("ticket_id", *[F.col(f"_cur.{c}").alias(c) for c in fields], F.lit(1).alias("_sign"))
    for name, df in contributions(minus.unionByName(plus)).items():
        store.write(version, name, merge_state(store.read(spark, prev_version, name), df, name))


def apply_agent_rows(store: StateStore, version: int, prev_version: int, stg_agents: DataFrame) -> None:
    """Newest agent version by stamp over the previous current agents and new staged rows."""
    spark = stg_agents.sparkSession
    prev = store.read(spark, prev_version, "current_agents").select(*STAGED_AGENT_COLUMNS)
    agents = prev.unionByName(stg_agents.select(*STAGED_AGENT_COLUMNS))
    store.write(version, "current_agents", current_ops.latest_by_key(agents, "agent_id", STAGED_AGENT_COLUMNS, False))


def apply_batch(
    store: StateStore, version: int, raw_tickets: DataFrame, raw_agents: DataFrame, again: list[dt.date] = ()
) -> None:
    """Apply one batch of raw rows on top of version ``version - 1`` as version ``version``.

    ``again`` names load days of which the batch has all rows, the applied ones included.
    The batch is staged once and stored with the version, so every later step
    reads the staged rows instead of re-scanning and re-staging the raw source.
    """
    stg_t = store.write(version, "batch_tickets", staging.stage_tickets(raw_tickets))
    stg_a = store.write(version, "batch_agents", staging.stage_agents(raw_agents))
    rejects = store.write(version, "batch_rejects", staging.staging_rejects(raw_tickets, raw_agents))
    apply_ticket_versions(store, version, version - 1, stg_t)
    apply_agent_rows(store, version, version - 1, stg_a)
    counted = store.read(raw_tickets.sparkSession, version - 1, "row_counts").filter(~F.col("load_day").isin(list(again)))
    counts = _rows_by_day({"stg_tickets": stg_t, "stg_agents": stg_a, "staging_rejects": rejects})
    store.write(version, "row_counts", merge_state(counted, counts, "row_counts"))


def models_at(store: StateStore, spark: SparkSession, version: int) -> dict[str, DataFrame]:
    """Every published model at ``version`` (staged row counts come from the state)."""
    state = store.read_all(spark, version)
    models = publish_from_state(state, state["current_agents"])
    models["current_tickets"] = state["current_tickets"]
    models["current_agents"] = state["current_agents"]
    return models


def row_counts_at(store: StateStore, spark: SparkSession, version: int) -> DataFrame:
    """(model, row_count) for the same fourteen models as a full refresh."""
    from ticketlens.plans.models import MODEL_NAMES

    models = models_at(store, spark, version)
    by_model = store.read(spark, version, "row_counts").groupBy("model").agg(F.sum("n").alias("n"))
    staged = {r["model"]: r["n"] for r in by_model.collect()}
    rows = [(m, staged.get(m, 0) if m in ("stg_tickets", "stg_agents", "staging_rejects") else models[m].count()) for m in MODEL_NAMES]
    return spark.createDataFrame(rows, "model string, row_count bigint")


def batch_bounds(first: dt.datetime, last: dt.datetime, days: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open stamp ranges ``(lo, hi]`` of ``days`` days covering ``(first, last]``."""
    out = []
    lo = first
    while lo < last:
        hi = min(lo + dt.timedelta(days=days), last)
        out.append((lo, hi))
        lo = hi
    return out


def reopened_days(store: StateStore, version: int, raw_tickets: DataFrame, raw_agents: DataFrame, done: dt.datetime) -> list[dt.date]:
    """Load days up to ``done`` that hold more source rows than have been applied: late files with old stamps."""
    stamps = raw_tickets.select("_fivetran_synced").unionByName(raw_agents.select("_fivetran_synced"))
    landed = stamps.filter(F.col("_fivetran_synced") <= F.lit(done)).groupBy(
        F.to_date("_fivetran_synced").alias("load_day")
    ).agg(F.count(F.lit(1)).alias("landed"))
    applied = store.read(stamps.sparkSession, version, "row_counts").groupBy("load_day").agg(F.sum("n").alias("applied"))
    more = F.col("landed") > F.coalesce("applied", F.lit(0))
    return [r.load_day for r in landed.join(applied, "load_day", "left").filter(more).collect()]  # bounded by the calendar


def loaded_on(days: list[dt.date]) -> Column:
    """Whether a raw row was loaded on one of ``days``; the scan skips what lies outside their range."""
    if not days:
        return F.lit(False)
    stamp, after = F.col("_fivetran_synced"), max(days) + dt.timedelta(days=1)
    in_range = (stamp >= F.lit(min(days)).cast("timestamp_ntz")) & (stamp < F.lit(after).cast("timestamp_ntz"))
    return in_range & F.to_date(stamp).isin(days)


def incremental_refresh(
    raw_tickets: DataFrame,
    raw_agents: DataFrame,
    store: StateStore,
    watermark: dt.datetime,
    batch_days: int = 93,
    stop_after: int | None = None,
) -> DataFrame:
    """Build from rows loaded up to ``watermark``, then apply later rows batch by batch.

    Resumes after the last committed batch, first with rows that have landed since
    then with older stamps. The sources must keep the rows of earlier loads.
    ``stop_after`` stops after that many batches of this call (to exercise a restart).
    Returns (model, row_count).
    """
    spark = raw_tickets.sparkSession
    stamp = F.col("_fivetran_synced")
    last = store.last_committed(spark)
    resumed = last is not None
    if not resumed:
        initial_build(store, raw_tickets.filter(stamp <= F.lit(watermark)), raw_agents.filter(stamp <= F.lit(watermark)))
        store.commit(spark, 0, {"watermark": watermark.isoformat()})
        last = (0, {"watermark": watermark.isoformat()})
        if stop_after == 0:
            return row_counts_at(store, spark, 0)
    version, record = last
    done = dt.datetime.fromisoformat(record["watermark"])
    newest = raw_tickets.agg(F.max(stamp)).collect()[0][0]
    newest_agent = raw_agents.agg(F.max(stamp)).collect()[0][0]
    newest = max([x for x in (newest, newest_agent) if x is not None], default=done)
    late = reopened_days(store, version, raw_tickets, raw_agents, done) if resumed else []
    batches = [((stamp <= F.lit(done)) & loaded_on(late), done, late)] if late else []
    batches += [((stamp > F.lit(lo)) & (stamp <= F.lit(hi)), hi, []) for lo, hi in batch_bounds(done, newest, batch_days)]
    for in_batch, reached, again in batches[:stop_after]:
        version += 1
        apply_batch(store, version, raw_tickets.filter(in_batch), raw_agents.filter(in_batch), again)
        store.commit(spark, version, {"watermark": reached.isoformat()})
    return row_counts_at(store, spark, version)
