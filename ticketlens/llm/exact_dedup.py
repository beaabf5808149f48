"""Exact duplicates: texts that are equal once white space is normalised.

Copies are combined in three steps, each of which compares the whole text next
to its digest: within a task (partial aggregation), within a salt of the digest,
and over the salts. A text that fills a third of the corpus therefore reaches
its last task as a few dozen rows. On the way back to the rows, each group's result is
sent once to every salt of ids that has a copy, so that no task gets all rows of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups that the copies of one text are dealt to; at most 64, the bits of a long.
SALTS = 64


def _id_salt(salts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")


def normalized(text: Column) -> Column:
    """Null is the empty text; each run of ASCII white space is one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per different text: text_sha256, keep_id (smallest doc_id), group_size, id_salts.

    The bits of id_salts tell which salts the ids of its copies fall into.

    Rows without a doc_id count in group_size but are never the one to keep,
    unless no copy has an id. Should two different texts ever share a digest,
    the job stops instead of merging them.
    """
    texts = docs.select("doc_id", normalized(F.col("text")).alias("content"), _id_salt(salts).alias("id_salt")).select(
        "doc_id", "content", F.sha2("content", 256).alias("text_sha256"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"), F.expr("shiftleft(1L, id_salt)").alias("id_salts"),
    )
    by_salt = texts.groupBy("text_sha256", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.bit_or("id_salts").alias("id_salts")
    )
    by_text = by_salt.groupBy("text_sha256", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.bit_or("id_salts").alias("id_salts")
    )
    one_text = F.when(F.count("*") == 1, F.min("keep_id")).otherwise(
        F.raise_error(F.lit("two different texts have the same SHA-256 digest")).cast("bigint")
    )
    return by_text.groupBy("text_sha256").agg(
        one_text.alias("keep_id"), F.sum("group_size").alias("group_size"), F.bit_or("id_salts").alias("id_salts")
    )


def label_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every row's doc_id, keep_id, group_size, kept and text_sha256.

    ``docs`` needs doc_id and text; other columns are ignored. A row is kept when
    its doc_id is the smallest of its text's copies, so rows that repeat one id
    share its label. An empty table gives an empty result.
    """
    digests = docs.select(
        "doc_id", F.sha2(normalized(F.col("text")), 256).alias("text_sha256"), _id_salt(salts).alias("id_salt")
    )
    present = F.filter(F.sequence(F.lit(0), F.lit(salts - 1)), lambda s: F.getbit("id_salts", s) == 1)
    groups = copy_groups(docs, salts).select("text_sha256", "keep_id", "group_size", F.explode(present).alias("id_salt"))
    return digests.join(groups, ["text_sha256", "id_salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
