"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps, with the columns
of ``docs``; the last returns the packed pieces. ``folder`` holds the tables
beside the documents, such as labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm import exact_dedup, host_quality, jaccard_join, packing, toxicity
from ticketlens.llm.tables import written
from ticketlens.llm.tokens import read_vocabulary, tokenizer_folder


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``; rows without a doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _without(docs, host_quality.judge(docs).filter("NOT kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic, by models learned from the labels of what is left."""
    scorer = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(toxicity.probability(scorer)("text") < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the one with the smallest doc_id."""
    return _without(docs, exact_dedup.label_copies(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts: runs of five words, 80 % of them shared."""
    groups = jaccard_join.group_similar(docs, words=5, percent=80)
    return _without(docs, groups.filter("doc_id <> component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces and their places in sequences of 4096 tokens."""
    vocabulary = read_vocabulary(f"{tokenizer_folder()}/word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each stage's result for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
