"""Corpus jobs: each takes (spark, folder), reads whole tables of the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import (
    byte_bpe, collocations, exact_dedup, host_quality, jaccard_join, license_scan, packing, shards, token_alignment,
    token_files, token_rollup, toxicity,
)
from ticketlens.llm.tables import shared_folder
from ticketlens.llm.tokens import read_ranks, read_vocabulary, tokenizer_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of one another up to white space, and which copy stays."""
    return exact_dedup.label_copies(documents(spark, folder))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = read_ranks(f"{tokenizer_folder()}/byte_bpe_50k.tiktoken")
    return byte_bpe.round_trip(documents(spark, folder), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.summary(license_scan.scan(documents(spark, folder)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    vocabulary = read_vocabulary(f"{tokenizer_folder()}/word_bpe_49k.json")
    pieces = packing.token_pieces(documents(spark, folder), vocabulary)
    return packing.pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return host_quality.judge(documents(spark, folder))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files and index them from the files."""
    vocabulary = read_vocabulary(f"{tokenizer_folder()}/byte_bpe_50k.json")
    out = shared_folder(spark, "token-files")
    manifest = token_files.write_token_files(documents(spark, folder), out, vocabulary)
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, as the first batch of a maintained rollup."""
    names = ["byte_bpe_50k", "byte_bpe_multi_50k"]
    ranks = {n: read_ranks(f"{tokenizer_folder()}/{n}.tiktoken") for n in names}
    rollup = token_rollup.TokenRollup(spark, shared_folder(spark, "token-rollup"))
    rollup.commit("load", token_rollup.changes(None, token_rollup.token_counts(documents(spark, folder), ranks)))
    return rollup.totals()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by models learned from four fifths of the labels."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scorer = toxicity.fit(docs, labels.filter(fifth != 0))
    return docs.select("doc_id", toxicity.probability(scorer)("text").alias("score")).select(
        "doc_id", (fifth == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return jaccard_join.group_similar(documents(spark, folder))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.collocations(documents(spark, folder))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model match in every document."""
    vocabulary = read_vocabulary(f"{tokenizer_folder()}/byte_bpe_50k.json")
    with open(f"{tokenizer_folder()}/piece_bpe_32k.model", "rb") as f:  # fixed size, read on the driver
        model = f.read()
    return token_alignment.align(documents(spark, folder), vocabulary, model, hashed=True).withColumnRenamed(
        "groups", "groups_sha256"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 40 contiguous shards of nearly equal bytes."""
    return shards.assign_shards(documents(spark, folder), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
