import os

from pyspark.sql import functions as F

from tests.llm.samples import documents
from ticketlens.llm import toxicity


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropDuplicates(["doc_id"])
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    scorer = toxicity.fit(docs, labels.filter(~held_out))
    scored = docs.join(labels.filter(held_out), "doc_id").select(
        "toxic", (toxicity.probability(scorer)("text") >= 0.5).alias("found")
    )
    n = {(r.toxic, r.found): r["count"] for r in scored.groupBy("toxic", "found").count().collect()}
    hits = n.get((1, True), 0)
    # Some texts labelled toxic consist of one repeated word or a table and bear no trace of it.
    assert hits / (hits + n.get((1, False), 0)) > 0.8
    assert hits / (hits + n.get((0, True), 0)) > 0.9


def test_without_examples_nothing_is_toxic(spark):
    docs = documents(spark)
    for rows in ([], [(0, 0), (None, 1), (15, None)]):
        scorer = toxicity.fit(docs, spark.createDataFrame(rows, "doc_id bigint, toxic int"))
        assert docs.select(toxicity.probability(scorer)("text").alias("p")).filter("p >= 0.5 OR p IS NULL").count() == 0


def test_rare_grams_favour_neither_class():
    counts = {b"shown": (0, 50, 10), b"plain": (500, 50, 90), b"once.": (0, 1, 1), b"other": (1, 0, 1)}
    ratios = toxicity.gram_ratios(counts)
    assert ratios[b"shown"] > 2 > abs(ratios[b"plain"])
    assert ratios[b"shown"] > ratios[b"once."]
