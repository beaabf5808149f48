import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_texts
from ticketlens.llm import exact_dedup


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i * 3)
    return {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids
    }


def test_labels_equal_brute_force(spark):
    found = {r.doc_id: tuple(r)[1:] for r in exact_dedup.label_copies(documents(spark).repartition(5), salts=2).collect()}
    assert found == expected(odd_texts())


def test_empty_table(spark):
    assert exact_dedup.label_copies(documents(spark, [])).count() == 0


def test_rows_without_id_are_kept_only_alone(spark):
    rows = [(None, "a"), (7, "a"), (None, "b")]
    got = exact_dedup.label_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id is None, r.keep_id or 0, r.kept) for r in got) == [(False, 7, True), (True, 0, True), (True, 7, False)]


def test_equal_digests_of_different_texts_stop_the_job(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda *_: F.lit("same"))
    with pytest.raises(Exception, match="same SHA-256"):
        exact_dedup.copy_groups(documents(spark, ["a", "b"])).collect()


def test_copies_of_one_text_stay_dealt_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("if(id % 2 = 0, 'same', 'text ' || id)").alias("text"))
        labels = exact_dedup.label_copies(docs).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in labels.filter("group_size = 2000").groupBy("task").count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 2000 and max(sizes) < 800
