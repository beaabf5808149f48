import corpus_pipeline
from tests.llm.samples import documents, odd_texts


def test_odd_documents_pass_all_stages(spark, tmp_path):
    clean = [" ".join(f"{a}{i}" for i in range(60)) for a in ("one", "two", "three")]
    texts = odd_texts() + clean + [clean[0].replace(" ", "\n", 3), clean[1] + " more"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id // 3 for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    first = len(odd_texts())
    assert kept >= {first, first + 1, first + 2} and not kept & {first + 3, first + 4}


def test_stages_keep_columns_and_handle_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 0
