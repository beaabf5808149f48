import os

import pytest

from tests.llm.samples import documents
from ticketlens.llm import token_rollup as tr
from ticketlens.llm.tokens import rank_encoding, read_ranks


def counts(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, lang string, tokenizer string, tokens bigint")


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_inserts_revisions_deletes_and_repeated_commits(spark, tmp_path):
    rollup = tr.TokenRollup(spark, f"file://{tmp_path}/rollup")
    assert rollup.totals().count() == 0
    first = counts(spark, [(1, "a", "en", "t1", 10), (2, "a", "en", "t1", 5), (3, None, None, "t1", 7)])
    assert rollup.commit("load", tr.changes(None, first))
    assert not rollup.commit("load", tr.changes(None, first))
    assert as_set(rollup.totals()) == {("a", "en", "t1", 2, 15), (None, None, "t1", 1, 7)}
    # Document 1 grows and moves to another source; document 3 goes.
    rollup.commit("revise", tr.changes(first.filter("doc_id = 1"), counts(spark, [(1, "b", "en", "t1", 12)])))
    rollup.commit("delete", tr.changes(first.filter("doc_id = 3"), None))
    assert as_set(rollup.totals()) == {("a", "en", "t1", 1, 5), ("b", "en", "t1", 1, 12)}


def test_changes_without_a_commit_record_do_not_count(spark, tmp_path):
    rollup = tr.TokenRollup(spark, f"file://{tmp_path}/rollup")
    rows = tr.changes(None, counts(spark, [(1, "a", "en", "t1", 10)]))
    rows.write.parquet(f"file://{tmp_path}/rollup/changes/load-interrupted")
    rollup.commit("load", rows)
    assert as_set(rollup.totals()) == {("a", "en", "t1", 1, 10)}


def test_token_counts(spark):
    ranks = read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    encoding = rank_encoding(ranks)
    docs = documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: r.tokens for r in tr.token_counts(docs, {"v1": ranks}).collect()}
    assert got == {i: len(encoding.encode_ordinary(t)) for i, t in texts.items()}


@pytest.mark.parametrize("step", ["create", "mkdirs", "rename"])
def test_a_commit_that_stops_half_way_is_done_again(spark, tmp_path, monkeypatch, step):
    folder = f"file://{tmp_path}/rollup"
    rows = tr.changes(None, counts(spark, [(1, "a", "en", "t1", 10), (2, "a", "en", "t1", 4)]))

    class Stops:
        """The file system, or the class itself, up to the given step."""

        def __init__(self, of):
            self.of = of

        def __getattr__(self, name):
            if name == step:
                raise InterruptedError(step)
            return getattr(self.of, name)

    stopped = tr.TokenRollup(spark, folder)
    if step == "rename":
        monkeypatch.setattr(stopped, "_rename", lambda *_: (_ for _ in ()).throw(InterruptedError(step)))
    else:
        stopped._fs = Stops(stopped._fs)
    with pytest.raises(InterruptedError):
        stopped.commit("load", rows)
    rollup = tr.TokenRollup(spark, folder)
    assert rollup.totals().count() == 0
    assert rollup.commit("load", rows) and not rollup.commit("load", rows)
    assert as_set(rollup.totals()) == {("a", "en", "t1", 2, 14)}


def test_only_the_first_of_two_writers_commits(spark, tmp_path):
    rollup = tr.TokenRollup(spark, f"file://{tmp_path}/rollup")
    rows = tr.changes(None, counts(spark, [(1, "a", "en", "t1", 10)]))
    assert rollup.commit("load", rows)
    late = rollup._path("drafts", "late")
    rollup._fs.create(late, False).close()
    assert not rollup._rename(late, rollup._path("commits", "load"))
    assert as_set(rollup.totals()) == {("a", "en", "t1", 1, 10)}
