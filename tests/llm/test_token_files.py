import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_texts
from ticketlens.llm import token_files
from ticketlens.llm.tokens import read_vocabulary


@given(st.lists(st.integers(0, 10**9), max_size=50), st.integers(0, 3))
def test_elias_fano_round_trip(values, repeats):
    values = sorted(values + values[:repeats])
    code = token_files.EliasFano.from_bytes(token_files.EliasFano.of(np.array(values, np.int64)).to_bytes())
    assert code.values().tolist() == values
    assert [code.select(i) for i in range(len(values))] == values


def test_select_over_many_blocks_and_space():
    values = np.cumsum(np.random.default_rng(1).integers(0, 2000, 50_000))
    code = token_files.EliasFano.of(values)
    assert [code.select(i) for i in range(0, 50_000, 997)] == values[::997].tolist()
    assert len(code.to_bytes()) * 8 / 50_000 < 2.1 + np.log2(1000)


def test_files_hold_the_library_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TOKENS_PER_FILE", 5000)
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = documents(spark).unionByName(documents(spark, ["no id"]).selectExpr("CAST(NULL AS BIGINT) doc_id", "text"), True)
    manifest = token_files.write_token_files(rows, f"file://{tmp_path}/out", read_vocabulary(path))
    got = {r.doc_id: r for r in token_files.read_token_files(manifest).collect()}
    start = 0
    for doc_id, text in [(None, "no id"), *((i * 3, t) for i, t in enumerate(odd_texts()))]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        r = got.pop(doc_id)
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert not got
    first = manifest.orderBy("file_no").first()
    with open(first.path.removeprefix("file://"), "rb") as f:
        data = token_files.TokenFile(f.read())
    assert data.document(0).tolist() == [*library.encode("no id").ids, 2]


def test_empty_table(spark, tmp_path):
    vocabulary = read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    manifest = token_files.write_token_files(documents(spark, []), f"file://{tmp_path}/out", vocabulary)
    assert token_files.read_token_files(manifest).count() == 0
