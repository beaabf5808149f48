import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from ticketlens.llm import token_alignment
from ticketlens.llm.tokens import read_vocabulary, tokenizer_folder

SCHEMA = "doc_id long, text string, part string"


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(tokenizer_folder(), "piece_bpe_32k.model"), "rb") as f:
        return read_vocabulary(f"{tokenizer_folder()}/byte_bpe_50k.json"), f.read()


def brute_force(rows, files):
    """Whole texts through both libraries, and every pair of tokens compared by its bytes."""
    from tokenizers import Tokenizer, decoders
    import sentencepiece

    a = Tokenizer.from_str(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    aligned, holders = [], Counter()
    for doc_id, text, _ in rows:
        source = (" " + text).encode() if text else b""
        # Offsets in characters of a Latin-1 reading are offsets in bytes.
        ends_a, ends_b, at = [], [], 0
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        for i in range(len(ids_a)):
            token = a.id_to_token(ids_a[i])
            at += len(token)  # one character per byte
            ends_a.append(at)
        ids_b, at, joined = (b.encode(text) if text else []), 0, b""
        for i in ids_b:
            piece = b.id_to_piece(i)
            joined += bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
            ends_b.append(len(joined))
        if joined != source:
            ids_a, ids_b, ends_a, ends_b = [], [], [], []
        links = [
            (x, y)
            for x, s, e in zip(ids_a, [0, *ends_a], ends_a)
            for y, t, f in zip(ids_b, [0, *ends_b], ends_b)
            if s < f and t < e
        ]
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            side = lambda ids, ends: ",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
            groups.append(side(ids_a, ends_a) + "|" + side(ids_b, ends_b))
            start = end
        holders.update(set(links))
        aligned.append((doc_id, len(ids_a), len(ids_b), links, groups))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return [
        (doc_id, n_a, n_b, len(groups), len(links), sum(holders[l] == best[l[0]] for l in links),
         sum(holders[l] for l in links), ";".join(groups))
        for doc_id, n_a, n_b, links, groups in aligned
    ]


@pytest.fixture
def rows():
    rng = random.Random(5)
    words = ["the", "Tokenizer", "über", "café", "1234", "aaa", "<|endoftext|>", "</s>", "don't", "日本語", "🙂", "x y",
             " ", "<0x0A>", "antidisestablishmentarianism", ");\r", "!!", "\x1c", "\0"]
    gaps = [" "] * 8 + ["  ", "\n", " \n ", "\t", "", "\r\n", "\n\n"]
    made = lambda: "".join(rng.choice(gaps) + rng.choice(words) for _ in range(rng.randrange(25))) + rng.choice(gaps)
    return [(i, made(), "x") for i in range(400)] + [
        (None, "no id", None), (900, None, None), (901, "", None), (902, " ", None), (903, "\n", None),
        (904, "not ▁ kept", None), (905, "kept", None), *[(906, "repeated row", "x")] * 5,
    ]


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[7]))


def test_alignment_equals_a_brute_force_version(spark, files, rows, monkeypatch):
    monkeypatch.setattr(token_alignment, "PART_SPANS", 200)
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = order(brute_force(rows, files))
    assert order(token_alignment.align(docs, *files).collect()) == expected
    hashes = {r["groups"] for r in token_alignment.align(docs, *files, hashed=True).collect()}
    assert hashes == {hashlib.sha256(r[7].encode()).hexdigest() if r[7] else "" for r in expected}


def test_spans_of_a_long_text(monkeypatch):
    text = " one  two\n\nthree\tfour \x1c five" * 30
    whole = [s for part in token_alignment.spans(text) for s in part]
    assert "".join(whole) == text
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", 50)
    parts = list(token_alignment.spans(text))
    assert len(parts) > 5 and [s for part in parts for s in part] == whole


def test_empty_table(spark, files):
    assert token_alignment.align(spark.createDataFrame([], SCHEMA), *files).count() == 0


def test_a_row_group_holds_few_parts(spark, files, monkeypatch):
    """A task's memory does not grow with the number of parts that it writes and reads."""
    import pyarrow.parquet as pq

    monkeypatch.setattr(token_alignment, "PART_SPANS", 1)
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(25)], "doc_id long, text string").coalesce(1)
    (file,) = token_alignment.aligned_parts(docs, *files).inputFiles()
    stored = pq.ParquetFile(file.removeprefix("file://")).metadata
    groups = [stored.row_group(i).num_rows for i in range(stored.num_row_groups)]
    assert sum(groups) == 25 and max(groups) <= token_alignment.PARTS_AT_ONCE
