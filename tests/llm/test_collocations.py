import random
import re
from collections import Counter

import numpy as np
import pytest

from ticketlens.llm import collocations, counting_filter

SCHEMA = "lang string, text string, word string"


def brute_force(rows, top, min_count):
    grams = {}
    for lang, text, _ in rows:
        of = grams.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                of.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, of in grams.items():
        n = sum(c for g, c in of.items() if len(g) == 1)
        candidates = {g: a for g, a in of.items() if len(g) > 1 and a >= min_count}
        kept = []
        for g, a in candidates.items():
            if any(len(x) > len(g) and g in (x[:2], x[1:]) and 100 * b >= 50 * a for x, b in candidates.items()):
                continue
            cuts = [(1000000 * a * a // (of[g[:k]] * of[g[k:]]), k) for k in range(1, len(g))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(g).encode(), of[g[:k]], of[g[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return out


@pytest.fixture
def rows():
    rng = random.Random(3)
    words = ["New", "york", "city", "of", "the", "über", "a", "b\0", "(c)", "Été", "x y"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!"]
    made = lambda n: "".join(rng.choices(words, [9, 9, 5, 4, 4, 2, 2, 1, 1, 1, 1])[0] + rng.choice(marks) for _ in range(n))
    return [(rng.choice(["en", "de", None]), made(rng.randrange(60)), "extra") for _ in range(300)] + [
        ("en", None, None), ("en", "", None), ("fr", "too few", None), *[("en", "new york city of dreams", "copy")] * 40
    ]


def test_phrases_equal_a_brute_force_version(spark, rows, monkeypatch):
    # Small streams and slices, so that phrases also cross their borders.
    monkeypatch.setattr(collocations, "STREAM_WORDS", 500)
    for top in (5, 2000):
        found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), top=top).collect()
        assert sorted(map(tuple, found)) == sorted(brute_force(rows, top, 10))


def test_long_text_is_read_in_slices(monkeypatch):
    text = b"One two, three\tfour five." * 50
    whole = [w for part in collocations.words_and_breaks(text) for w in part]
    monkeypatch.setattr(collocations, "SLICE_BYTES", 100)
    parts = list(collocations.words_and_breaks(text))
    assert len(parts) > 5 and [w for part in parts for w in part] == whole


def test_phrase_across_streams(monkeypatch):
    stream = collocations.Stream("en", [b"a", b"b"])
    stream.add("en", [b"c", b"a"])
    row = stream.row(0).to_pylist()[0]
    assert np.frombuffer(row["numbers"], "<u4").tolist() == [1, 2, 3, 1] and row["counts"] == [1, 0, 1]


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("bits", [8, 20, 32])
def test_filter_is_lossless(bits):
    rng = np.random.default_rng(1)
    largest = (1 << bits) - 1
    triples = rng.integers(0, 40, (5000, 3)).astype(np.uint32)
    triples[:3] = [[0, 0, 0], [largest] * 3, [1, largest, 0]]
    triples = np.concatenate([triples, np.repeat(triples[5:6], 700, 0)])
    keys = [counting_filter.permute(*part.T, bits) for part in np.array_split(triples, 4)]
    parts = [counting_filter.split(counting_filter.combine(*key, bits), bits, 3) for key in keys]
    assert all(len(p) == 3 for p in parts)
    found = Counter()
    for i in range(3):
        high, low, counts = counting_filter.merge([data for part in parts for j, data in part if j == i], bits)
        triple = counting_filter.restore(high, low, bits)
        found.update(dict(zip(zip(*(x.tolist() for x in triple)), counts.tolist())))
    assert found == Counter(map(tuple, triples.tolist()))
