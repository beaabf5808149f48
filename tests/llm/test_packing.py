import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_texts
from ticketlens.llm import packing
from ticketlens.llm.tokens import read_vocabulary


def test_fullest_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        counts = {x: items.count(x) for x in set(items)}
        room = rng.randint(0, 80)
        chosen = packing.fullest(sorted(counts, reverse=True), counts, room)
        assert all(n <= counts[x] for x, n in chosen.items())
        best = max(sum(c) for k in range(len(items) + 1) for c in combinations(items, k) if sum(c) <= room)
        assert sum(x * n for x, n in chosen.items()) == best


def first_fit_decreasing(lengths, capacity):
    free = []
    for x in sorted(lengths, reverse=True):
        i = next((i for i, room in enumerate(free) if room >= x), len(free))
        free[i : i + 1] = [(free[i] if i < len(free) else capacity) - x]
    return len(free)


def test_sequences_are_nearly_full_when_lengths_allow():
    rng = random.Random(1)
    lengths = [rng.randint(1, 4096) for _ in range(20_000)]
    slots = packing.plan({x: lengths.count(x) for x in set(lengths)})
    assert max(s[2] for s in slots) < 1.005 * sum(lengths) / 4096


@pytest.mark.parametrize("seed", range(3))
def test_sequences_are_gapless_and_few(spark, seed, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 100)
    rng = random.Random(seed)
    lengths = [rng.choice([100, 37, rng.randint(1, 100)]) for _ in range(3000)]
    rows = [(i, 0, x, "old") for i, x in enumerate(lengths)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint, offset string"), 100).collect()
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    assert sorted(r.length for r in got) == sorted(lengths)
    for parts in bins.values():
        ends = [0] + list(np.cumsum([n for _, n in sorted(parts)]))
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 100
    # One length holds a third of the pieces here; neither heuristic is always the better one.
    assert len(bins) <= 1.005 * first_fit_decreasing(lengths, 100)


def test_pieces_hold_the_library_ids(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    ids = defaultdict(list)
    for r in packing.token_pieces(documents(spark), read_vocabulary(path), capacity=500).orderBy("doc_id", "piece").collect():
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) // 4 <= 500
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(odd_texts()):
        assert ids[i * 3] == [*library.encode(text or "", add_special_tokens=False).ids, 1]


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, piece int, length bigint")).count() == 0
