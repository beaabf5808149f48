import random
import re

import numpy as np
import pytest

from tests.llm.samples import documents, odd_texts
from ticketlens.llm import jaccard_join
from ticketlens.llm.components import components


def brute_groups(texts, words=4, percent=85):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(sets)))
    for _ in range(len(sets)):
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if root[i] != root[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                    low, high = sorted((root[i], root[j]))
                    root = [low if r == high else r for r in root]
                    changed = True
        if not changed:
            break
    return {i * 3: (len(s), root[i] * 3) for i, s in enumerate(sets)}


def edited_copies(seed):
    """Families of edited texts, chains among them, over a passage that all share."""
    rng, texts = random.Random(seed), []
    shared = [f"s{i}" for i in range(12)]
    for family in range(6):
        words = [f"w{rng.randrange(40)}" for _ in range(rng.choice([3, 5, 30, 90]))]
        for _ in range(12):
            words = list(words)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(30)}"
            texts.append(" ".join(words + (shared if family % 2 else [])))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT", [200_000, 10, 0][seed])
    texts = edited_copies(seed) + (odd_texts() if seed == 0 else [])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.group_similar(documents(spark, texts)).collect()}
    assert got == brute_groups(texts)


def test_sketches_never_overstate_the_difference():
    rng = random.Random(4)
    for n in (1, 40, 300, 5000):
        x = {rng.getrandbits(63) for _ in range(n)}
        for m in (0, 1, n // 10, n):
            y = set(list(x)[m:]) | {rng.getrandbits(63) for _ in range(m * 2)}
            a, b = (jaccard_join.sketch(np.array(sorted(z), np.int64)).tobytes() for z in (x, y))
            assert jaccard_join.least_difference(a, b) <= len(x ^ y)
            assert m != n // 10 or jaccard_join.least_difference(a, b) >= len(x ^ y) // 2


def test_tables_without_links(spark):
    assert jaccard_join.group_similar(documents(spark, [])).count() == 0
    assert {r.component_id for r in jaccard_join.group_similar(documents(spark, [None, "a", "b"])).collect()} == {0, 3, 6}


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (103, 101), (7, 7)]
    random.Random(1).shuffle(chain)
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}
