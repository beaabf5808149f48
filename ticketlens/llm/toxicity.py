"""Toxicity by class-conditional Kneser-Ney models over the letters of words.

Toxic and ordinary texts each have a model of n-grams of letters within words.
Absolute discounting takes from every n-gram's count, and what it frees follows
a distribution that both classes share: in how many different contexts, that is
words of documents, the n-gram occurs in the whole corpus. Rare n-grams then
look alike under both models, and inflected forms of a known word do not need to
have been seen. A text's score is the sum of its words' log-likelihood ratios
beyond a margin, divided by its length, and turned into a probability on labelled
texts that the models have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import written
from ticketlens.llm.words import words

#: The most labelled documents that the class models and their calibration use.
MAX_LABELLED = 12_000
GRAM = 5
DISCOUNT = 0.9
#: Log-likelihood ratio that a word must exceed to count as evidence.
MARGIN = 3.0
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 300_000
COUNTS = pa.schema([("gram", pa.binary()), ("toxic", pa.int32()), ("n", pa.int64())])


def grams(word: bytes) -> set[bytes]:
    """The n-grams of one word between its boundary marks."""
    marked = b"^" + word + b"$"
    return {marked[i : i + GRAM] for i in range(max(1, len(marked) - GRAM + 1))}


def _expand(held: Counter) -> pa.RecordBatch:
    out: Counter = Counter()
    for (word, label), n in held.items():
        for gram in grams(word):
            out[gram, label] += n
    return pa.RecordBatch.from_pydict(
        {"gram": [g for g, _ in out], "toxic": [y for _, y in out], "n": list(out.values())}, schema=COUNTS
    )


def _gram_counts(texts: DataFrame, distinct: bool) -> DataFrame:
    """gram, toxic and n over ``texts`` (text, toxic); distinct: each word counts once a document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = words(text)
                held.update((w, label) for w in (set(found) if distinct else found))
                if len(held) > HELD_WORDS:
                    yield _expand(held)
                    held = Counter()
        yield _expand(held)

    counted = texts.select("text", F.col("toxic").cast("int")).mapInArrow(count, "gram binary, toxic int, n bigint")
    return counted.groupBy("gram", "toxic").agg(F.sum("n").alias("n"))


def gram_ratios(counts: dict[bytes, tuple[int, int, int]]) -> dict[bytes, float]:
    """log P(gram | toxic) - log P(gram | ordinary) from (ordinary, toxic, contexts in the corpus) counts."""
    if not counts:
        return {}
    table = np.array(list(counts.values()), float)
    classes, contexts = table[:, :2], np.maximum(table[:, 2], 1)
    totals, kept = classes.sum(0), np.maximum(classes - DISCOUNT, 0)
    if not kept.sum(0).all():
        return {}  # one class has no examples to speak of
    freed = ((classes > 0).sum(0) * DISCOUNT / totals).max()  # alike for both, or the smaller class wins every rare gram
    p = (1 - freed) * kept / kept.sum(0) + freed * (contexts / contexts.sum())[:, None]
    return dict(zip(counts, (np.log(p[:, 1]) - np.log(p[:, 0])).tolist()))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of [1, *x] by Newton's method with a slight ridge."""
    scale = np.maximum(x.std(0), 1e-9)
    a, w = np.c_[np.ones(len(x)), x / scale], np.zeros(x.shape[1] + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a.T * (p * (1 - p) + 1e-9)) @ a + 1e-3 * np.eye(len(w))
        w = w + np.linalg.solve(hessian, a.T @ (y - p) - 1e-3 * w)
    return w / np.r_[1, scale]


class Scorer:
    """Scores texts; also a plain value that tasks receive."""

    def __init__(self, ratios: dict[bytes, float], weights: np.ndarray):
        self.ratios, self.weights = ratios, weights

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Mean evidence per word, and the same times the root of the length."""
        known: dict[bytes, float] = {}
        ratio = self.ratios.get
        rows = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            found = words(text)
            for word in set(found).difference(known):
                known[word] = max(0.0, sum(ratio(g, 0.0) for g in grams(word)) - MARGIN)
            if found:
                total = sum(map(known.__getitem__, found))
                rows[i] = total / len(found), total / len(found) ** 0.5
        return rows

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.evidence(texts) @ self.weights[1:], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Learn from ``labels`` (doc_id, toxic 0 or 1): at most MAX_LABELLED of them, chosen by a hash of the id.

    Three quarters make the class models, a quarter the calibration. The shared
    counts come from every document. Without examples of both classes, every
    text scores 0.
    """
    chosen = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").dropDuplicates(["doc_id"])
    chosen = chosen.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    held_back = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0

    by_class = _gram_counts(sample.filter(~held_back), distinct=False)
    by_class = by_class.groupBy("gram").agg(
        *(F.coalesce(F.sum(F.when(F.col("toxic") == y, F.col("n"))), F.lit(0)).alias(f"c{y}") for y in (0, 1))
    )
    everywhere = _gram_counts(docs.select("text", F.lit(0).alias("toxic")), distinct=True)
    # No more grams reach the driver than the bounded sample has.
    joined = by_class.join(everywhere.select("gram", "n"), "gram").collect()
    scorer = Scorer(gram_ratios({bytes(r.gram): (r.c0, r.c1, r.n) for r in joined}), np.array([-30.0, 0, 0]))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(scorer.evidence(texts.to_pylist()).tolist(), pa.list_(pa.float64()))

    rows = sample.filter(held_back).select("toxic", features("text").alias("x")).collect()
    y = np.array([r.toxic for r in rows])
    if scorer.ratios and len(set(y.tolist())) == 2:
        scorer.weights = fit_logistic(np.array([r.x for r in rows]), y)
    return scorer


def probability(scorer: Scorer) -> Callable[[str], Column]:
    """A function of a text column: the probability that the text is toxic. A null text is empty."""

    @F.arrow_udf("double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield pa.array(scorer.score(part.to_pylist()))

    return scores
