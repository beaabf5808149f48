"""Quality rules whose strictness follows the record of a document's host.

Each document is measured on its own. Failures of the ordinary limits are
aggregated by host, each host's failure rate is shrunk towards the mean rate by
an empirical beta prior, and the verdict on the host is joined back: on hosts
with a bad record the strict limits hold, elsewhere the ordinary ones. A
document that passes the strict limits is kept wherever it comes from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import written

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: ASCII white space and the characters that count as symbols.
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Largest share of symbols per word, of repeated lines per line, and the range of mean word length: (ordinary, strict).
SYMBOLS_PER_WORD = (0.30, 0.10)
DUP_LINE_SHARE = (0.50, 0.30)
WORD_LENGTH = ((2.0, 20.0), (2.5, 15.0))
#: A host is bad when its shrunk failure rate exceeds this.
BAD_HOST_RATE = 0.25


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    if len(np.unique(mixed)) == n:
        return 0  # equal windows always have equal hashes
    # Exact: number the words, then windows of 2, 4 and 8 words by pairs of numbers.
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    width = 1
    while width < window:
        ids = np.unique(ids[:-width] * (ids.max() + 1) + ids[width:], return_inverse=True)[1]
        width *= 2
    found_twice = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += found_twice
    edges[window : window + n] -= found_twice
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str) -> tuple[int, int, int, int, int]:
    """The values of MEASURES for one text."""
    words = text.encode().split()  # of bytes: only ASCII white space separates
    word_chars = len(text) - sum(map(text.count, SPACES))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)
    )


def _measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for part in texts:
        rows = [(*measure(t), t.count("\n") + 1) for t in (t or "" for t in part.to_pylist())]
        columns = list(zip(*rows)) or [()] * (len(MEASURES) + 1)
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], [*MEASURES, "n_lines"])


def _passes(level: int) -> Column:
    words = F.greatest(F.col("n_words"), F.lit(1))
    least, most = WORD_LENGTH[level]
    return (
        (F.col("n_symbols") <= SYMBOLS_PER_WORD[level] * words)
        & (F.col("n_dup_lines") <= DUP_LINE_SHARE[level] * F.col("n_lines"))
        & (F.col("word_chars") / words).between(least, most)
    )


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, host (the column source), MEASURES, base_failed and whether each set of limits is passed."""
    kind = "struct<" + ",".join(f"{m}:bigint" for m in [*MEASURES, "n_lines"]) + ">"
    values = docs.select("doc_id", F.col("source").alias("host"), F.arrow_udf(_measures, kind)("text").alias("m")).select(
        "doc_id", "host", "m.*"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return values.withColumns({"base_failed": base_failed, "ordinary": _passes(0), "strict": _passes(1)})


def host_rates(measures: DataFrame) -> DataFrame:
    """Each host's documents, failures and shrunk failure rate.

    The prior is a beta distribution whose mean is the overall failure rate and
    whose weight follows, by the method of moments, from how much the rates of
    hosts differ beyond chance. Hosts with few documents stay near the mean.
    """
    failed = (F.col("base_failed") | ~F.col("ordinary")).cast("long")
    hosts = measures.groupBy("host").agg(F.count("*").alias("documents"), F.sum(failed).alias("failures"))
    overall = hosts.agg(
        F.count("*").alias("hosts"), F.sum("documents").alias("n"), F.sum(F.col("documents") ** 2).alias("n2"),
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        F.sum(F.col("failures") ** 2 / F.col("documents")).alias("f2"),
    )
    # Variance between hosts by analysis of variance, then the weight (alpha + beta) of the prior.
    spread = F.col("mean") * (1 - F.col("mean"))
    between = F.col("f2") - F.col("n") * F.col("mean") ** 2
    within = F.col("n") * F.col("mean") - F.col("f2")
    chance = within / F.greatest(F.col("n") - F.col("hosts"), F.lit(1))
    size = F.col("n") - F.col("n2") / F.col("n")
    variance = (between - (F.col("hosts") - 1) * chance) / F.when(size > 0, size)
    weight = F.when(variance > 0, F.greatest(spread / variance - 1, F.lit(1.0))).otherwise(F.lit(1e6))
    prior = overall.select("mean", weight.alias("weight"))
    rate = (F.col("failures") + F.col("weight") * F.col("mean")) / (F.col("documents") + F.col("weight"))
    return hosts.join(F.broadcast(prior)).select("host", "documents", "failures", rate.alias("host_rate"))


def judge(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, measures, base_failed, host_rate and kept.

    ``docs`` needs doc_id, text and source; other columns are ignored. A null text
    has no words and fails; rows with a null source share one host.
    """
    measures = written(measured(docs), "quality")
    rates = host_rates(measures).select(F.col("host").alias("of_host"), "host_rate")
    kept = ~F.col("base_failed") & F.when(F.col("host_rate") > BAD_HOST_RATE, F.col("strict")).otherwise(
        F.col("ordinary")
    )
    return measures.join(rates, F.col("host").eqNullSafe(F.col("of_host"))).select(
        "doc_id", *MEASURES, "base_failed", kept.alias("kept"), "host_rate"
    )
