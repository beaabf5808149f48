"""Phrases of two or three words that occur together more often than their parts suggest.

1. Each task turns its texts into streams of word numbers of its own.
2. Word counts of all streams give the frequent words, which get ids. A phrase is
   never more frequent than its words, so every other word ends a phrase.
3. Each stream is renumbered with these ids, and its phrases are counted in a
   quotient filter. Filters are cut into ranges of quotients and merged by range.
4. Joins of the frequent phrases give the counts of their parts.

No task holds a dictionary of the whole corpus, and a phrase that fills the corpus
is one entry of each filter.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm import counting_filter
from ticketlens.llm.prefix_sums import before_parts, with_places
from ticketlens.llm.tables import written

#: Words in a stream; at least one slice of text is in each.
STREAM_WORDS = 1_500_000
#: Bytes of a text that are cut into words at once.
SLICE_BYTES = 4_000_000
#: Phrases that one task merges, on average, before equal ones are added up.
RANGE_PHRASES = 3_000_000

_BREAK = b"\xff"  # in no UTF-8 text
_PUNCTUATION = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes(
    255 if b in _PUNCTUATION else b + 32 if 65 <= b <= 90 else 32 if b == 9 else b for b in range(256)
)
_GAP = re.compile(rb"[ \t.,;:!?\n-\r]")


def words_and_breaks(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased words of a text with a break at each punctuation mark and at the end, slice by slice."""
    start = 0
    while len(text) - start > SLICE_BYTES and (gap := _GAP.search(text, start + SLICE_BYTES)):
        yield text[start : gap.start()].translate(_TABLE).replace(_BREAK, b" \xff ").split()
        start = gap.start()
    yield text[start:].translate(_TABLE).replace(_BREAK, b" \xff ").split() + [_BREAK]


class Stream:
    """Numbered words of many texts: 0 is a break, and the first two only give the third its context."""

    def __init__(self, lang: str = "", context: list[bytes] = ()):
        numbers = count(1)
        self.known = defaultdict(lambda: defaultdict(numbers.__next__, {_BREAK: 0}))
        self.parts = [np.zeros(2 - len(context), np.uint32)]
        self.length = 0
        if context:
            self.add(lang, context)
            self.length = 0

    def add(self, lang: str, words: list[bytes]) -> None:
        number = self.known[lang].__getitem__
        self.parts.append(np.fromiter(map(number, words), np.uint32, len(words)))
        self.length += len(words)

    def row(self, name: int) -> pa.RecordBatch:
        numbers = np.concatenate(self.parts)
        pairs = [(lang, word, n) for lang, known in self.known.items() for word, n in known.items() if n]
        pairs.sort(key=lambda p: p[2])
        langs, words = [p[0] for p in pairs], [p[1] for p in pairs]
        counts = np.bincount(numbers[2:], minlength=len(pairs) + 1)[1:]
        return pa.RecordBatch.from_pydict({
            "stream": pa.array([name], pa.int64()),
            "numbers": pa.array([numbers.astype("<u4").tobytes()], pa.binary()),
            "langs": pa.array([langs], pa.list_(pa.string())),
            "words": pa.array([words], pa.list_(pa.binary())),
            "counts": pa.array([counts], pa.list_(pa.int64())),
        })


def word_streams(docs: DataFrame) -> DataFrame:
    """Streams of numbered words, with the words, languages and counts of the numbers from 1."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        names = count(TaskContext.get().partitionId() << 32)
        stream = Stream()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for words in words_and_breaks(text.as_buffer().to_pybytes() if text.is_valid else b""):
                    stream.add(lang, words)
                    if stream.length >= STREAM_WORDS:
                        yield stream.row(next(names))
                        stream = Stream(lang, words[-2:])
        if stream.length:
            yield stream.row(next(names))

    texts = docs.select(F.coalesce("lang", F.lit("und")), F.col("text").cast("binary"))
    kind = "stream bigint, numbers binary, langs array<string>, words array<binary>, counts array<bigint>"
    return written(texts.mapInArrow(read, kind), "word-streams")


def phrase_counts(streams: DataFrame, numbered: DataFrame, words: int, last_id: int, min_count: int) -> DataFrame:
    """Phrases of two (third = 0) or three word ids with their occurrences, where at least ``min_count``.

    ``numbered`` has the id of each frequent word of each stream: of_stream, number, id.
    Streams hold ``words`` words; ids go from 1 to ``last_id``.
    """
    bits = max(8, last_id.bit_length())
    if bits > 32:
        raise ValueError("more than 2**32 frequent words")
    ranges = min(1 << bits, max(1, 2 * words // RANGE_PHRASES))

    def count_stream(stream: pa.Table, ids: pa.Table) -> pa.Table:
        found = []
        for data in stream.column("numbers"):
            numbers = np.frombuffer(data.as_buffer(), "<u4")
            table = np.zeros(int(numbers.max()) + 1, np.uint32)
            of = ids.column("number").to_numpy()
            table[of[of < len(table)]] = ids.column("id").to_numpy()[of < len(table)]
            first, second, third = (table[numbers[i : len(numbers) - 2 + i]] for i in range(3))
            two = (second > 0) & (third > 0)
            three = two & (first > 0)
            # Pairs and triples one after the other, which halves the memory.
            for triples in (
                (second[two], third[two], np.zeros(int(two.sum()), np.uint32)),
                (first[three], second[three], third[three]),
            ):
                if len(triples[0]):
                    entries = counting_filter.combine(*counting_filter.permute(*triples, bits), bits)
                    found += counting_filter.split(entries, bits, ranges)
        return pa.table({
            "range": pa.array([i for i, _ in found], pa.int64()), "filter": pa.array([f for _, f in found], pa.binary())
        })

    def merge_range(filters: pa.Table) -> pa.Table:
        high, low, counts = counting_filter.merge([f.as_py() for f in filters.column("filter")], bits)
        enough = counts >= min_count
        triple = counting_filter.restore(high[enough], low[enough], bits)
        names = ("first", "second", "third")
        return pa.table({n: x.astype(np.int64) for n, x in zip(names, triple)} | {"a": counts[enough].astype(np.int64)})

    filters = streams.select("stream", "numbers").groupBy("stream").cogroup(numbered.groupBy("of_stream")).applyInArrow(
        count_stream, "range bigint, filter binary"
    )
    return filters.groupBy("range").applyInArrow(merge_range, "first bigint, second bigint, third bigint, a bigint")


def _score(left: str, right: str) -> F.Column:
    """floor(1000000 * a * a / (left * right)), exact for counts of up to 15 digits."""
    whole = lambda name: f"CAST({name} AS DECIMAL(15, 0))"
    return F.expr(f"(1000000BD * ({whole('a')} * {whole('a')})) DIV ({whole(left)} * {whole(right)})")


def _scored(phrases: DataFrame, words: DataFrame, inside_pct: int) -> DataFrame:
    """Candidates that no longer one covers: lang, phrase, a, l, r, score."""
    first = words.select(F.col("id").alias("first"), "lang", F.col("word").alias("start"), F.col("count").alias("l"))
    last = words.select(F.col("id").alias("second"), F.col("word").alias("end"), F.col("count").alias("r"))
    pairs = written(
        phrases.filter("third = 0").drop("third").join(first, "first").join(last, "second")
        .withColumn("phrase", F.concat_ws(" ", "start", "end")),
        "word-pairs",
    )
    head = pairs.select("first", "second", "lang", "phrase", F.col("l").alias("l1"), F.col("a").alias("l2"))
    tail = pairs.select(
        F.col("first").alias("second"), F.col("second").alias("third"), "end", F.col("a").alias("r1"), F.col("r").alias("r2")
    )
    # Both parts of a frequent phrase are frequent, so that inner joins lose none.
    triples = phrases.filter("third > 0").join(head, ["first", "second"]).join(tail, ["second", "third"])
    triples = triples.withColumn("s1", _score("l1", "r1")).withColumn("s2", _score("l2", "r2"))
    ends = F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))
    around = (
        triples.select(F.explode(ends).alias("pair"), "a").groupBy("pair.first", "pair.second").agg(F.max("a").alias("longer"))
    )
    alone = pairs.join(around, ["first", "second"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_pct * F.col("a"))
    )
    early = F.col("s1") <= F.col("s2")
    return alone.select("lang", "phrase", "a", "l", "r", _score("l", "r").alias("score")).unionByName(
        triples.select(
            "lang", F.concat_ws(" ", "phrase", "end").alias("phrase"), "a",
            F.when(early, F.col("l1")).otherwise(F.col("l2")).alias("l"),
            F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"),
            F.least("s1", "s2").alias("score"),
        )
    )


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, inside_pct: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the
    language. The score is 1000000 * a * a / (l * r), rounded down, of the cut with the
    lowest one (the first of equal ones). Phrases end at punctuation and line ends. A
    pair is left out if a longer phrase holds ``inside_pct`` of a hundred of its places.
    Equal scores are ranked by ``a``, then by the phrase's bytes.

    ``docs`` needs lang (null: ``und``) and text (null: empty); repeated rows count as
    often as they occur, and texts may have any length. An empty table gives an empty
    result.
    """
    streams = word_streams(docs)
    each = streams.select("stream", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("place", "of")).select(
        "stream", (F.col("place") + 1).alias("number"), F.col("of.langs").alias("lang"),
        F.col("of.words").alias("bytes"), F.col("of.counts").alias("count"),
    )
    counted = written(each.groupBy("lang", "bytes").agg(F.sum("count").alias("count")), "word-counts")
    sizes = counted.groupBy("lang").agg(F.sum("count").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0

    frequent = with_places(counted.filter(F.col("count") >= min_count), "frequent-words")
    words = frequent.join(F.broadcast(before_parts(frequent, rows=F.count("*"))), "part").select(
        (F.col("rows_before") + F.col("place") + 1).alias("id"), "lang", "bytes", F.col("bytes").cast("string").alias("word"), "count"
    )
    numbered = each.join(words.select("lang", "bytes", "id"), ["lang", "bytes"]).select(
        F.col("stream").alias("of_stream"), "number", "id"
    )
    phrases = written(phrase_counts(streams, numbered, total, frequent.count(), min_count), "phrases")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: each of many groups sends its best, and the last window sees only these.
    groups = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(max(8, total // 10_000_000)))).orderBy(*best)
    leading = _scored(phrases, words, inside_pct).withColumn("rank", F.row_number().over(groups)).filter(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.filter(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
