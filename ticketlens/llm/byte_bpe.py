"""Byte-level BPE in SQL: a recursive DuckDB query per batch of unseen words.

Each word starts as rows of (word, position, byte token). A step joins
neighbouring rows with the merge table and contracts every word's leftmost pair
of the lowest rank; words without a pair left are done. Decoding joins the ids
with the vocabulary and aggregates the bytes in order. Spark spreads the
documents; each task runs an embedded database of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tokens import PATTERN, Memory, slices

ENCODE_WORDS_SQL = """
WITH RECURSIVE step(word, pos, id, going) AS (
    SELECT word, pos, id, true FROM start
    UNION ALL
    SELECT word, pos, CASE WHEN pos = best % 65536 THEN best // 65536 ELSE id END, best IS NOT NULL
    FROM (
        SELECT pairs.*, min(merges.id * 65536 + pos) OVER (PARTITION BY word) AS best
        FROM (
            SELECT word, pos, id, lead(id) OVER places AS next_id, lag(pos) OVER places AS previous
            FROM step WHERE going WINDOW places AS (PARTITION BY word ORDER BY pos)
        ) AS pairs
        LEFT JOIN merges ON merges.first_id = pairs.id AND merges.second_id = pairs.next_id
    )
    WHERE best IS NULL OR previous IS NULL OR previous <> best % 65536
)
SELECT word, list(id ORDER BY pos) AS ids FROM step WHERE NOT going GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT document, string_agg(vocabulary.bytes, '' ORDER BY place) AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY document
"""

#: Longest word, in bytes, whose positions the recursive query can hold; longer ones are contracted in parts of a heap.
LONGEST_WORD = 2000
#: Ids that are decoded at once, whatever the length of their text.
DECODED = 500_000


class Coder:
    """Encodes and decodes by token ranks: a pair merges when its joined bytes are a token, lowest rank first."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import regex

        self.ranks, self.words, self.memory = ranks, regex.compile(PATTERN), Memory()
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merges = np.array([
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ], np.int64).reshape(-1, 3)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._table("merges", first_id=merges[:, 0], second_id=merges[:, 1], id=merges[:, 2])
        self._table("vocabulary", id=list(ranks.values()), bytes=[token.hex() for token in ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _encode_words(self, words: list[str]) -> Iterable[bytes]:
        """Ids of distinct words as little-endian 32-bit integers."""
        data = [w.encode() for w in words]
        found: dict[int, bytes] = {}
        short = []
        for i, word in enumerate(data):
            if word in self.ranks:
                found[i] = np.array([self.ranks[word]], "<u4").tobytes()
            elif len(word) > LONGEST_WORD:
                found[i] = np.array(self._encode_long(word), "<u4").tobytes()
            else:
                short.append(i)
        if short:
            lengths = np.array([len(data[i]) for i in short])
            firsts = np.repeat(np.cumsum(lengths) - lengths, lengths)
            ids = self.byte_ids[np.frombuffer(b"".join(data[i] for i in short), np.uint8)]
            self._table("start", word=np.repeat(short, lengths), pos=np.arange(len(ids)) - firsts, id=ids)
            table = self.db.sql(ENCODE_WORDS_SQL).to_arrow_table()
            values, ends = table.column("ids").combine_chunks(), np.cumsum([0, *map(len, table.column("ids"))])
            flat = values.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            found.update(
                (i, flat[a:b].tobytes()) for i, a, b in zip(table.column("word").to_pylist(), ends, ends[1:])
            )
        return [found[i] for i in range(len(data))]

    def _encode_long(self, word: bytes) -> list[int]:
        """The same contraction for one very long word, with linked neighbours and a heap of pairs."""
        import heapq

        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        ends = list(range(1, len(ids) + 1))  # where the token that starts here ends
        before = list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            if start >= 0 and ends[start] < len(ids):
                stop = ends[ends[start]]
                if (rank := self.ranks.get(word[start:stop])) is not None:
                    heapq.heappush(heap, (rank, start, stop))

        for start in range(len(ids)):
            offer(start)
        while heap:
            rank, start, stop = heapq.heappop(heap)
            middle = ends[start]
            if ids[start] < 0 or middle >= len(ids) or ends[middle] != stop or middle == stop:
                continue
            ids[start], ids[middle], ends[start] = rank, -1, stop
            if stop < len(ids):
                before[stop] = start
            offer(start)
            offer(before[start])
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [self.words.findall(t) for t in texts]
        known = self.memory.learn(set().union(*cut), self._encode_words)
        return [b"".join(map(known, words)) for words in cut]

    def decode(self, documents: list[bytes]) -> list[bytes]:
        ids = np.frombuffer(b"".join(documents), "<u4").astype(np.int64)
        owners = np.repeat(np.arange(len(documents)), [len(d) // 4 for d in documents])
        found: list[list[bytes]] = [[] for _ in documents]
        for a in range(0, len(ids), DECODED):
            part = slice(a, a + DECODED)
            self._table("tokens", document=owners[part], place=np.arange(len(ids[part])), id=ids[part])
            for i, text in self.db.sql(DECODE_SQL).fetchall():
                found[i].append(bytes.fromhex(text))
        return [b"".join(parts) for parts in found]


_coders: dict[int, Coder] = {}


def coder(ranks: dict[bytes, int]) -> Coder:
    """The coder of this Python worker, kept between tasks so that known words stay known."""
    key = hash(frozenset(ranks.items()))
    if key not in _coders:
        _coders.clear()
        _coders[key] = Coder(ranks)
    return _coders[key]


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit) of every row's text; a null text is empty."""

    @F.arrow_udf("binary")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = coder(ranks)
        for part in texts:
            here = [t or "" for t in part.to_pylist()]
            yield pa.array([x for a, b in slices(here) for x in of.encode(here[a:b])], pa.binary())

    return docs.select("doc_id", ids("text").alias("ids"))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add the column decoded, the bytes that ``ids`` stand for."""

    @F.arrow_udf("binary")
    def texts(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = coder(ranks)
        for part in ids:
            here = part.to_pylist()
            yield pa.array([x for a, b in slices(here) for x in of.decode(here[a:b])], pa.binary())

    return encoded.withColumn("decoded", texts("ids"))


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, ids and decoded of every row in one pass, which needs half the Python workers of encode and decode."""

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = coder(ranks)
        for part in texts:
            here, ids, decoded = [t or "" for t in part.to_pylist()], [], []
            for a, b in slices(here):
                found = of.encode(here[a:b])
                ids += found
                decoded += of.decode(found)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return docs.select("doc_id", both("text").alias("r")).select("doc_id", "r.*")
