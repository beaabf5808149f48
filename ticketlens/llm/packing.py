"""Packing tokenised documents into fixed-length training sequences.

The plan depends only on how many pieces there are of each length, a table of
at most ``capacity`` rows however large the corpus is. For one sequence after
another, a subset-sum over a bitset finds the fullest combination of the lengths
left; the combination is used as often as the pieces last. Pieces then find
their place by their rank among the pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import written
from ticketlens.llm.tokens import encoder, slices

CAPACITY = 4096
#: Pieces of equal length that one task ranks at most, about.
RANKED_TOGETHER = 50_000


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian 32-bit) of every document's pieces.

    A document is its ids and ``end_id``; a null text is empty. Only documents
    longer than ``capacity`` are cut, into pieces of that length and a rest.
    """

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids:binary>>")
    def pieces(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = encoder(vocabulary)
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
        for part in texts:
            texts_here, out = [t or "" for t in part.to_pylist()], []
            for a, b in slices(texts_here):
                for ids in of.encode(texts_here[a:b]):
                    ids = np.append(ids, end_id).astype("<u4")
                    cut = range(0, len(ids), capacity)
                    out.append([
                        {"piece": k, "start": s, "length": min(capacity, len(ids) - s), "ids": ids[s : s + capacity].tobytes()}
                        for k, s in enumerate(cut)
                    ])
            yield pa.array(out, pa.list_(kind))

    return docs.select("doc_id", F.inline(pieces("text")))


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available ``lengths`` (longest first) with the largest sum up to ``room``: length to copies."""
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        for _ in range(min(counts[length], room // length)):
            more = (reached | reached << length) & mask
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
            if reached >> room:
                break
        if reached >> room:
            break
    left, chosen = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Slots (length, first rank, first sequence, offset, copies per sequence) that place all pieces.

    Every sequence gets the longest piece left and the fullest combination beside
    it. A combination is repeated while the pieces last, so the number of slots
    depends on the capacity, not on the corpus.
    """
    counts = {length: n for length, n in counts.items() if n}
    used, slots, sequence = dict.fromkeys(counts, 0), [], 0
    lengths = sorted(counts, reverse=True)
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        chosen = fullest([x for x in lengths if x <= capacity - longest and counts[x]], counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(counts[x] // n for x, n in chosen.items()), 0
        for length, copies in sorted(chosen.items(), reverse=True):
            slots.append((length, used[length], sequence, offset, copies))
            offset += length * copies
            used[length] += times * copies
            counts[length] -= times * copies
        sequence += times
        lengths = [x for x in lengths if counts[x]]
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces, which need doc_id, piece and length (1 to ``capacity``).

    Offsets in a sequence run from 0 without gaps. Columns named sequence_id or
    offset are replaced. Repeated rows are pieces of their own.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    slots = np.array(sorted(plan(sizes, capacity)), np.int64).reshape(-1, 5)
    keys = slots[:, 0] << 40 | slots[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        slot = slots[np.searchsorted(keys, length << 40 | rank, "right") - 1]
        turn = rank - slot[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(slot[:, 2] + turn // slot[:, 4]), pa.array(slot[:, 3] + turn % slot[:, 4] * length)],
            ["sequence_id", "offset"],
        )

    groups = sum(sizes.values()) // RANKED_TOGETHER + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    base = dealt.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base")
    )
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(order).cast("long")).join(base, ["length", "_group"])
    return ranked.select(
        *pieces.columns, place(F.col("length").cast("long"), F.col("_base") + F.col("_rank") - 1).alias("_place")
    ).select(*pieces.columns, "_place.*")
