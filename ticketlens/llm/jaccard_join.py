"""Groups of documents whose sets of word n-grams are similar, without loss.

Shingles have one global order, rare ones first. Two sets can only be similar
enough if they share tokens near the front of that order, so a document is looked
up by a prefix. With ``k - 1`` more tokens in the prefix, ``k`` of them must be
shared: each document takes the ``k`` for which the tokens to look up and the
candidates to compare cost least.

Only who belongs together is asked for, not every pair. Documents are therefore
first compared with one central document for each prefix token, and all pairs of
candidates only where a token still joins different groups.

Every set also has a sketch: a bitmap in which each shingle flips one bit. Two
sets differ in at least as many shingles as their sketches differ in bits, so
candidates whose sketches differ too much are dropped before any text is read
again, and no similar pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.components import components
from ticketlens.llm.tables import written

WORDS, PERCENT = 4, 85
#: Frequent shingles whose order is by their count; all others count as rare. A bound on what tasks receive, not on
#: what is compared: any order gives the same groups.
FREQUENT = 100_000
#: Shingles in which one task looks for repeats at a time.
COUNTED_TOGETHER = 4_000_000
#: Document ids that are sent to every task rather than shuffled (16 MB).
SENT_IDS = 1_000_000
#: Bits of the short sketch that travels with the places of a shingle.
SHORT_BITS = 256
#: Largest k, and the cost of comparing two documents against that of looking up a token.
MOST_SHARED, COMPARE_COST = 4, 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b"\t\n\v\f\r" else b for b in range(256))
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    return (x ^ x >> np.uint64(29)) * np.uint64(0xC4CEB9FE1A85EC53) ^ x >> np.uint64(32)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words; a shorter text is one run."""
    data = np.frombuffer((text or "").encode().translate(_LOWER).lstrip(), np.uint8)
    edges = np.flatnonzero(np.diff(data != 32, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64)
    # A word's hash is a polynomial in its bytes; separators add nothing.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    values = _POWERS[place % len(_POWERS)] * np.where(data == 32, 0, data).astype(np.uint64)
    hashes = _mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))
    n = max(1, len(hashes) - words + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(words, len(hashes))):
        mixed = _mix(mixed + hashes[k : k + n] + np.uint64(k + 1))
    return np.unique(mixed.view(np.int64))


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the FREQUENT most frequent shingles, sorted by hash.

    Every document is counted. A task passes on only what it saw in two documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(sets or [np.zeros(0, np.int64)]), return_counts=True)
            return pa.RecordBatch.from_pydict({"shingle": found[n > 1], "n": n[n > 1].astype(np.int64)})

        held: list[np.ndarray] = []
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(shingles(text, words))
                if sum(map(len, held[-1:])) and len(held) % 256 == 0 and sum(map(len, held)) > COUNTED_TOGETHER:
                    yield repeated(held)
                    held = []
        yield repeated(held)

    counted = docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow().sort_by("shingle")
    return rows["shingle"].to_numpy(), rows["n"].to_numpy()


def prefix(tokens: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, int]:
    """The tokens by which a set is looked up, in global order, and how many of them a similar set must share."""
    hashes, counts = frequent
    n = len(tokens)
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, tokens), len(hashes) - 1)
        seen = np.where(hashes[at] == tokens, counts[at], 1)
    else:
        seen = np.ones(n, np.int64)
    order = np.lexsort((tokens, seen))
    least = -(-percent * n // 100)  # any similar set shares at least so many
    ks = np.arange(1, min(MOST_SHARED, least) + 1)
    looked_up = np.cumsum(seen[order])[np.minimum(n - least + ks, n) - 1]
    others = looked_up - np.minimum(n - least + ks, n)
    k = int(ks[np.argmin(looked_up + COMPARE_COST * others / ks)])
    return tokens[order[: n - least + k]], k


def sketch(tokens: np.ndarray) -> np.ndarray:
    """A bitmap with about one bit a token, a power of two and at least SHORT_BITS; each token flips one bit."""
    bits = max(SHORT_BITS, 1 << max(0, len(tokens) - 1).bit_length())
    flips = np.bincount(tokens & (bits - 1), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little")


def folded(bitmap: np.ndarray, size: int) -> np.ndarray:
    """The sketch of ``size`` bytes, a power of two, that the same tokens have."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, size))


def least_difference(x: bytes, y: bytes) -> int:
    """Shingles that are surely in only one of the sets with these sketches."""
    size = min(len(x), len(y))
    a, b = (folded(np.frombuffer(z, np.uint8), size) for z in (x, y))
    return int(np.bitwise_count(a ^ b).sum())


def _similar(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def group_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable over similar documents) of every row.

    ``docs`` needs doc_id and text. Texts without words have no shingles and are
    their own component; rows without a doc_id have a null component.
    """
    docs = docs.select("doc_id", "text")
    frequent = frequent_shingles(docs, words)

    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import xxhash

        for part in texts:
            n, same, front, k, bits, short = [], [], [], [], [], []
            for text in part.to_pylist():
                tokens = shingles(text, words)
                chosen, shared = prefix(tokens, frequent, percent) if len(tokens) else (tokens, 0)
                n.append(len(tokens))
                same.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                front.append(chosen)
                k.append(shared)
                bitmap = sketch(tokens)
                bits.append(bitmap.tobytes())
                # Short sketches of large sets can't differ enough to tell them apart.
                telling = 2 * len(tokens) * (100 - percent) < SHORT_BITS // 2 * (100 + percent)
                short.append(folded(bitmap, SHORT_BITS // 8).view(np.int64) if telling else None)
            longs = pa.list_(pa.int64())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int32()), pa.array(same, pa.binary()), pa.array(front, longs), pa.array(k, pa.int32()),
                 pa.array(bits, pa.binary()), pa.array(short, longs)],
                ["n", "same", "front", "k", "bits", "short"],
            )

    described = F.arrow_udf(
        describe, "struct<n:int,same:binary,front:array<bigint>,k:int,bits:binary,short:array<bigint>>"
    )
    sets = written(docs.select("doc_id", described("text").alias("s")).select("doc_id", "s.*"), "prefixes")
    # Equal sets are one node: the smallest id stands for them.
    full = sets.filter("n > 0 AND doc_id IS NOT NULL")
    nodes = written(full.groupBy("same").agg(F.min("doc_id").alias("node")), "nodes")
    fronts = full.join(nodes, (full.same == nodes.same) & (full.doc_id == nodes.node)).select("node", "n", "front", "k")
    # Position, size and k travel as one number. The smallest is the token's most central place: few rarer tokens
    # before it means few that others lack.
    place = F.shiftleft(F.col("pos").cast("long"), 36).bitwiseOR(F.shiftleft(F.col("n").cast("long"), 4)).bitwiseOR(F.col("k"))
    postings = fronts.select("node", "n", "k", F.posexplode("front").alias("pos", "token")).select(
        "token", "node", place.alias("place")
    )
    shared = postings.groupBy("token").count().filter("count > 1").select("token")
    postings = written(postings.join(shared, "token"), "postings").select(
        "token", "node", "place", F.shiftright("place", 36).alias("pos"),
        F.shiftright("place", 4).bitwiseAND((1 << 32) - 1).alias("n"), F.col("place").bitwiseAND(15).alias("k"),
    )
    central = postings.groupBy("token").agg(F.min(F.struct("place", "node", "pos", "n", "k")).alias("c")).select(
        "token", *(F.col(f"c.{x}").alias(f"c_{x}") for x in ("node", "pos", "n", "k"))
    )

    @F.arrow_udf("array<bigint>")
    def all_shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t, words) for t in texts.to_pylist()], pa.list_(pa.int64()))

    def could_be_similar(n: Column, pos: Column, k: Column, m: Column, other_pos: Column, other_k: Column) -> Column:
        # The k-th shared token leaves room for the overlap that sets of these sizes need.
        overlap = F.ceil(percent * (n + m) / (100 + percent) - 1e-9)
        spare = F.least(k, other_k) - 1 - overlap
        return (n - pos + spare >= 0) & (m - other_pos + spare >= 0)

    @F.arrow_udf("bigint")
    def difference(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([least_difference(a, b) for a, b in zip(x.to_pylist(), y.to_pylist())], pa.int64())

    def small_enough(difference: Column, n: Column, m: Column) -> Column:
        return difference * (100 + percent) <= (n + m) * (100 - percent)

    def links(pairs: DataFrame) -> DataFrame:
        a, b = (full.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
        near = pairs.join(a, "a").join(b, "b").filter(
            small_enough(difference("bits_a", "bits_b"), F.col("n_a"), F.col("n_b"))
        )
        pairs = written(near.select("a", "b").distinct(), "pairs")
        ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids.hint("shuffle_hash")
        contents = written(docs.join(ids, "doc_id").select("doc_id", all_shingles("text").alias("tokens")), "contents")
        left = contents.select(F.col("doc_id").alias("a"), F.col("tokens").alias("x"))
        right = contents.select(F.col("doc_id").alias("b"), F.col("tokens").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        return (
            pairs.join(left, "a").join(right, "b")
            .filter(_similar(both, F.size("x"), F.size("y"), percent)).select("a", "b")
        )

    to_central = postings.join(central, "token").filter(
        (F.col("node") != F.col("c_node"))
        & could_be_similar(*(F.col(x) for x in ("n", "pos", "k", "c_n", "c_pos", "c_k")))
    ).select(F.least("node", "c_node").alias("a"), F.greatest("node", "c_node").alias("b")).distinct()
    first = written(links(to_central), "similar")
    group = written(components(first), "groups")

    # All candidates of tokens that still join different groups.
    grouped = postings.join(group, "node", "left").select(
        "token", "node", "n", "pos", "k", F.coalesce("component", "node").alias("component")
    )
    # Members of a token's largest group meet only the others, never one another.
    open_tokens = (
        grouped.groupBy("token", "component").count().groupBy("token")
        .agg(F.count("*").alias("groups"), F.max(F.struct("count", "component")).alias("l"))
        .filter("groups > 1").select("token", F.col("l.component").alias("largest"))
    )
    short = full.select(F.col("doc_id").alias("node"), "short")
    rest = written(grouped.join(open_tokens, "token").join(short, "node"), "postings")
    p, q = rest.alias("p"), rest.filter("component <> largest").alias("q")
    bits_apart = sum(
        F.bit_count(F.col("p.short")[i].bitwiseXOR(F.col("q.short")[i])) for i in range(SHORT_BITS // 64)
    )
    met = p.join(
        q,
        (F.col("p.token") == F.col("q.token")) & (F.col("p.component") != F.col("q.component"))
        & ((F.col("p.component") == F.col("p.largest")) | (F.col("p.node") < F.col("q.node")))
        & could_be_similar(*(F.col(x) for x in ("p.n", "p.pos", "p.k", "q.n", "q.pos", "q.k")))
        & F.coalesce(small_enough(bits_apart, F.col("p.n"), F.col("q.n")), F.lit(True)),
    )
    pairs = (
        met.groupBy(F.least("p.node", "q.node").alias("a"), F.greatest("p.node", "q.node").alias("b"))
        .agg(F.count("*").alias("shared"), F.first(F.least("p.k", "q.k")).alias("k")).filter("shared >= k").select("a", "b")
    )
    group = components(first.unionByName(links(pairs)))
    return (
        sets.join(nodes, "same", "left").join(group, "node", "left")
        .select(
            "doc_id", F.col("n").cast("long").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        )
    )
