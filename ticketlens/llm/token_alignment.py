"""How two tokenizers cut the same texts: aligned groups of tokens and how often ids go together.

Tokenizer A is a byte-level vocabulary of the ``tokenizers`` library, B a
SentencePiece model. Both only start new words where white space begins, so a
text is cut into spans there, and each different span of a part of the corpus is
encoded and aligned once. Two tokens are linked when their bytes overlap.

Most groups hold one token of each side with the same bytes. A table made
beforehand names the B id for each A id, and such pairs are counted in a vector as
long as the vocabulary. Only the other pairs are shuffled: each part sends its
different ones once, with the number of its documents that hold them, and gets
back their totals.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import written

#: Spans in a part of the corpus, which ends with the document that reaches them.
PART_SPANS = 400_000
#: Parts that a task writes or reads at once; each takes some megabytes.
PARTS_AT_ONCE = 4
#: Characters of a text that are cut into spans at once.
SLICE_CHARS = 4_000_000
#: Spans that are encoded as one string.
JOINED = 100

# White space and what follows, up to the next blank or line end after anything but white space.
_SPAN = re.compile(r"\s*+\S++(?:[^\S \n]\s*+\S*+)*+|\s++")
_BORDER = re.compile(r"\S(?=[ \n])")
_loaded: dict[int, "Pair"] = {}


def spans(text: str) -> Iterator[list[str]]:
    """The spans of a text, slice by slice."""
    start = 0
    while len(text) - start > SLICE_CHARS and (border := _BORDER.search(text, start + SLICE_CHARS)):
        yield _SPAN.findall(text, start, border.end())
        start = border.end()
    yield _SPAN.findall(text, start)


class Pair:
    """Two tokenizers, the bytes of their ids and the B id with the same bytes as each A id (else -1)."""

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer, pre_tokenizers

        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)

        # A byte-level alphabet keeps most printable characters and gives the other bytes characters from 256 on.
        alphabet = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        kept = [c for c in alphabet if c < 256]
        byte_of = dict(zip(kept, kept)) | dict(zip(alphabet[len(kept) :], sorted(set(range(256)).difference(kept))))
        tokens = sorted((i, token) for token, i in self.a.get_vocab().items())
        bytes_a = [bytes(byte_of.get(ord(c), 0) for c in token) for _, token in tokens]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        # A byte's own id is used only where no piece has that byte.
        plain = {p: i for i, p in sorted(enumerate(self.bytes_b), key=lambda x: not self.b.is_byte(x[0]))}
        self.same = np.array([plain.get(token, -1) for token in bytes_a], np.int64)
        self.length_a = np.array([len(x) for x in bytes_a], np.int64)
        self.length_b = np.array([len(x) for x in self.bytes_b], np.int64)
        # Ids in writing, followed by the mark within a side of a group and the one at its end.
        self.text_a, self.text_b = (
            np.array([[b"%d%c" % (i, mark) for mark in marks] for i in range(n)], object)
            for n, marks in ((len(bytes_a), b",|"), (len(pieces), b",;"))
        )

    def _encode_b(self, texts: list[str]) -> list[list[int]]:
        # Every text gets a blank in front; a line end after it keeps that apart from the text's own tokens.
        return [ids[2:] for ids in self.b.encode(["\n" + t for t in texts], num_threads=1)]

    def encode(self, found: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both sides over all spans that B keeps in full, and which spans these are."""
        # White space at a text's end would merge with the next span.
        joined, at = [], 0
        for i, span in enumerate(found):
            if i + 1 == len(found) or i - at + 1 == JOINED or span[-1].isspace():
                joined.append((at, i + 1))
                at = i + 1
        texts = ["".join(found[a:b]) for a, b in joined]
        whole = np.ones(len(found), bool)
        ids_b = []
        for (a, b), text, ids in zip(joined, list(texts), self._encode_b(texts)):
            if b"".join(map(self.bytes_b.__getitem__, ids)) != text.encode():
                each = self._encode_b(found[a:b])
                fits = [b"".join(map(self.bytes_b.__getitem__, e)) == s.encode() for e, s in zip(each, found[a:b])]
                whole[a:b] = fits
                texts[len(ids_b)] = "".join(s for s, fit in zip(found[a:b], fits) if fit)
                ids = [i for e, fit in zip(each, fits) if fit for i in e]
            ids_b.append(ids)
        ids_a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        flat = lambda lists: np.fromiter((i for ids in lists for i in ids), np.int64)
        return flat(ids_a), flat(ids_b), whole


def pair_of(vocabulary: str, model: bytes) -> Pair:
    """The tokenizers of this Python worker, loaded once."""
    key = hash((vocabulary, model))
    if key not in _loaded:
        _loaded[key] = Pair(vocabulary, model)
    return _loaded[key]


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of neighbouring values up to each end."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Part:
    """Documents as numbers of their spans."""

    def __init__(self):
        self.known = defaultdict(count().__next__)
        self.doc_ids: list[int | None] = []
        self.documents: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        number = self.known.__getitem__
        found = [np.fromiter(map(number, s), np.uint32, len(s)) for s in spans(" " + text)] if text else []
        self.doc_ids.append(doc_id)
        self.documents.append(np.concatenate(found) if found else np.zeros(0, np.uint32))
        self.size += len(self.documents[-1])

    def row(self, name: int, pair: Pair, hashed: bool) -> dict:
        """Everything about the part that needs no other part."""
        found = list(self.known)
        a, b, whole = pair.encode(found)
        # A document with a span that B doesn't keep has no tokens.
        documents = [d if whole[d].all() else d[:0] for d in self.documents]
        place = np.cumsum(whole) - 1
        ends = np.cumsum([len(d) for d in documents], dtype=np.int64)
        stream = place[np.concatenate(documents)] if self.size else np.zeros(0, np.int64)

        # One line of bytes over all spans: bit 1 marks ends of A tokens, bit 2 those of B, and bit 4 those of spans.
        span_ends = np.cumsum([len(s.encode()) for s, fits in zip(found, whole) if fits], dtype=np.int64)
        line = np.zeros(int(span_ends[-1]) + 1 if len(span_ends) else 1, np.uint8)
        for bit, at in ((1, np.cumsum(pair.length_a[a])), (2, np.cumsum(pair.length_b[b])), (4, span_ends)):
            line[at] |= bit
        marks = line[line > 0]
        is_a, is_b, is_both, is_span = marks & 1 > 0, marks & 2 > 0, marks & 3 == 3, marks & 4 > 0
        # Between two neighbouring ends lies the overlap of exactly one A and one B token: a link.
        link_a, link_b = a[np.cumsum(is_a) - is_a], b[np.cumsum(is_b) - is_b]
        link_ends = np.flatnonzero(is_span) + 1
        per_span = {n: _sums(x, link_ends) for n, x in (("n_a", is_a), ("n_b", is_b), ("n_groups", is_both))}
        per_span["n_links"] = np.diff(link_ends, prepend=0)

        keys, link_pair = np.unique(link_a << 32 | link_b, return_inverse=True)
        pair_a, pair_b = keys >> 32, keys & 0xFFFFFFFF
        regular = pair.same[pair_a] == pair_b
        # Documents that hold each pair: first their different spans, then the different pairs of these.
        owners = np.repeat(np.arange(len(documents)), np.diff(ends, prepend=0))
        held = np.unique(owners << 32 | stream)
        sizes = per_span["n_links"][held & 0xFFFFFFFF]
        links = link_pair[_expand((link_ends - per_span["n_links"])[held & 0xFFFFFFFF], sizes)]
        holders = np.bincount(np.unique(np.repeat(held >> 32, sizes) << 32 | links) & 0xFFFFFFFF, minlength=len(keys))
        same_counts = np.zeros(len(pair.same), np.int64)
        same_counts[pair_a[regular]] = holders[regular]
        other = np.flatnonzero(~regular)

        return {
            "part": name,
            "doc_ids": self.doc_ids,
            "ends": ends,
            "spans": stream.astype("<u4").tobytes(),
            "link_ends": link_ends.astype("<i8").tobytes(),
            "links": link_pair.astype("<u4").tobytes(),
            "pair_a": pair_a.astype("<u4").tobytes(),
            "same_counts": same_counts.astype("<i8").tobytes(),
            "places": other, "ids_a": pair_a[other], "ids_b": pair_b[other], "holders": holders[other],
            "groups": list(self._groups(pair, a, b, marks, per_span, stream, ends, hashed)),
        } | {n: _sums(x[stream], ends) for n, x in per_span.items()}

    def _groups(self, pair, a, b, marks, per_span, stream, ends, hashed) -> Iterator[str]:
        """Each document's groups in writing, or their digest."""
        is_a, is_b, last = marks & 1 > 0, marks & 2 > 0, marks & 3 == 3
        group = np.cumsum(last) - last
        group_a, group_b = group[is_a], group[is_b]
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        texts = np.empty(len(a) + len(b), object)
        texts[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = pair.text_a[a, last[is_a].astype(int)]
        texts[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = pair.text_b[b, last[is_b].astype(int)]
        cuts = np.concatenate([[0], np.cumsum(per_span["n_a"] + per_span["n_b"])]).tolist()
        texts = texts.tolist()
        of_span = [b"".join(texts[i:j]) for i, j in zip(cuts, cuts[1:])]
        start = 0
        for end in ends.tolist():
            text = b"".join(map(of_span.__getitem__, stream[start:end].tolist()))[:-1]
            yield (hashlib.sha256(text).hexdigest() if text else "") if hashed else text.decode()
            start = end


def aligned_parts(docs: DataFrame, vocabulary: str, model: bytes, hashed: bool = False) -> DataFrame:
    """Parts of the corpus with their documents, spans and links, written once."""
    longs, blob = pa.list_(pa.int64()), pa.binary()
    schema = pa.schema(
        [("part", pa.int64()), ("doc_ids", longs), ("ends", longs)]
        + [(n, blob) for n in ("spans", "link_ends", "links", "pair_a", "same_counts")]
        + [(n, longs) for n in ("places", "ids_a", "ids_b", "holders", "n_a", "n_b", "n_groups", "n_links")]
        + [("groups", pa.list_(pa.string()))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pair, names = pair_of(vocabulary, model), count(TaskContext.get().partitionId() << 32)
        row = lambda part: pa.RecordBatch.from_pylist([part.row(next(names), pair, hashed)], schema)
        part = Part()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                part.add(doc_id, text.as_py())
                if part.size >= PART_SPANS:
                    yield row(part)
                    part = Part()
        if part.doc_ids:
            yield row(part)

    of = {longs: "array<bigint>", blob: "binary", pa.int64(): "bigint", pa.list_(pa.string()): "array<string>"}
    kind = ", ".join(f"{f.name} {of[f.type]}" for f in schema)
    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, kind), "aligned-parts", PARTS_AT_ONCE)


def pair_counts(parts: DataFrame) -> DataFrame:
    """In how many documents A and B ids are linked: a, b, count, for pairs whose bytes differ."""
    held = parts.select(F.explode(F.arrays_zip("ids_a", "ids_b", "holders")).alias("p"))
    return held.groupBy(F.col("p.ids_a").alias("a"), F.col("p.ids_b").alias("b")).agg(F.sum("p.holders").alias("count"))


def same_counts(parts: DataFrame) -> DataFrame:
    """In how many documents each A id is linked with the B id of the same bytes: a, count. At most one row per A id."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for vector in batch.column(0):
                total = total + np.frombuffer(vector.as_buffer(), "<i8")
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"a": at, "count": np.asarray(total).reshape(-1)[at]})

    return parts.select("same_counts").mapInArrow(add, "a bigint, count bigint").groupBy("a").agg(F.sum("count").alias("count"))


def align(docs: DataFrame, vocabulary: str, model: bytes, hashed: bool = False) -> DataFrame:
    """Every document's doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    ``docs`` needs doc_id and text; A reads a blank and the text, B adds that blank
    itself. ``n_a`` and ``n_b`` count tokens. Where tokens of both sides end at the
    same byte, a group ends; ``groups`` lists their ids as ``a1,a2|b1;a3|b2,b3``, or
    has the SHA-256 of that if ``hashed``. A pair of ids counts the documents that
    link it anywhere. ``count_sum`` adds up these counts over a document's links, and
    ``n_best`` is the number of links whose count no other B id of the same A id exceeds.

    Texts that are null, empty or not kept byte by byte have zeros and no groups.
    Rows that repeat a doc_id count as separate documents. Texts may have any length.
    An empty table gives an empty result.
    """
    parts = aligned_parts(docs, vocabulary, model, hashed)
    counts = written(pair_counts(parts), "pair-counts")
    # No longer than the vocabulary, whatever the corpus.
    regular = same_counts(parts).withColumn("best", F.lit(0).cast("long"))
    irregular = counts.groupBy("a").agg(F.max("count").alias("best")).select("a", F.lit(0).cast("long").alias("count"), "best")
    vectors = regular.unionByName(irregular).groupBy("a").agg(F.max("count").alias("count"), F.max("best").alias("best")).toArrow()
    ids = vectors.column("a").to_numpy()
    same, best = np.zeros((2, int(ids.max(initial=-1)) + 1), np.int64)
    same[ids] = vectors.column("count").to_numpy()
    best[ids] = np.maximum(same[ids], vectors.column("best").to_numpy())

    def finish(part: pa.Table, totals: pa.Table) -> pa.Table:
        rows = []
        for row in part.to_pylist():
            blob = lambda name, kind="<u4": np.frombuffer(row[name], kind)
            pair_a, link_ends, links, stream = blob("pair_a"), blob("link_ends", "<i8"), blob("links"), blob("spans")
            count_of = same[pair_a]
            count_of[totals.column("place").to_numpy()] = totals.column("count").to_numpy()
            sums = {"n_best": count_of == best[pair_a], "count_sum": count_of}
            ends = np.array(row["ends"], np.int64)
            per_document = {n: _sums(_sums(x[links], link_ends)[stream], ends) for n, x in sums.items()}
            rows.append(pa.table({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                **{n: pa.array(row[n], pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")},
                **{n: pa.array(x, pa.int64()) for n, x in per_document.items()},
                "groups": pa.array(row["groups"], pa.string()),
            }))
        return pa.concat_tables(rows)

    places = parts.select(
        F.col("part").alias("of_part"), F.explode(F.arrays_zip("ids_a", "ids_b", "places")).alias("p")
    ).select("of_part", F.col("p.ids_a").alias("a"), F.col("p.ids_b").alias("b"), F.col("p.places").alias("place"))
    totals = places.join(counts, ["a", "b"]).select("of_part", "place", "count")
    kept = parts.drop("same_counts", "places", "ids_a", "ids_b", "holders")
    return kept.groupBy("part").cogroup(totals.groupBy("of_part")).applyInArrow(
        finish, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
    )
