"""Binary token files: concatenated ids with Elias-Fano coded document boundaries.

A file holds documents in ascending id order:

=========  ==============================================================
8 bytes    the signature ``TOKENS01``
48 bytes   six little-endian 64-bit integers: documents, those without an id
           (they come first), the smallest id, tokens, bytes of the coded
           document ids, bytes of the coded boundaries
then       the coded document ids, the coded boundaries, the token ids
           (16 bits each for vocabularies of up to 65,536 ids, else 32)
=========  ==============================================================

Both codes need about ``2 + log2(range / documents)`` bits a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import qualified, written
from ticketlens.llm.tokens import encoder, slices

SIGNATURE = b"TOKENS01"
#: A task starts another file after so many tokens, which bounds its memory.
TOKENS_PER_FILE = 32_000_000
#: Bits of the upper part between two entries of the select table.
BLOCK_BITS = 4096


class EliasFano:
    """A sequence of ascending non-negative integers in near-minimal space, with constant-time select."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(np.pad(self.high, (0, -len(self.high) % (BLOCK_BITS // 8)))).reshape(-1, BLOCK_BITS // 8)
        self.before = np.concatenate([[0], np.cumsum(ones.sum(1, dtype=np.uint32), dtype=np.uint32)])

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        high = np.zeros((int(values[-1]) >> low_bits) + n if n else 0, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        pack = lambda bits: np.packbits(bits.ravel(), bitorder="little").tobytes()
        return cls(n, low_bits, pack(low), pack(high))

    def select(self, i: int) -> int:
        """The value at position ``i``."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        return int(self.between(i, i + 1)[0])

    def between(self, first: int, last: int) -> np.ndarray:
        """The values at positions ``first`` to ``last - 1``; only the blocks that hold them are decoded."""
        places = np.arange(first, last)
        if not len(places):
            return places
        start, stop = np.searchsorted(self.before, [first, last - 1], "right") - 1
        bits = np.unpackbits(self.high[start * BLOCK_BITS // 8 : (stop + 1) * BLOCK_BITS // 8], bitorder="little")
        skipped = first - int(self.before[start])
        upper = start * BLOCK_BITS + np.flatnonzero(bits)[skipped : skipped + len(places)] - places
        begin = first * self.low_bits
        low = np.unpackbits(self.low[begin // 8 : -(-last * self.low_bits // 8)], bitorder="little")[begin % 8 :]
        low = low[: len(places) * self.low_bits].reshape(len(places), self.low_bits)
        return upper << self.low_bits | low.astype(np.int64) @ (1 << np.arange(self.low_bits))

    def values(self) -> np.ndarray:
        """All values at once."""
        return self.between(0, self.count)

    def to_bytes(self) -> bytes:
        sizes = np.array([self.count, self.low_bits, len(self.low)], "<u4").tobytes()
        return sizes + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_bits, low = (int(x) for x in np.frombuffer(data, "<u4", 3))
        return cls(count, low_bits, data[12 : 12 + low], data[12 + low :])


class TokenFile:
    """A token file in memory; ``document(i)`` reads one document by select."""

    def __init__(self, data: bytes, width: int = 2):
        if data[:8] != SIGNATURE:
            raise ValueError("not a token file")
        self.documents, self.without_id, self.first_id, tokens, a, b = (int(x) for x in np.frombuffer(data, "<i8", 6, 8))
        self.id_code = EliasFano.from_bytes(data[56 : 56 + a])
        self.bounds = EliasFano.from_bytes(data[56 + a : 56 + a + b])
        self.ids = np.frombuffer(data, f"<u{width}", tokens, 56 + a + b)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.bounds.select(i) : self.bounds.select(i + 1)]

    def doc_ids(self, first: int = 0, last: int | None = None) -> list[int | None]:
        """Ids of the documents at positions ``first`` to ``last - 1``."""
        last = self.documents if last is None else last
        a, b = (max(0, i - self.without_id) for i in (first, last))
        return [None] * (last - first - (b - a)) + (self.id_code.between(a, b) + self.first_id).tolist()


def file_bytes(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """The file of documents in ascending id order, those without an id first."""
    known = np.array([x for x in doc_ids if x is not None], np.int64)
    first = int(known[0]) if len(known) else 0
    ends = np.cumsum([0, *map(len, documents)])
    id_code, bounds = EliasFano.of(known - first).to_bytes(), EliasFano.of(ends).to_bytes()
    head = np.array([len(doc_ids), len(doc_ids) - len(known), first, ends[-1], len(id_code), len(bounds)], "<i8")
    return b"".join([SIGNATURE, head.tobytes(), id_code, bounds, *(d.tobytes() for d in documents)])


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Write all documents' ids below ``folder`` and return the manifest: file_no, path, width, documents, tokens.

    ``docs`` needs doc_id and text; a null text is empty; each document ends with
    ``end_id``. Files are numbered in ascending doc_id order. ``folder`` is one that
    executors can write to; without a scheme it lies in the file system that Spark
    uses by default. A task that runs again writes the same files anew.
    """
    folder = qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        of, part = encoder(vocabulary), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        ids_here: list[int | None] = []
        tokens_here: list[np.ndarray] = []
        files = size = 0

        def saved() -> pa.RecordBatch:
            name = f"{part:06d}-{files:06d}.tokens"
            draft = f"{root}/.{name}-{TaskContext.get().taskAttemptId()}"
            with store.open_output_stream(draft) as out:
                out.write(file_bytes(ids_here, tokens_here))
            store.move(draft, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({
                "file_no": [part << 32 | files], "path": [f"{folder}/{name}"], "width": [of.dtype.itemsize],
                "documents": [len(ids_here)], "tokens": [size],
            })

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                for doc_id, ids in zip(doc_ids[a:b], of.encode(texts[a:b])):
                    if size >= TOKENS_PER_FILE:
                        yield saved()
                        ids_here, tokens_here, files, size = [], [], files + 1, 0
                    ids_here.append(doc_id)
                    tokens_here.append(np.append(ids, of.dtype.type(end_id)))
                    size += len(ids) + 1
        if ids_here:
            yield saved()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = "file_no bigint, path string, width bigint, documents bigint, tokens bigint"
    return written(ordered.mapInArrow(write, kind), "manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document from the files: doc_id, start (ids of all documents before it), n_tokens and ids (32-bit)."""
    files = manifest.orderBy("file_no").select("path", "width", "tokens").collect()  # one row per file
    starts = np.cumsum([0, *(f["tokens"] for f in files)])[:-1].tolist()
    spark = manifest.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_stream(path) as f:
                    data = TokenFile(f.read(), row["width"])
                for a in range(0, data.documents, 1000):
                    b = min(a + 1000, data.documents)
                    ends = data.bounds.between(a, b + 1)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(data.doc_ids(a, b), pa.int64()),
                        "start": pa.array(row["start"] + ends[:-1]),
                        "n_tokens": pa.array(np.diff(ends)),
                        "ids": pa.array([data.ids[s:e].astype("<u4").tobytes() for s, e in zip(ends, ends[1:])], pa.binary()),
                    })

    rows = [(f["path"], f["width"], start) for f, start in zip(files, starts)]
    listed = spark.createDataFrame(rows, "path string, width bigint, start bigint")
    return listed.repartition(max(1, len(rows)), "path").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
