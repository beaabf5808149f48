"""Licence notices in documents, found through an index of rare licence words.

The index lists, for the rarest word of each template's key phrase, where that
word stands in the template. A document looks up only those words; an
occurrence gives the place where the template would have to start, and the other
words are compared at their positions relative to it. A template counts when its
key phrase stands there word for word and enough of the rest does, weighted by
how rare the words are in the corpus.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.words import words

#: Phrases whose every occurrence is reported, with their labels.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Label: (notice, phrase of it that must be present).
NOTICES = {
    "agpl-3.0": ("licensed under the gnu affero general public license version 3", "affero general public license"),
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2"),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    "cc-by-nc": ("licensed under cc by nc 4 0", "cc by nc"),
    "cc-by-nd": ("licensed under cc by nd 4 0", "cc by nd"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "cc by sa"),
    "gpl-2.0": ("licensed under the gnu general public license version 2", "general public license version 2"),
    "gpl-3.0": ("licensed under the gnu general public license version 3", "general public license version 3"),
    "lgpl": ("licensed under the gnu lesser general public license", "lesser general public license"),
    "mit": ("released under the mit license", "mit license"),
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
}
#: Least weighted share of a notice's words that must stand at their places.
MIN_COVERAGE = 0.6


def templates() -> dict[str, tuple[list[bytes], list[bytes]]]:
    every = NOTICES | {label: (phrase, phrase) for label, phrase in PHRASES.items()}
    return {label: (notice.encode().split(), key.encode().split()) for label, (notice, key) in every.items()}


def word_rarity(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of each template word over all documents (one number per template word)."""
    wanted = frozenset(w for notice, _ in templates().values() for w in notice)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        documents = 0
        for batch in batches:
            documents += batch.num_rows
            for text in batch.column(0).to_pylist():
                found.update(wanted.intersection(words(text)))
        rows = {"word": [b"", *found], "documents": [documents, *found.values()]}
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([("word", pa.binary()), ("documents", pa.int64())]))

    counted = docs.select("text").mapInArrow(count, "word binary, documents bigint")
    sums = {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("documents").alias("n")).collect()}
    total = sums.get(b"", 0)
    return {w: math.log((total + 1) / (sums.get(w, 0) + 1)) + 1e-6 for w in wanted}


class Index:
    def __init__(self, rarity: dict[bytes, float]):
        self.rarity, self.templates = rarity, templates()
        self.postings: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        self.key_at: dict[str, int] = {}
        for label, (notice, key) in self.templates.items():
            start = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
            rarest = max(key, key=lambda w: (rarity[w], w))
            self.key_at[label] = start
            self.postings[rarest] += [(label, start + i) for i, w in enumerate(key) if w == rarest]

    def places(self, text: list[bytes]) -> list[tuple[str, int, float]]:
        """(label, word at which the key phrase starts, coverage of the notice) of every match."""
        found: dict[tuple[str, int], float] = {}
        for word in self.postings.keys() & set(text):
            at = -1
            for _ in range(text.count(word)):
                at = text.index(word, at + 1)
                for label, offset in self.postings[word]:
                    (notice, key), start = self.templates[label], at - offset
                    first = start + self.key_at[label]
                    if first < 0 or text[first : first + len(key)] != key:
                        continue
                    there = sum(
                        self.rarity[w] for i, w in enumerate(notice) if 0 <= start + i < len(text) and text[start + i] == w
                    )
                    coverage = there / sum(self.rarity[w] for w in notice)
                    if coverage >= MIN_COVERAGE or label in PHRASES:
                        found[label, first] = min(1.0, coverage)
        return sorted((label, first, coverage) for (label, first), coverage in found.items())


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and places (label, start, coverage) of every document's licence notices.

    ``docs`` needs doc_id and text; a null text has no words. Overlapping notices
    are all reported.
    """
    rarity = word_rarity(docs)

    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = Index(rarity)
        place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("coverage", pa.float64())])
        for part in texts:
            n_words, places = [], []
            for text in part.to_pylist():
                found = words(text)
                n_words.append(len(found))
                places.append([dict(zip(("label", "start", "coverage"), p)) for p in index.places(found)])
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(places, pa.list_(place))], ["n_words", "places"]
            )

    kind = "struct<n_words:bigint,places:array<struct<label:string,start:bigint,coverage:double>>>"
    return docs.select("doc_id", F.arrow_udf(find, kind)("text").alias("found")).select("doc_id", "found.*")


def summary(scanned: DataFrame) -> DataFrame:
    """Per document: how many PHRASES places there are, the first and last of them, the labels and the best coverage."""
    base = F.filter("places", lambda p: p["label"].isin(*PHRASES))
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts: Column = F.transform(base, lambda p: p["start"])
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(base).alias("base_labels"), names("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["coverage"])), F.lit(0.0)).alias("score"),
    )
