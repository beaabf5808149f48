"""Token ids of whole texts by a ``tokenizers`` vocabulary file, at dictionary speed.

Running the library over every word of a corpus spends most of its time on
words that it has already seen. Both encoders here cut a text only where its
pre-tokenizer always starts a new word, ask the library once for each distinct
piece, and join the remembered ids. The result is equal to encoding the whole
text in one call.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable

import numpy as np

#: How the rank files' vocabularies split a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces in each of the two generations that a Python worker remembers (about 200 bytes each).
GENERATION = 500_000

_BEFORE_SPACE = re.compile(r"[ \n](?=\s|\Z)")
_SPACE_THEN_WORD = re.compile(r" (?=\S)")
_loaded: dict[tuple[str, int], "Encoder"] = {}
_encodings: dict[int, object] = {}


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file. Read on the driver and shipped to tasks: its size is fixed, a few MB."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file (fixed size, read on the driver)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def rank_encoding(ranks: dict[bytes, int]):
    """The ``tiktoken`` encoding of a rank file's vocabulary, made once in each Python worker."""
    import tiktoken

    key = hash(frozenset(ranks.items()))
    if key not in _encodings:
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[key]


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


class Memory:
    """Remembered results for words: two generations, of which the older is dropped when the younger is full."""

    def __init__(self):
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, words: set[str], find: Callable[[list[str]], Iterable[bytes]]) -> Callable[[str], bytes]:
        """Find the words not known yet, at most 20,000 at once, and return the lookup of a word."""
        if len(self.known) > GENERATION:
            self.known, self.older = {}, self.known
        new = words.difference(self.known)
        again = new.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        rest = list(new.difference(again))
        for i in range(0, len(rest), 20_000):
            part = rest[i : i + 20_000]
            self.known.update(zip(part, find(part)))
        return self.known.__getitem__


class Encoder:
    """Encodes texts without special tokens; their strings in a text are ordinary text."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        # A byte-level vocabulary keeps white space: a word then carries the space before it.
        self.keeps_space = self.library.normalizer is None
        # Its alphabet has one character for each byte.
        lengths = {i: len(token) for token, i in self.library.get_vocab().items()} if self.keeps_space else {}
        self.lengths = np.array([lengths[i] for i in sorted(lengths)], np.int64)
        self.memory = Memory()

    def pieces(self, text: str) -> list[str]:
        if not self.keeps_space:
            return text.replace("\n", " ").split(" ")
        if _BEFORE_SPACE.search(text):
            first, *rest = _SPACE_THEN_WORD.split(text)
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
        # A leading NUL marks the piece that no space precedes.
        return ["\0" + first, *rest]

    def _source(self, piece: str) -> str:
        if not self.keeps_space or piece.startswith("\n"):
            return piece
        return piece[1:] if piece.startswith("\0") else " " + piece

    def _encode_pieces(self, pieces: list[str]) -> Iterable[bytes]:
        sources = [self._source(p) for p in pieces]
        if self.keeps_space:
            return self._encode_joined(sources)
        found = self.library.encode_batch_fast(sources, add_special_tokens=False)
        return (np.array(e.ids, self.dtype).tobytes() for e in found)

    def _encode_joined(self, sources: list[str]) -> Iterable[bytes]:
        """Encode up to 50 pieces as one text, which saves most calls, and cut the ids by the bytes they stand for."""
        texts: list[list[str]] = []
        for source in sources:
            if texts and len(texts[-1]) < 50 and source.startswith((" ", "\n")):
                texts[-1].append(source)
            else:
                texts.append([source])
        found = self.library.encode_batch_fast(["".join(t) for t in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.int64) for e in found])
        ends = np.cumsum([len(s.encode()) for s in sources])
        cuts = (np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right") * self.dtype.itemsize).tolist()
        data = ids.astype(self.dtype).tobytes()
        return (data[a:b] for a, b in zip([0, *cuts], cuts))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One array of ids per text."""
        cut = []
        for text in texts:
            # With a NUL or another rare shape inside, marks could be mistaken: encode such a text whole.
            cut.append(None if "\0" in text else self.pieces(text))
        known = self.memory.learn(set().union(*(c for c in cut if c)), self._encode_pieces)
        return [
            np.frombuffer(b"".join(map(known, c)), self.dtype)
            if c is not None
            else np.array(self.library.encode(text, add_special_tokens=False).ids, self.dtype)
            for text, c in zip(texts, cut)
        ]


def encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python worker, kept between tasks so that known pieces stay known."""
    key = (vocabulary[:64], hash(vocabulary))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Encoder(vocabulary)
    return _loaded[key]


def slices(texts: list[str], most_chars: int = 4_000_000):
    """Runs of neighbouring texts of at most ``most_chars`` characters, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)
