import os
import random

import numpy as np
import pytest

from tests.llm.samples import documents, odd_texts
from ticketlens.llm import byte_bpe
from ticketlens.llm.tokens import rank_encoding, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def test_ids_equal_the_library_and_decode_exactly(spark, ranks):
    encoding = rank_encoding(ranks)
    got = byte_bpe.decode(byte_bpe.encode(documents(spark), ranks), ranks).collect()
    texts = dict(enumerate(odd_texts()))
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id // 3] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert sorted(byte_bpe.round_trip(documents(spark), ranks).collect()) == sorted(got)


def test_every_character_splits_as_in_the_library(ranks):
    texts = [f"a{c}{c}b {c} 1" for c in map(chr, range(0x3100)) if not 0xD800 <= ord(c) < 0xE000]
    encoding = rank_encoding(ranks)
    for text, ids in zip(texts, byte_bpe.Coder(ranks).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text), repr(text)


def test_long_words(ranks):
    rng, coder, encoding = random.Random(2), byte_bpe.Coder(ranks), rank_encoding(ranks)
    for word in ("a" * 5000, "".join(rng.choice("abcthe") for _ in range(4000)), "abcthe" * 250):
        assert np.frombuffer(coder.encode([word])[0], "<u4").tolist() == encoding.encode_ordinary(word)


def test_empty_table(spark, ranks):
    assert byte_bpe.encode(documents(spark, []), ranks).count() == 0


def test_very_long_text(ranks):
    text = "One long text, with its 1234 words. " * 700_000  # 25 MB
    coder = byte_bpe.Coder(ranks)
    ids = coder.encode([text, "short"])
    assert np.frombuffer(ids[0], "<u4").tolist() == rank_encoding(ranks).encode_ordinary(text)
    assert coder.decode([b"", *ids]) == [b"", text.encode(), b"short"]
