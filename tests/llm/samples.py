"""Small document tables for corpus tests; all texts are made up."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, host string, length string"


def odd_texts():
    rng = random.Random(7)
    words = ["alpha", "beta", "Gamma", "delta,", "it's", "néw", "42", "end.", "#", "ΣΑΣ", "中文", "</s>", "all", "rights"]
    texts = [None, "", " ", "\n\n", "one", "one", "a  b", "a \n b", "a b", "a b", "a\x1cb", "x\x0by", "\0nul", "\x85", "<|endoftext|>"]
    for n in (3, 8, 19, 20, 60, 400, 9000):
        texts.append(" ".join(rng.choice(words) for _ in range(n)))
    texts.append("same line here\n" * 30)
    texts.append("one two three four five six seven eight nine " * 4 + "ten")
    texts.append("w" * 70_000)
    texts += [texts[20], texts[20].replace(" ", "\n"), texts[19]]
    return texts


def documents(spark, texts=None):
    """Rows with null columns, extra columns whose names clash with results, and copies."""
    texts = odd_texts() if texts is None else texts
    rows = [
        (i * 3, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"host{i % 3}", None, "old", "old", "old")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)
