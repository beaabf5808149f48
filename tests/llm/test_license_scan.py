import re

from tests.llm.samples import documents, odd_texts
from ticketlens.llm import license_scan

#: Made-up texts around licence notices.
TEXTS = [
    None, "", "CC BY", "x cc-by y CC by cc", "all rights reserved all rights reserved.", "cc by cc by cc by",
    "Released under the MIT License.", "This mit license text", "All Rights\nReserved; GNU General Public License, version 3",
    "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", "general public", "écc by cc by é",
]


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    places = [
        (i, label) for phrase, label in phrases.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return (
        len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))
    )


def test_phrases_equal_brute_force(spark):
    texts = TEXTS + odd_texts()
    rows = license_scan.summary(license_scan.scan(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(texts[r.doc_id // 3])
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_notices(spark):
    rows = license_scan.summary(license_scan.scan(documents(spark, TEXTS))).collect()
    labels = {TEXTS[r.doc_id // 3]: r.labels for r in rows}
    assert labels["Released under the MIT License."] == "mit"
    assert labels["Licensed under the Apache License, Version 2.0."] == "apache-2.0"
    assert labels["Licensed under CC BY-NC 4.0."] == "cc-by,cc-by-nc"
    assert labels[TEXTS[8]] == "gpl,gpl-3.0,reserved"
    assert license_scan.scan(documents(spark, [])).count() == 0
