import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import documents, odd_texts
from ticketlens.llm import host_quality


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@given(st.lists(st.sampled_from("ab"), max_size=60), st.text(" \n\tab#é\x1c", max_size=40))
def test_measures_equal_brute_force(words, tail):
    text = " ".join(words) + tail
    assert host_quality.measure(text) == brute(text)


def test_judgement(spark):
    rows = {r.doc_id: r for r in host_quality.judge(documents(spark)).collect()}
    for i, text in enumerate(odd_texts()):
        r, want = rows[i * 3], brute(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.kept and r.base_failed)
    assert host_quality.judge(documents(spark, [])).count() == 0


def test_hosts_with_a_bad_record_are_held_to_strict_limits(spark):
    clean = " ".join(f"word{i}" for i in range(50))
    middling = clean + " #" * 8  # passes the ordinary limits only
    junk = " ".join(f"word{i}###" for i in range(50))
    rows = [(i, junk if i < 40 else clean, "bad") for i in range(60)] + [(i, clean, f"good{i % 4}") for i in range(60, 300)]
    rows += [(1000, middling, "bad"), (1001, middling, "good1"), (1002, clean, "bad"), (1003, junk, "good1")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.kept for r in host_quality.judge(df).collect()}
    assert [kept[i] for i in (1000, 1001, 1002, 1003)] == [False, True, True, False]


def test_small_hosts_stay_near_the_mean(spark):
    rows = [("big", i % 10 == 0) for i in range(1000)] + [("other", i % 2 == 0) for i in range(1000)] + [("tiny", True)]
    df = spark.createDataFrame(rows, "host string, base_failed boolean").selectExpr("*", "true AS ordinary")
    rate = {r.host: r.host_rate for r in host_quality.host_rates(df).collect()}
    assert abs(rate["big"] - 0.1) < 0.01 and abs(rate["other"] - 0.5) < 0.01 and rate["tiny"] < 0.9
