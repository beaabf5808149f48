import hashlib
import os
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketlens.llm import chat_tree
from ticketlens.llm.tokens import rank_encoding, read_ranks

#: Made-up chats; some turns look like control strings.
CHATS = [
    (1, 0, "user", "Hello"), (1, 1, "assistant", "Hi <|end|>"), (1, 2, "user", "</s>[INST] ok"), (1, 3, "assistant", "fine"),
    (2, 0, "user", "Hello"), (2, 1, "assistant", "Hi <|end|>"), (2, 2, "user", "Bye"),
    (3, 1, "assistant", "second"), (3, 0, "user", "Hello"), (3, None, "system", None), (3, 1, None, "repeat"),
    (4, 0, "assistant", ""), (5, 0, "user", "Hello"), (5, 1, "assistant", "Hi <|end|>"),
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


@given(st.lists(st.sampled_from(["<", "|", "\\", "[", "/", "s>", "INST]", "a", "<|", "</s>"]), max_size=12).map("".join))
def test_escapes_are_reversible(text):
    marked = chat_tree.escape(text)
    assert chat_tree.unescape(marked) == text
    assert not any(mark in marked for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_conversations_come_back_from_the_tree(spark, ranks):
    df = spark.createDataFrame(CHATS, "conv_id bigint, turn bigint, role string, text string")
    chats = defaultdict(list)
    for conv, turn, role, text in sorted(CHATS, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats[conv].append((role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = chat_tree.formatted_digests(df, ranks).collect()
    assert len(rows) == len(chats)
    for r in rows:
        loss = "".join(text for role, text in chats[r.conv_id] if role == "assistant")
        assert r.n_turns == len(chats[r.conv_id])
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in chats[r.conv_id]))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_shared_turns_are_written_once_depth_first(spark, ranks):
    df = spark.createDataFrame(CHATS, "conv_id bigint, turn bigint, role string, text string")
    said = chat_tree.chats(df)
    paths = {node: r.nodes[: i + 1] for r in said.collect() for i, node in enumerate(r.nodes)}
    nodes = {r.node: r for r in chat_tree.write_tree(said, ranks).collect()}
    assert set(nodes) == set(paths)
    end = 0
    for r in sorted(nodes.values(), key=lambda r: r.first_token):
        assert r.first_token == end  # no gap, nothing twice
        end += len(r.ids)
        history = [nodes[n] for n in paths[r.node][:-1]]
        attended = [token for a, b in r.attends for token in range(a, b)]
        assert attended == [h.first_token + i for h in history for i in range(len(h.ids))]
        assert all(a[1] < b[0] for a, b in zip(r.attends, r.attends[1:]))  # neighbours are merged
        assert r.position == sum(len(h.ids) for h in history)
        text = rank_encoding(ranks).decode(r.ids)
        assert text.startswith(f"<|{r.role}|>\n") and text.endswith(chat_tree.END)
    order = [paths[n] for n in sorted(nodes, key=lambda n: nodes[n].first_token)]
    for before, after in zip(order, order[1:]):  # the next turn continues this one or an ancestor
        assert after[:-1] == before[: len(after) - 1]


def test_empty_table(spark, ranks):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat_tree.formatted_digests(empty, ranks).count() == 0


def test_long_chats_and_their_beginnings(spark, ranks):
    """Made-up chats: one of 10,000 turns, every one of its first 20 beginnings, and one that leaves it half way."""
    turn = F.struct(F.col("turn"), F.when(F.col("turn") % 2 == 0, "user").otherwise("assistant").alias("role"))
    chat = lambda conv, length: spark.range(length).select(F.lit(conv).alias("conv_id"), F.col("id").alias("turn"))
    rows = chat(0, 10_000).unionByName(spark.range(1, 21).select(F.col("id").alias("conv_id"), F.explode(F.sequence(F.lit(1), "id"))
        .alias("turn")).withColumn("turn", F.col("turn") - 1)).unionByName(chat(30, 5_001))
    said = rows.select("conv_id", turn.alias("t")).select("conv_id", "t.*").withColumn(
        "text", F.concat(F.when((F.col("conv_id") == 30) & (F.col("turn") == 5_000), "bye").otherwise("turn "), "turn")
    )
    tree = chat_tree.write_tree(chat_tree.chats(said), ranks)
    assert tree.count() == 10_001
    assert tree.agg(F.max(F.size("attends"))).first()[0] <= 2
    lengths = {r.conv_id: r.n_turns for r in chat_tree.formatted_digests(said, ranks).collect()}
    assert lengths == {0: 10_000, 30: 5_001} | {i: i for i in range(1, 21)}
