"""Chat training data as a prefix tree: turns that conversations share are written once.

A node is a turn after a given history. Nodes are laid out depth-first as one
stream of tokens. Each carries the position id of its first token, as if only its
own history stood before it, and the token intervals of its ancestors, which are
all that it may attend to besides itself.

Conversations are sorted by their turns, longer ones before their own beginnings.
Each node belongs to the first conversation that has it, so the nodes of one
conversation stand side by side, and a history is one interval for every
conversation that it runs through, however many turns it has.

Turns are ordered by turn (null first), then role and text; a null role or text is
empty, and repeated turns stay. Rows with a null conv_id make up one conversation.
An empty table has an empty tree. Further columns are ignored.

A turn is written as ``<|role|>``, a line break, its text, ``<|end|>`` and a line
break. Control strings inside a text get a backslash after their first character
(one more, if there are some already), so that they can't be mistaken for marks
and can be restored exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import written
from ticketlens.llm.tokens import rank_encoding

#: Starts of this template's marks, and the control strings of common others.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
TRAINED_ROLE = "assistant"
END = "<|end|>\n"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def chats(conversations: DataFrame) -> DataFrame:
    """conv_id, turns (turn, role, text) and nodes, a digest of each turn and all before it, of every conversation."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    nodes = F.aggregate(
        "turns", F.array().cast("array<string>"),
        lambda before, t: F.concat(before, F.array(F.sha2(F.concat(
            F.coalesce(F.try_element_at(before, F.lit(-1)), F.lit("")), F.length(t["role"]).cast("string"), F.lit(":"),
            t["role"], t["text"],
        ), 256))),
    )
    return whole.select("conv_id", "turns", nodes.alias("nodes"))


def write_tree(said: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Lay the conversations of ``chats()`` out as a tree, write it, and return the written nodes.

    node, role, ids, text_from and text_to (tokens of ids that are the text),
    trained (whether these are under the loss mask), first_token (place in the
    stream), position (position id of the first token) and attends (intervals of
    the stream).
    """

    @F.arrow_udf("struct<ids:array<int>,text_from:int,text_to:int>")
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        of = rank_encoding(ranks)
        rows = []
        for role, text in zip(roles.to_pylist(), texts.to_pylist()):
            head, body = of.encode_ordinary(f"<|{escape(role)}|>\n"), of.encode_ordinary(escape(text))
            rows.append({
                "ids": head + body + of.encode_ordinary(END), "text_from": len(head), "text_to": len(head) + len(body)
            })
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("text_from", pa.int32()), ("text_to", pa.int32())])
        return pa.array(rows, kind)

    # Conversations that say the same are one path. Descending order puts a path before its own beginnings.
    paths = said.groupBy(F.element_at("nodes", -1)).agg(F.any_value("nodes").alias("nodes"), F.any_value("turns").alias("turns"))
    paths = written(
        paths.select("nodes", "turns").repartitionByRange(F.desc("nodes")).sortWithinPartitions(F.desc("nodes")).select(
            F.monotonically_increasing_id().alias("path"), "nodes", "turns"
        ), "chat-paths",
    )
    steps = paths.select("path", F.posexplode(F.arrays_zip("nodes", "turns")).alias("depth", "step"))
    nodes = steps.groupBy(
        F.col("step.nodes").alias("node"), "depth", F.col("step.turns.role").alias("role"), F.col("step.turns.text").alias("text")
    ).agg(F.min("path").alias("path"))
    nodes = written(
        nodes.select("node", "path", "depth", "role", encode("role", "text").alias("e")).select("*", "e.*").drop("e"),
        "chat-nodes",
    )

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column("size").to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array((ends - sizes).astype(np.int64))],
                [*batch.schema.names, "part", "within"],
            )
            total = int(ends[-1]) if len(ends) else total

    sizes = nodes.select("node", "path", "depth", F.size("ids").cast("long").alias("size"))
    laid = written(
        sizes.repartitionByRange("path", "depth").sortWithinPartitions("path", "depth").mapInArrow(
            lay_out, "node string, path bigint, depth int, size bigint, part int, within bigint"
        ), "chat-order",
    )
    totals = laid.groupBy("part").agg(F.sum("size").alias("n")).orderBy("part").collect()  # one row per partition
    starts = np.cumsum([0, *(r.n for r in totals)]).tolist()
    before = laid.sparkSession.createDataFrame(
        [(r.part, s) for r, s in zip(totals, starts)], "part int, before bigint"
    )
    placed = laid.join(F.broadcast(before), "part").select(
        "node", "path", "size", (F.col("before") + F.col("within")).alias("first_token")
    )
    # What a path shares with each earlier one is one interval; its own nodes follow one another.
    interval = F.struct(F.col("from"), F.col("to"))
    owners = placed.select("node", F.col("path").alias("owner"), "first_token", "size")
    shared = paths.select("path", F.explode("nodes").alias("node")).join(owners, "node").filter("owner < path").groupBy(
        "path", "owner"
    ).agg(F.min("first_token").alias("from"), F.max(F.col("first_token") + F.col("size")).alias("to")).groupBy("path").agg(
        F.sum(F.col("to") - F.col("from")).alias("shared_tokens"), F.sort_array(F.collect_list(interval)).alias("shared")
    )
    own = placed.groupBy("path").agg(F.min("first_token").alias("own_from")).join(shared, "path", "left")
    tree = nodes.drop("path", "depth").join(placed.join(own, "path").drop("path", "size"), "node")
    own_history = F.array(F.struct(F.col("own_from").alias("from"), F.col("first_token").alias("to")))
    none = F.array().cast("array<struct<from:bigint,to:bigint>>")
    return written(
        tree.withColumns({
            "trained": F.col("role") == TRAINED_ROLE,
            "position": F.coalesce("shared_tokens", F.lit(0)) + F.col("first_token") - F.col("own_from"),
            "attends": F.concat(
                F.coalesce("shared", none), F.when(F.col("first_token") > F.col("own_from"), own_history).otherwise(none)
            ),
        }).drop("own_from", "shared_tokens", "shared"), "chat-tree",
    )


def read_turns(tree: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """node, role, text, loss_text and formatted_chars, decoded from the ids of written nodes."""

    @F.arrow_udf("struct<role:string,text:string,formatted_chars:bigint>")
    def decode(ids: pa.Array, text_from: pa.Array, text_to: pa.Array) -> pa.Array:
        of = rank_encoding(ranks)
        rows = []
        for tokens, a, b in zip(ids.to_pylist(), text_from.to_pylist(), text_to.to_pylist()):
            head, text, end = of.decode(tokens[:a]), of.decode(tokens[a:b]), of.decode(tokens[b:])
            rows.append({
                "role": unescape(head[2:-3]), "text": unescape(text), "formatted_chars": len(head) + len(text) + len(end)
            })
        kind = pa.struct([("role", pa.string()), ("text", pa.string()), ("formatted_chars", pa.int64())])
        return pa.array(rows, kind)

    return tree.select("node", "trained", decode("ids", "text_from", "text_to").alias("d")).select(
        "node", "d.*", F.when(F.col("trained"), F.col("d.text")).otherwise("").alias("loss_text")
    )


def formatted_digests(conversations: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Format all conversations as one tree and describe each from what was written.

    conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each
    turn), loss_chars and loss_sha256 (of all text under the loss mask), formatted_chars.
    """
    said = chats(conversations)
    tree = write_tree(said, ranks)
    members = said.select("conv_id", F.posexplode("nodes").alias("depth", "node")).join(read_turns(tree, ranks), "node")
    turn = F.struct("depth", "role", "text", "loss_text")
    whole = members.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    joined = lambda part: F.array_join(F.transform("turns", part), "")
    loss = joined(lambda t: t["loss_text"])
    return whole.select(
        "conv_id", "n_turns",
        F.sha2(joined(lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
