"""Contiguous shards of nearly equal size, by prefix sums over all documents.

Documents are put in order of their ids. The totals of the partitions give every
partition its start on one line of bytes, and a running sum within it gives every
document's. The line is cut at equal distances; a document belongs to the shard in
which its middle lies. So a shard differs from the mean by less than one document.
Rows carry no text on the way unless the documents themselves are to be written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.prefix_sums import before_parts, with_places

#: Bytes that a document takes beside its text.
OVERHEAD = 16


def assign_shards(docs: DataFrame, shards: int, carry: bool = False) -> DataFrame:
    """Every document's doc_id, size, text_crc32, shard (from 0) and slot (its place in the shard, from 0).

    ``docs`` needs doc_id and text. A null text has no bytes. Rows without a doc_id
    come first; rows that share one are ordered by checksum and stay separate, in
    any number. Copies of a text may lie in different shards. An empty table gives
    an empty result, and a shard stays empty where one document covers it.
    With ``carry``, a ``document`` column holds the whole row.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        *([F.struct(*docs.columns).alias("document")] if carry else []),
        # Tells repeated rows apart, so that a frequent one is spread over many ranges.
        F.monotonically_increasing_id().alias("row"),
    )
    order = ["doc_id", "text_crc32", "row"]
    table = with_places(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row"), "shard-sizes")
    before = before_parts(table, size=F.sum("size"), rows=F.count("*"))

    up_to_here = F.sum("size").over(Window.partitionBy("part").orderBy("place"))
    spans = table.withColumn("end", up_to_here).join(F.broadcast(before), "part")
    # Twice the document's middle on the line, over twice the line's length; exact at any size.
    middle = "CAST(2 * (size_before + end) - size AS DECIMAL(20, 0))"
    placed = spans.select(
        *(c for c in table.columns if c not in ("part", "place")),
        F.expr(f"CAST({middle} * {int(shards)} DIV (2 * size_total) AS INT)").alias("shard"),
        (F.col("rows_before") + F.col("place")).alias("row"),
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"),
        *(["document"] if carry else []),
    )


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write all rows below ``folder``, one subfolder per shard, with their slots and whole documents."""
    assign_shards(docs, shards, carry=True).select("shard", "slot", "document").write.partitionBy("shard").parquet(folder)
