import zlib

from ticketlens.llm.shards import assign_shards, write_shards

SCHEMA = "doc_id long, text string, size string"


def brute_force(rows, shards):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, zlib.crc32((r[1] or "").encode())))
    sizes = [len((r[1] or "").encode()) + 16 for r in rows]
    out, start, slots = [], 0, {}
    for row, size in zip(rows, sizes):
        shard = (2 * start + size) * shards // (2 * sum(sizes))
        slots[shard] = slots.get(shard, -1) + 1
        out.append((row[0], size, zlib.crc32((row[1] or "").encode()), shard, slots[shard]))
        start += size
    return out


def test_shards_equal_a_brute_force_version(spark):
    rows = [(i, "ä" * (i * 37 % 101), "x") for i in range(300)] + [(None, "no id", None), (7, None, None), (8, "", None)]
    rows += [(9, "repeated row", "x")] * 50 + [(500, "very long " * 2000, None)]
    result = assign_shards(spark.createDataFrame(rows, SCHEMA), 7)
    assert result.columns == ["doc_id", "size", "text_crc32", "shard", "slot"]
    key = lambda r: (r[3], r[4])
    assert sorted(map(tuple, result.collect()), key=key) == sorted(brute_force(rows, 7), key=key)


def test_a_shard_differs_from_the_mean_by_less_than_a_document(spark):
    rows = [(i, "a" * (i % 50), None) for i in range(2000)]
    sums = assign_shards(spark.createDataFrame(rows, SCHEMA), 40).groupBy("shard").sum("size").collect()
    mean = sum(r[1] for r in sums) / 40
    assert len(sums) == 40 and all(abs(r[1] - mean) <= 65 for r in sums)


def test_empty_table_and_written_shards(spark, tmp_path):
    assert assign_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0
    rows = [(i, f"text {i}", str(i)) for i in range(40)]
    write_shards(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").select("document.*").collect()
    assert [tuple(r) for r in back] == rows
