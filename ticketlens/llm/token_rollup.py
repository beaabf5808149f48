"""Token totals that are kept up to date by signed changes.

Totals by source, language and tokenizer are sums over committed batches, so an
insert adds, a delete subtracts and a revised document does both. A batch first
writes its changes and its commit record under names of its own and then renames
the record, which succeeds once: a batch counts whole or not at all, never twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.tokens import rank_encoding, slices

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def token_counts(docs: DataFrame, tokenizers: dict[str, dict[bytes, int]]) -> DataFrame:
    """doc_id, source, lang, tokenizer and tokens of every document; a null text has none."""

    @F.arrow_udf("array<struct<tokenizer:string,tokens:bigint>>")
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encodings = {name: rank_encoding(ranks) for name, ranks in tokenizers.items()}
        kind = pa.list_(pa.struct([("tokenizer", pa.string()), ("tokens", pa.int64())]))
        for part in texts:
            texts_here, out = [t or "" for t in part.to_pylist()], []
            for a, b in slices(texts_here):
                out += [
                    [{"tokenizer": name, "tokens": len(e.encode_ordinary(text))} for name, e in encodings.items()]
                    for text in texts_here[a:b]
                ]
            yield pa.array(out, kind)

    return docs.select("doc_id", "source", "lang", F.inline(counts("text")))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that lead from one state of some documents' counts to another.

    Either side may be absent: inserts have no earlier state, deletes no later one.
    """
    signed = [
        df.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).alias("tokens"))
        for df, sign in ((before, -1), (after, 1))
        if df is not None
    ]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


class TokenRollup:
    """Totals kept below one folder, which every executor can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *names: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *names]))

    def commit(self, batch: str, signed: DataFrame) -> bool:
        """Add a batch of signed changes; False if a batch of that name has already been committed."""
        if self._fs.exists(self._path("commits", batch)):
            return False
        attempt = f"{batch}-{uuid.uuid4().hex}"
        sums = signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.write.parquet(f"{self.folder}/changes/{attempt}")
        draft = self._path("drafts", attempt)
        out = self._fs.create(draft, False)
        out.write(bytearray(attempt.encode()))
        out.close()
        return self._rename(draft, self._path("commits", batch))

    def _rename(self, draft, record) -> bool:
        """Give a finished record its final name; False if another writer was first."""
        self._fs.mkdirs(record.getParent())
        fs = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        only_new = self.spark.sparkContext._gateway.new_array(fs.Options.Rename, 0)
        files = fs.FileContext.getFileContext(self._fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        try:
            files.rename(draft, record, only_new)
        except Exception:
            if self._fs.exists(draft) and self._fs.exists(record):
                return False
            raise
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens over all committed batches; groups that are empty again are left out."""
        if not self._fs.exists(self._path("commits")):
            return self.spark.createDataFrame([], TOTALS)
        attempts = [r.value for r in self.spark.read.text(f"{self.folder}/commits").collect()]  # one per batch
        rows = self.spark.read.schema(TOTALS).parquet(*(f"{self.folder}/changes/{a}" for a in attempts))
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.filter("documents <> 0 OR tokens <> 0")
