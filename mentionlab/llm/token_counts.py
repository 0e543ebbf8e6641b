"""Token totals by source, language and tokenizer version, kept up by deltas.

A change says what a document counted for before and what it counts for now:
nothing before is an insert, nothing now a delete, both a revision.  A batch of
changes is summed into signed deltas for each group and appended to the ledger;
totals are the sum of all batches, so no stored row is ever rewritten.

Committing a batch again, after a failure or by mistake, changes nothing.  Each
attempt's rows carry how many rows the attempt has.  A reader takes, for each
batch, the complete attempt with the least id, and so ignores repeats and what
a stopped attempt left.

A null source or language is a group of its own; a null or empty text has no
tokens but counts as a document.  An empty batch leaves no rows.
"""

from __future__ import annotations

import base64
import os
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionlab.session import scratch_path, ship_package

# How texts are split before byte pairs are merged, for the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 100_000

GROUP = ("source", "lang", "tokenizer")
COUNTED = "struct<source:string,lang:string,tokenizer:string,tokens:bigint>"
LEDGER = T.StructType([
    *(T.StructField(x, T.StringType()) for x in GROUP),
    *(T.StructField(x, T.LongType()) for x in ("documents", "tokens")),
    T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType()),
    T.StructField("attempt_rows", T.LongType()),
])

_ENCODINGS: dict[str, object] = {}


def _encoding(name: str, ranks: bytes):
    if name not in _ENCODINGS:
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        _ENCODINGS[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    return _ENCODINGS[name]


def _parts(text: str):
    """The text cut before a space that follows a letter, where the tokenizer splits as well."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = start + PIECE_CHARS
        while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalpha()):
            cut += 1
        yield text[start:cut]
        start = cut
    yield text[start:]


def token_count(spark: SparkSession, text: Column | str, rank_file: str) -> Column:
    """How many tokens the byte-pair tokenizer of a rank file makes of a text; 0 for null."""
    ship_package(spark)
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    name = os.path.basename(rank_file)

    @F.arrow_udf("bigint")
    def of(column: pa.Array) -> pa.Array:
        encoding = _encoding(name, ranks.value)
        return pa.array([sum(len(encoding.encode_ordinary(part)) for part in _parts(x))
                         for x in pc.fill_null(column, "").to_pylist()], pa.int64())

    return of(text)


def counted(source: Column, lang: Column, tokenizer: str, tokens: Column) -> Column:
    """What a document counts for: the ``before`` or ``after`` of a change."""
    return F.struct(source.alias("source"), lang.alias("lang"), F.lit(tokenizer).alias("tokenizer"),
                    tokens.cast("long").alias("tokens"))


def deltas(changes: DataFrame) -> DataFrame:
    """Signed sums for each group from rows of (before, after); groups that do not change are left out."""
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").cast(COUNTED).alias("side")),
                     F.struct(F.lit(1).alias("sign"), F.col("after").cast(COUNTED).alias("side")))
    return (changes.select(F.inline(signed)).filter("side is not null").select("sign", "side.*")
            .groupBy(*GROUP).agg(F.sum(F.col("sign").cast("long")).alias("documents"),
                                 F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).alias("tokens"))
            .filter("documents != 0 or tokens != 0"))


def commit_batch(ledger: str, batch: str, changes: DataFrame) -> None:
    """Append a batch's deltas to the ledger folder; a batch that it already holds is skipped."""
    spark = changes.sparkSession
    if batch in {row["batch"] for row in _complete(spark, ledger).filter(F.col("batch") == batch)
                 .select("batch").distinct().collect()}:
        return
    held = scratch_path(spark, "deltas")
    deltas(changes).write.parquet(held)
    summed = spark.read.parquet(held)
    rows = summed.count()
    (summed.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex), "attempt_rows": F.lit(rows)})
     .write.mode("append").parquet(ledger))


def _complete(spark: SparkSession, ledger: str) -> DataFrame:
    """The rows of each batch's first complete attempt."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER)
    rows = spark.read.schema(LEDGER).parquet(ledger)
    whole = (rows.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.max("attempt_rows").alias("wanted"))
             .filter("n = wanted").groupBy("batch").agg(F.min("attempt").alias("attempt")))
    return rows.join(whole, ["batch", "attempt"], "left_semi")


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens of each group over all committed batches; groups without documents are left out."""
    return (_complete(spark, ledger).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents != 0"))


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of all documents.

    A first batch registers each document with an estimate, a quarter of its
    characters; a second one revises that to the tokenizer's count.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("source", "lang", "text")
    source, lang = F.col("source"), F.col("lang")
    estimate = counted(source, lang, "estimate", F.ceil(F.coalesce(F.length("text"), F.lit(0)) / 4))
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    exact = counted(source, lang, TOKENIZER, token_count(spark, "text", os.path.join(folder, TOKENIZER)))
    ledger = scratch_path(spark, "token-ledger")
    commit_batch(ledger, "registered", docs.select(F.lit(None).cast(COUNTED).alias("before"), estimate.alias("after")))
    commit_batch(ledger, "tokenized", docs.select(estimate.alias("before"), exact.alias("after")))
    return totals(spark, ledger)
