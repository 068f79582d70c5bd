"""How many tokens a corpus has, in full and at every context limit.

Documents are counted by encoded length, once and exactly. Sums over that
histogram from its long end then tell, for any limit, how many documents exceed
it and how many tokens remain if each is cut there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.tokenizer import encode, encoding, read_vocabulary
from payscope.operators.sizing import materialize

SPAN = 1024
"""Lengths that are summed together first."""


def token_lengths(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """``length``, the number of tokens, of every whole text; null texts have none."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes = [len(encode(encoding(vocabulary), text.as_py() or "")) for text in batch["text"]]
            yield pa.record_batch({"length": pa.array(sizes, pa.int64())})

    return documents.select(F.col("text").cast("string")).mapInArrow(batches, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents per ``length`` and what lies at and beyond it; one row per length that occurs.

    ``docs``: of this length. ``docs_from``, ``tokens_from``: of this length or
    more. ``quantile``: share of documents of this length or less.
    ``truncated_total``: tokens left if documents are cut at this length.

    Lengths are summed in spans first, so no task sees more than one span's
    lengths or one row per span.
    """
    counts = materialize(
        lengths.where("length is not null").groupBy("length").agg(F.count("*").alias("docs")).withColumn("span", F.floor(F.col("length") / SPAN)),
        "length-counts",
    )
    tokens = F.col("length") * F.col("docs")
    spans = counts.groupBy("span").agg(F.sum("docs").alias("d"), F.sum(tokens).alias("t"))
    beyond = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = spans.select(
        "span", F.coalesce(F.sum("d").over(beyond), F.lit(0)).alias("docs_beyond"),
        F.coalesce(F.sum("t").over(beyond), F.lit(0)).alias("tokens_beyond"),
        F.sum("d").over(everything).alias("all_docs"), F.sum("t").over(everything).alias("all_tokens"),
    )
    within = Window.partitionBy("span").orderBy(F.desc("length"))
    summed = counts.join(spans, "span").select(
        "length", "docs", "all_docs", "all_tokens",
        (F.col("docs_beyond") + F.sum("docs").over(within)).alias("docs_from"),
        (F.col("tokens_beyond") + F.sum(tokens).over(within)).alias("tokens_from"),
    )
    return summed.select(
        "length", "docs", "docs_from", "tokens_from",
        ((F.col("all_docs") - F.col("docs_from") + F.col("docs")) / F.col("all_docs")).alias("quantile"),
        (F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("docs_from")).alias("truncated_total"),
    )


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """One row with a column per limit: the tokens left if documents are cut there, for limits of any size."""
    return histogram.agg(*[F.sum(F.least("length", F.lit(limit)) * F.col("docs")).alias(str(limit)) for limit in limits])


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histogram of the folder's documents under the default vocabulary."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return length_histogram(token_lengths(documents, read_vocabulary()))
