"""Removal of lines that many documents share.

Every line of some length is reduced to a 128-bit hash. The hashes are
range-partitioned and sorted by document and position, so one pass over each
range meets a line's documents in order: the first is the one that keeps it.
What comes back to the documents is not text but one small bitmap per document.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.operators.sizing import materialize

BLANKS = " \t\n\x0b\f\r"
"""Characters that do not count at either end of a line."""

SLICE_BITS = 12
"""A line's documents are handled in slices of at most 2**12 document ids."""

ALL_KEPT = -1
"""A bitmap word with all of its 64 bits set."""


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: blanks at the ends and A-Z case are ignored."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars``: two independent 64-bit hashes, document, position."""
    lines = documents.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(split_lines(F.col("text"))).alias("pos", "line")
    )
    keys = lines.select("doc_id", "version", "pos", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "version", "pos"
    )


def keep_bitmaps(documents: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines each document keeps: ``doc_id``, ``version``, ``words``.

    ``words`` maps the number of a 64-line word to its bits, lowest bit first;
    words without a dropped line, and documents without one, are left out.

    A very common line is spread over slices of documents, each sorted on its
    own; only one row per line and slice meets the others.
    """
    hashes = materialize(line_hashes(documents, min_chars), "line-hashes")
    ranged = hashes.withColumn("slice", F.shiftright("doc_id", SLICE_BITS)).repartitionByRange("h1", "h2", "slice")
    in_order = Window.partitionBy("h1", "h2", "slice").orderBy(F.desc("doc_id"), "pos")
    streamed = ranged.withColumn(
        "opens", F.when(F.lag("doc_id").over(in_order) == F.col("doc_id"), 0).otherwise(1)
    )
    repeated = (
        streamed.groupBy("h1", "h2", "slice").agg(F.sum("opens").alias("docs"), F.max("doc_id").alias("keeper"))
        .groupBy("h1", "h2").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    # Read back from a table, the join below can be split where one line is very common.
    dropped = hashes.join(materialize(repeated, "repeated-lines"), ["h1", "h2"]).where("doc_id < keeper")
    bit = F.expr("shiftleft(1L, cast(pos % 64 as int))")
    return (
        dropped.groupBy("doc_id", "version", F.expr("cast(pos div 64 as int)").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy("doc_id", "version")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    )


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``documents`` with their shared lines removed, and the counts ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters found in ``min_docs`` documents
    stays only in the one with the largest ``doc_id``. Everything else stays, in
    order. A null text counts as one empty line and becomes an empty text. Rows
    without a ``doc_id`` keep all lines and count for none. Repeated rows are one
    document; rows that share only the ``doc_id`` are judged by their own lines.
    Other columns pass through, whatever their names; earlier counts are replaced.
    """
    documents = documents.drop("n_lines", "n_dropped")
    maps = keep_bitmaps(documents.select("doc_id", "text"), min_chars, min_docs).withColumnsRenamed({"doc_id": "_doc", "version": "_version", "words": "_words"})
    # In a struct the caller's columns can't clash with those used here.
    rows = documents.select(F.struct("*").alias("_row"))
    own = (F.col("_row.doc_id") == F.col("_doc")) & (F.xxhash64("_row.text") == F.col("_version"))
    joined = rows.join(maps, own, "left")
    lines = split_lines(F.col("_row.text"))
    last_word = F.expr("cast((size(_lines) - 1) div 64 as int)")
    bitmap = F.transform(
        F.sequence(F.lit(0), last_word), lambda w: F.coalesce(F.element_at("_words", w), F.lit(ALL_KEPT).cast("long"))
    )
    kept = F.filter(
        "_lines",
        lambda line, i: F.getbit(F.get("_bitmap", F.shiftright(i, 6)), i % 64) == 1,
    )
    out = joined.withColumn("_lines", lines).withColumn("_bitmap", F.when(F.col("_words").isNotNull(), bitmap))
    out = out.withColumn("_kept", F.when(F.col("_words").isNull(), F.col("_lines")).otherwise(kept))
    return out.select(
        *[F.array_join("_kept", "\n").alias(c) if c == "text" else F.col("_row").getField(c).alias(c) for c in documents.columns],
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"),
    )


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the folder: lines, dropped lines, and a digest of the text that stays."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
