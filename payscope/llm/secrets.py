"""Credentials in texts, also those that only show by what stands near them.

Assigned passwords, access keys and long hexadecimal strings are reported
wherever they occur. User names, mixed-case random strings and service addresses
are everywhere in harmless text; such weak parts are reported only where a part
that completes them lies within the same stretch of text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.operators.sizing import materialize

VALUE = r"""["']?\x20*[:=]\x20*["']?"""
STRONG = {
    "assign": r"(?i)(password|passwd|secret|token|api_?key)" + VALUE + r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
"""Patterns of what is reported anywhere. An assigned value counts from six characters on."""

WEAK = {
    "identifier": r"(?i)\b(?:access_key_id|client_id|user(?:_?name)?|login|account)" + VALUE + r"[A-Za-z0-9@._-]{3,}",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}",
    "endpoint": r"(?i)\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\x20\x09-\x0D\"'<>]+",
}
"""Patterns of what is reported only next to its complement."""

COMPLETES = {
    "identifier": ("secret",), "access": ("secret",), "endpoint": ("secret",),
    "secret": ("identifier", "endpoint"), "assign": ("identifier", "endpoint"), "hex": ("identifier", "endpoint"),
}
"""The weak parts that each kind completes."""

KINDS = (*STRONG, *WEAK)
MIN_VALUE = 6
SCOPE = 200
"""Characters between two parts that belong together, at most."""

BLOCK = 512
"""Matches whose spans are gathered at a time. Each step copies what is gathered so far, so one pass over all would slow down with each match."""


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of ``pattern`` in code points: an array of ``start``, ``rank`` of the kind, ``end``.

    The stretches between the matches, which splitting gives, say where each lies.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    steps = F.zip_with(found, before, lambda f, b: F.struct(f.alias("found"), b.alias("before")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    state = lambda at, spans: F.struct(at.alias("at"), spans.alias("spans"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["before"])
        end = start + F.char_length(x["found"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
        counted = F.char_length(F.regexp_extract(x["found"], pattern, 2)) >= MIN_VALUE if kind == "assign" else F.lit(True)
        return state(end, F.when(counted, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]))

    def gather(steps: Column) -> Column:
        def add_block(done: Column, first: Column) -> Column:
            block = F.aggregate(F.slice(steps, first, BLOCK), state(done["at"], none), add)
            return bound(block, lambda b: state(b["at"], F.concat(done["spans"], b["spans"])))

        return F.aggregate(F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK)), state(F.lit(0), none), add_block, lambda done: done["spans"])

    return F.when(F.size(found) > 0, bound(steps, gather)).otherwise(none)


def scan(documents: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, and the ``strong`` and ``weak`` spans of each text."""
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.sort_array(F.concat(*[spans(F.col("text"), k, p) for k, p in STRONG.items()])).alias("strong"),
        F.concat(*[spans(F.col("text"), k, p) for k, p in WEAK.items()]).alias("weak"),
    )


def clear_parts(scanned: DataFrame) -> DataFrame:
    """``row``, ``start``, ``rank`` and ``end`` of all spans in texts that have weak ones, without weak spans that overlap a strong one.

    By start, a span overlaps an earlier one that ends after its start, and a later one that starts before its end.
    """
    parts = scanned.where(F.size("weak") > 0).select("row", F.explode(F.concat("strong", "weak")).alias("span")).select("row", "span.*")
    strong = F.col("rank") < len(STRONG)
    by_row = Window.partitionBy("row")
    earlier = by_row.orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    later = by_row.orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (F.max(F.when(strong, F.col("end"))).over(earlier) > F.col("start")) | (
        F.min(F.when(strong, F.col("start"))).over(later) < F.col("end")
    )
    return parts.withColumn("overlaps", F.coalesce(overlaps, F.lit(False))).where(strong | ~F.col("overlaps")).drop("overlaps")


def linked_parts(scanned: DataFrame, scope: int) -> DataFrame:
    """``row`` and ``linked``, the weak spans that have a complement within ``scope`` characters.

    An interval join: texts are cut into stretches of ``scope`` characters, a weak
    span is looked up in all that it touches, a complement is known in its own and
    both neighbouring ones, and the distance decides. Each weak span comes out
    once, whatever it matches.
    """
    parts = clear_parts(scanned)
    weak = parts.where(F.col("rank") >= len(STRONG)).withColumn("stretch", F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))
    serves = F.create_map(*[x for k, v in COMPLETES.items() for x in (F.lit(KINDS.index(k)), F.array(*[F.lit(KINDS.index(w)) for w in v]))])
    near = F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("end") / scope) + 1)
    others = parts.select(
        F.col("row").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"), F.explode(serves[F.col("rank")]).alias("k"), near.alias("near")
    ).withColumn("t", F.explode("near"))
    together = (
        (F.col("row") == F.col("r")) & (F.col("stretch") == F.col("t")) & (F.col("rank") == F.col("k"))
        & (F.col("start") - F.col("e") <= scope) & (F.col("s") - F.col("end") <= scope)
    )
    return weak.join(others, together, "left_semi").groupBy("row").agg(F.collect_set(F.struct("start", "rank", "end")).alias("linked"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined, by start and then kind."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Every document's ``doc_id`` with its ``strong`` and ``linked`` spans.

    Spans are in code points, the end exclusive. Null texts are empty. Each row
    is scanned on its own, so null or repeated ``doc_id`` do no harm.
    """
    scanned = materialize(scan(documents), "secrets")
    linked = scanned.join(linked_parts(scanned, scope), "row", "left")
    return linked.select("doc_id", "strong", F.coalesce("linked", F.slice("strong", 1, 0)).alias("linked"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document of the folder: counts, digest of the strong ones, all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in STRONG], F.sha2(written(F.col("strong")), 256).alias("base_sha256"),
        written(F.concat("strong", "linked")).alias("spans"),
    )
