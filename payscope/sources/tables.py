"""Readers for the payment tables and lookups of one data folder.

A data folder holds one Parquet dataset per table:
``payment_history_17``, ``payment_history_18`` (one per yearly period),
``products``, ``payment_messages`` and ``paying_methods``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from payscope.sources.schemas import (
    MESSAGES_SCHEMA,
    METHODS_SCHEMA,
    PAYMENTS_SCHEMA,
    PRODUCTS_SCHEMA,
)

PERIOD_TABLES = {2017: "payment_history_17", 2018: "payment_history_18"}
"""Yearly payment tables and the calendar year each one holds."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail unless every declared column is present with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{what} does not fit its declared schema: " + "; ".join(problems))


def table_path(data_dir: str, name: str) -> str:
    """Path of a table in a data folder: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if os.path.exists(candidate) or "://" in data_dir:
        return candidate
    return os.path.join(data_dir, name)


_CHECKED: set = set()


def file_stamp(path: str) -> tuple | None:
    """Path, modification time and size of a local file or folder; ``None`` for one that only Spark reaches."""
    try:
        st = os.stat(path)
        return (path, st.st_mtime_ns, st.st_size)
    except OSError:
        return None


def input_stamp(spark: SparkSession, paths: list[str]) -> tuple:
    """Number of files under ``paths`` and a hash of their names, times and sizes, as Spark lists them.

    Works in any store Spark reads; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first())


def check_every_file(df: DataFrame, schema: T.StructType) -> None:
    """Fail if any file behind ``df`` lacks a declared column or has it with another type.

    Spark takes a table's schema from some of its files and reads a column that
    others lack as NULL. Here tasks read the footer of each file, and only the
    first misfit comes back. Files in a store that pyarrow cannot reach are
    opened by Spark instead, several at a time.
    """
    files = [re.sub("^s3[an]:", "s3:", path) for path in df.inputFiles()]
    try:
        for path in files[:1]:
            FileSystem.from_uri(path)
    except (pa.ArrowInvalid, OSError):
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda path: check_schema(df.sparkSession.read.parquet(path).schema, schema, path), map(unquote, df.inputFiles())))
        return

    def misfits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [footer_misfit(path, schema) for path in batch["path"].to_pylist()]
            yield pa.record_batch([pa.array(found, pa.string())], names=["misfit"])

    paths = df.sparkSession.createDataFrame([(path,) for path in files], "path string")
    misfit = paths.mapInArrow(misfits, "misfit string").agg(F.min("misfit")).first()[0]
    if misfit:
        raise ValueError(misfit)


def footer_misfit(path: str, schema: T.StructType) -> str | None:
    """What :func:`check_schema` finds wrong with one Parquet file, from its footer alone."""
    store, name = FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        found = [f for f in pq.read_schema(file) if f.name in schema.names]
    kinds = [f.type.value_type if pa.types.is_dictionary(f.type) else f.type for f in found]
    actual = T.StructType([T.StructField(f.name, from_arrow_type(kind, prefer_timestamp_ntz=True)) for f, kind in zip(found, kinds)])
    try:
        check_schema(actual, schema, path)
    except ValueError as misfit:
        return str(misfit)


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset under a declared schema, checking the file schema first.

    The check reads only file footers. For a local path it is remembered until
    the path's modification time changes.
    """
    found = file_stamp(path)
    stamp = (found, schema.json())
    if found is None or stamp not in _CHECKED:
        check_schema(spark.read.parquet(path).schema, schema, path)
        _CHECKED.add(stamp)
    return spark.read.schema(schema).parquet(path)


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read one period of payment attempts under the declared payment schema."""
    return read_checked(spark, path, PAYMENTS_SCHEMA)


@dataclass
class PaymentTables:
    """The tables of one data folder, read lazily under their declared schemas."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str, schema: T.StructType) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_checked(self.spark, table_path(self.data_dir, name), schema)
        return self._cache[name]

    def period(self, year: int) -> DataFrame:
        """Payment attempts stored in the table of one yearly period."""
        return self._get(PERIOD_TABLES[year], PAYMENTS_SCHEMA)

    @property
    def periods(self) -> list[DataFrame]:
        return [self.period(y) for y in sorted(PERIOD_TABLES)]

    @property
    def products(self) -> DataFrame:
        return self._get("products", PRODUCTS_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        return self._get("payment_messages", MESSAGES_SCHEMA)

    @property
    def methods(self) -> DataFrame:
        return self._get("paying_methods", METHODS_SCHEMA)


def read_tables(spark: SparkSession, data_dir: str) -> PaymentTables:
    """Open the payment tables and lookups of ``data_dir``."""
    return PaymentTables(spark, data_dir)
