"""Corpus table readers and column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators.joins import join_skewed
from demandgrid.sources.files import StoragePath

_MIN_BYTES_PER_CORE = 4 * 2**20


@dataclass(frozen=True)
class Corpus:
    """Reader for a corpus folder in which each table is a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Text documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._on_all_cores("documents", "doc_id")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._on_all_cores("pages", "page_id")

    @property
    def conversations(self) -> DataFrame:
        """Chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) labels for a subset of documents: ``doc_id``, ``quality`` and ``toxic``."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must not appear in training text: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def _on_all_cores(self, name: str, partition_key: str) -> DataFrame:
        """Read a table and repartition it if small, since a single row group would be processed by a single task."""
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            StoragePath(self.spark, f"{self.folder}/{name}.parquet").size()
            < parallelism * _MIN_BYTES_PER_CORE
        )
        return (
            self._read(name).repartition(parallelism, partition_key)
            if is_small
            else self._read(name)
        )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_key() -> Column:
    """Return the key for joining annotations to documents. It is never null and distinguishes texts sharing an id."""
    # Cast to the exact type the key has when read back, so a join can reuse an existing shuffle on it.
    return (
        F.struct(doc_id(), F.xxhash64(text_or_empty()))
        .cast("struct<doc_id:bigint,text_hash:bigint>")
        .alias("doc_key")
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join each text row to at most one annotation. Annotations grow with the corpus, so they are never broadcast."""
    return join_skewed(docs, annotations.hint("merge"), [join_key], how)


def deduplicate_by_doc_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row for each ``doc_key`` in ``keys``. The deduplication and the semi join share one shuffle."""
    deduplicated = docs.select(pack_row(), doc_key()).dropDuplicates(["doc_key"])
    return unpack_row(deduplicated.join(keys.hint("merge"), "doc_key", "semi"))


def pack_row() -> Column:
    """Pack all input columns into one struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(
    df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the :func:`pack_row` struct and add ``extra_columns``, replacing columns of the same name in place."""
    remaining = dict(extra_columns or {})
    row_columns = [
        remaining.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_columns, *(value.alias(name) for name, value in remaining.items())
    )
