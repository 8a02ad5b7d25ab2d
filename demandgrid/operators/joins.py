"""Join helpers for data with heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.session import create_small_df

_BLOOM_FILTER_WORDS = 2**20


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, letting adaptive query execution (AQE) split hot keys.

    Spark only splits a skewed join when it shuffles both sides for that join. A table produced directly by an
    aggregation on the same keys isn't shuffled again, so a hot key would end up in one task. Adding a hash of
    the keys to the join keys leaves the result unchanged but forces Spark to shuffle both sides.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    return (
        rows.select("*", key_hash)
        .join(lookup.select("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in ``lookup`` before any shuffle. Matching rows are always kept.

    Uses a blocked Bloom filter that sets three bits per key within one word, so the broadcast size is bounded
    regardless of the size of ``lookup``. The keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = F.pmod(key_hash, _BLOOM_FILTER_WORDS)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def join_salted(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    condition: Column,
    row_id: str,
    how: str = "inner",
    min_rows_per_task: int = 5_000,
) -> DataFrame:
    """Run a salted inner or left join on ``keys`` and an extra ``condition``, for joins with high fan-out.

    AQE splits tasks by size in bytes, which is a poor measure of the work in such a join. Instead, keys with
    more rows than one task should handle are salted by a hash of ``row_id``, and only the ``partners`` rows for
    those keys are replicated. ``rows`` is read several times.
    """
    spark, keys = rows.sparkSession, list(keys)
    num_tasks = max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    rows_per_task = max(min_rows_per_task, rows.count() // num_tasks + 1)
    salt_counts = rows.groupBy(keys).agg(
        F.ceil(F.count("*") / rows_per_task).alias("_salts")
    )
    # Safe to collect: fewer than ``num_tasks`` keys can exceed ``rows_per_task``.
    hot_keys = [
        row.asDict() for row in salt_counts.filter(F.col("_salts") > 1).collect()
    ]
    if hot_keys:
        hot_keys_df = F.broadcast(
            create_small_df(spark, hot_keys, salt_counts.schema.toDDL())
        )
        num_salts = F.coalesce("_salts", F.lit(1))
        row_salt = F.pmod(F.xxhash64(row_id), num_salts)
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        rows = rows.join(hot_keys_df, keys, "left").select(
            *rows.columns, row_salt.alias("_salt")
        )
        partners = partners.join(hot_keys_df, keys, "left").select(
            *partners.columns, F.explode(all_salts).alias("_salt")
        )
        keys.append("_salt")

    key_aliases = {key: f"_partner_{key}" for key in keys}
    join_conditions = [
        condition,
        *(F.col(key) == F.col(alias) for key, alias in key_aliases.items()),
    ]
    return rows.join(
        partners.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("_salt", *key_aliases.values())
