"""Small test corpora covering edge cases. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc_key",
    "key",
    "digest",
    "words",
    "data",
    "size",
    "range",
    "order",
    "label",
    "with.dot",
]

_SYLLABLES = "an ber chi do el fé gu hö in ja ko lu me ñor os pa".split()
_VOCABULARY = [
    "".join(Random(seed).choices(_SYLLABLES, k=1 + seed % 4)) for seed in range(3000)
]
_FREQUENCIES = [1 / (rank + 5) for rank in range(len(_VOCABULARY))]


def generate_text(seed: object, num_words: int = 60) -> str:
    """Generate text in eight-word sentences, deterministically for a given seed."""
    words = Random(str(seed)).choices(_VOCABULARY, _FREQUENCIES, k=num_words)
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty, blank and huge texts; null, repeated and extreme IDs; duplicate rows; a third sharing one text."""
    shared_text = generate_text("shared", 120)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "x"),
        (5, "Ünï 😀 \x00 İ K"),
        (6, generate_text("long", 40_000)),
    ]
    rows += [
        (None, generate_text("no id")),
        (None, generate_text("neither")),
        (None, generate_text("has a copy")),
        (7, generate_text("has a copy")),
    ]
    rows += [(8, generate_text("twice", 90))] * 2 + [
        (9, generate_text("one of two")),
        (9, generate_text("the other")),
    ]
    rows += [
        (-(2**63), generate_text("extreme")),
        (2**63 - 1, generate_text("extreme")),
        (10, generate_text("extreme").upper()),
    ]
    rows += [
        (20 + n, f"{generate_text(n, n)} {shared_text}\n{generate_text(-n, 2 * n)}")
        for n in range(12)
    ]
    return rows + [(100 + n, generate_text("everywhere", 100)) for n in range(15)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` added."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
