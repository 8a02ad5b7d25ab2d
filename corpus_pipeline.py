"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one and writes its result to Parquet before the next one starts. All stages
except the last preserve the input schema.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from demandgrid.llm import decontamination, exact_dedup, near_dedup, packing, quality
from demandgrid.llm.corpus import Corpus
from demandgrid.session import get_or_create_session
from demandgrid.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    shuffles_freed,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels in ``data_dir`` and drop the documents it rejects."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, Corpus(spark, data_dir).labels)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimHashSettings(shingle_words=3, distance=2)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item in ``data_dir``."""
    return decontamination.drop_contaminated(
        docs, Corpus(spark, data_dir).benchmark, width=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1,024-token sequence."""
    return packing.with_checksums(packing.pack_documents(docs, capacity=1024, end_id=0))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed chunks."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = Corpus(spark, data_dir).documents
    for name, stage in STAGES:
        with scratch_scope(), shuffles_freed(spark):
            stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run(get_or_create_session(), arguments.tables)
    ).write.parquet(arguments.output)
