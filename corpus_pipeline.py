"""From raw documents to packed training sequences: filter by quality, remove copies and benchmark leaks, and pack.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input directory. All stages except packing only filter
rows and preserve the input columns, regardless of their names. Null text is treated as empty, rows with a null `doc_id`
are dropped, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, crc32

from placeflow.llm.decontamination import find_benchmark_overlaps
from placeflow.llm.exact_dedup import find_exact_duplicates
from placeflow.llm.frames import keep_ids, read_table, exclude_ids
from placeflow.llm.near_dedup import find_near_duplicates
from placeflow.llm.packing import pack_pieces
from placeflow.llm.quality import (
    THRESHOLD,
    document_statistics,
    fit_quality_model,
    quality_score,
)
from placeflow.llm.queries import SEQUENCE_TOKENS, training_labels, training_pieces
from placeflow.operators.reuse import materialize_and_clean_up, materialize
from placeflow.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. The filter is skipped unless their labels cover both classes."""
    docs = docs.filter(col("doc_id").isNotNull())
    # Materialize so feature extraction and aggregation run in separate tasks, each needing only one Python worker.
    model = fit_quality_model(
        materialize(document_statistics(docs)), training_labels(spark, sf_dir)
    )
    return (
        docs.filter(quality_score(col("text"), model) >= THRESHOLD)
        if model.discriminates
        else docs
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping a single row with the largest `doc_id`."""

    def find_affected_ids() -> DataFrame:
        duplicates = find_exact_duplicates(docs).filter("group_size > 1")
        return (
            duplicates.groupBy("doc_id")
            .agg(count_if("kept").alias("rows"))
            .filter("rows != 1")
        )

    affected = materialize_and_clean_up(find_affected_ids)
    unique_docs = exclude_ids(docs, affected.select("doc_id"))
    repeated_ids = affected.filter("rows > 1").select("doc_id")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(keep_ids(docs, repeated_ids).dropDuplicates(["doc_id"]))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all rows with the smallest `doc_id` in each near-duplicate cluster. Texts without words pass through."""
    return exclude_ids(
        docs,
        materialize_and_clean_up(
            lambda: find_near_duplicates(docs).filter("not kept").select("doc_id")
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping all rows of documents that contain a benchmark passage."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return exclude_ids(
        docs,
        materialize_and_clean_up(
            lambda: find_benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack texts into sequences, returning one row per chunk with its token `ids`, `sequence_id` and `offset`."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the packed pieces as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
