"""Queries that run each operator on the tables in a data directory with production settings."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from placeflow.llm import warc
from placeflow.llm.decontamination import contamination_report
from placeflow.llm.exact_dedup import find_exact_duplicates
from placeflow.llm.frames import read_table
from placeflow.llm.language_model import score_documents, train_language_model
from placeflow.llm.near_dedup import find_near_duplicates
from placeflow.llm.packing import pack_pieces
from placeflow.llm.quality import (
    THRESHOLD,
    document_statistics,
    fit_quality_model,
    score_statistics,
)
from placeflow.llm.repeats import remove_repeats
from placeflow.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from placeflow.llm.surrogates import replace_personal_data
from placeflow.llm.tokens import tokenize_documents
from placeflow.operators.reuse import materialize, new_scratch_path

QUALITY_FOLDS = 4
LANGUAGE_FOLDS = 7
HELD_OUT_FOLD = 2
REPEAT_BYTES = 200
SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER = "word_bpe_49k.json"
# The pages table has no fetch time, so all WARC records use this timestamp.
CAPTURED_AT = datetime(2025, 2, 17, 3, tzinfo=UTC)
SURROGATE_KEY_SETTING = "spark.placeflow.surrogates.secret"

# DuckDB reference queries for `exact_copies`, `near_copies` and `archived_pages`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), words AS (
    SELECT doc_id, len(list) AS n_words, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM lowered)
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM words
    QUALIFY place >= least(n_words, 5)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, one.size, other.doc_id, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, sha1(payload) AS digest,
        max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(digest, 1 + place // 8 * 10, 10))::BIGINT >> (35 - place % 8 * 5)) % 32
    ]), '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to,
    ltrim(replace(replace(coalesce(url, 'about:blank'), chr(13), '%0D'), chr(10), '%0A'), ' ' || chr(9)) AS url
FROM payloads
"""


def is_held_out(num_folds: int) -> Column:
    """Return a boolean column marking documents held out of training for evaluation."""
    return crc32(col("doc_id").cast("string")) % num_folds == HELD_OUT_FOLD


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out(QUALITY_FOLDS))


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_documents(documents, tokenizer_path, SEQUENCE_TOKENS, END_ID)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained on 75% of the labels."""
    statistics = materialize(
        document_statistics(read_table(spark, data_dir, "documents"))
    )
    scores = score_statistics(
        statistics, fit_quality_model(statistics, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.75 over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a trigram model trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_FOLDS)
    model = train_language_model(
        documents.filter(~held_out), new_scratch_path(spark, "language-model")
    )
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, with revisit records for duplicate payloads, and summarize the records read back."""
    chunks = warc.build_page_chunks(read_table(spark, data_dir, "pages"), CAPTURED_AT)
    return warc.summarize_page_records(
        warc.read_chunks(
            warc.write_archives(chunks, new_scratch_path(spark, "archives"))
        )
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus and return per-document statistics."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES, keep_first=False
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the secret key from the Spark session config if set."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    return replace_personal_data(read_table(spark, data_dir, "documents"), key)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token training sequences, returning their positions and token id checksums."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark text, and which items it matches."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of those matched by the fixed patterns."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(
            serialize_spans(F.filter("spans", lambda span: span.kind != RANDOM)), 256
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
