"""Check the derived columns of each query against reference implementations run on the test tables."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from placeflow.llm import queries
from tests.llm.corpus import collect_by_id, tokenize
from tests.llm.test_repeats import brute_force_repeats as plain_removal
from tests.support import (
    assert_same_rows,
    get_env_dir_or_skip,
    get_test_data_dir,
    run_sql,
    values,
)

SQL_BY_QUERY = {
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
    queries.near_copies: queries.NEAR_DUPLICATES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
}


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(data_dir) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"] or "")
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_equivalent_sql(spark, query, scale):
    data_dir = get_test_data_dir(scale)
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "pages")
    }
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query], **tables)
    )


def test_repeated_strings_removes_all_occurrences(spark, data_dir, rows):
    expected = []
    for doc_id, n_bytes, removed, kept in (
        row.values() for row in plain_removal(rows, 200, keep_first=False).values()
    ):
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept),
                len(removed),
                hashlib.sha256(kept).hexdigest(),
            )
        )
    result_df = queries.repeated_strings(spark, data_dir)
    assert (
        values(result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_language_scores_excludes_held_out_documents_from_training(
    spark, data_dir, rows
):
    tokens = {doc_id: [*tokenize(text), "end"] for doc_id, text in rows}
    held_out = {doc_id for doc_id in tokens if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    for doc_id, row in collect_by_id(
        queries.language_scores(spark, data_dir), rows
    ).items():
        freqs = [counts[token] for token in tokens[doc_id]]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        expected = [
            doc_id,
            doc_id in held_out,
            len(freqs),
            sum(map(bool, freqs)),
            total,
            pytest.approx(log_prob),
        ]
        assert list(row.values())[:6] == expected


def test_sequence_packing_preserves_token_ids_and_is_near_optimal(
    spark, data_dir, rows
):
    tokenizer = Tokenizer.from_file(
        os.path.join(get_env_dir_or_skip("TOKENIZER_DIR"), queries.TOKENIZER)
    )
    expected = []
    for doc_id, text in sorted(rows):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, index, 2048 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in enumerate(chunks)
        ]
    packed_df = queries.packed_sequences(spark, data_dir)
    assert (
        values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert packed_df.selectExpr(
        "count(distinct sequence_id) <= ceil(sum(length) / 2048) + 1"
    ).first()[0]
