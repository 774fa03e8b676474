import pytest

import corpus_pipeline
from placeflow.llm import frames, queries
from placeflow.operators.reuse import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
)
from tests.support import get_env_dir_or_skip, values

# The benchmark item is synthetic, and the low-quality texts are deliberately corrupted for the tests.
BENCHMARK_ITEM = generate_text(500, 30)
HIGH_QUALITY_ROWS = [
    (doc_id, generate_text(doc_id + 1000, 60 + 3 * doc_id)) for doc_id in range(60)
]
LOW_QUALITY_ROWS = [
    (doc_id, generate_text(doc_id, 80).replace(" ", "### "))
    for doc_id in range(100, 120)
]
DUPLICATE_AND_CONTAMINATED_ROWS = [
    (200, HIGH_QUALITY_ROWS[5][1]),
    (201, replace_words(HIGH_QUALITY_ROWS[30][1], [40])),
    (202, f"{generate_text(202, 50)} {BENCHMARK_ITEM}"),
]
QUERIES = [
    queries.quality_scores,
    queries.near_copies,
    queries.language_scores,
    queries.archived_pages,
    queries.repeated_strings,
    queries.pseudonymised_texts,
    queries.packed_sequences,
    queries.benchmark_leaks,
    queries.exact_copies,
    queries.secret_spans,
    corpus_pipeline.run,
]


@pytest.fixture(autouse=True)
def tokenizer_folder():
    get_env_dir_or_skip("TOKENIZER_DIR")


def write_corpus_tables(spark, data_dir, rows, label_rows, benchmark_items) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, benchmark_items, ("item_id", "text")).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    spark.createDataFrame(label_rows, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return str(data_dir)


def collect_ids_by_stage(spark, data_dir) -> list[list[int]]:
    input_df = docs_df = frames.read_table(spark, data_dir, "documents")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "packing" or (
            docs_df.dtypes == input_df.dtypes and docs_df.exceptAll(input_df).isEmpty()
        )
        ids_by_stage.append([doc_id for (doc_id,) in values(docs_df, "doc_id")])
    return ids_by_stage


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_corpus_tables(spark, tmp_path_factory.mktemp("empty"), [], [], [])


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    label_rows = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS
    ]
    rows = HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + DUPLICATE_AND_CONTAMINATED_ROWS
    ids_by_stage = collect_ids_by_stage(
        spark,
        write_corpus_tables(spark, tmp_path, rows, label_rows, [(1, BENCHMARK_ITEM)]),
    )
    dropped_ids = [
        set(before) - set(after)
        for before, after in zip([dict(rows), *ids_by_stage], ids_by_stage)
    ]
    assert dropped_ids == [set(dict(LOW_QUALITY_ROWS)), {5}, {201}, {202}, set()]


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    quality_ids, exact_dedup_ids, near_dedup_ids, decontaminated_ids, packed_ids = (
        collect_ids_by_stage(
            spark, write_corpus_tables(spark, tmp_path, make_edge_case_rows(), [], [])
        )
    )
    assert quality_ids == [*range(9000, 9008), 9007]
    assert (
        exact_dedup_ids
        == near_dedup_ids
        == decontaminated_ids
        == sorted(set(packed_ids))
        == list(range(9001, 9008))
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, empty_tables, name, stage
):
    result_df = stage(spark, documents(spark, make_edge_case_rows()), empty_tables)
    assert {doc_id for (doc_id,) in values(result_df, "doc_id")} == set(
        range(9000 + (name == "exact_dedup"), 9008)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
