import hashlib

from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from placeflow.llm.exact_dedup import Directory, HashIndex, find_exact_duplicates
from placeflow.llm.frames import task_count
from tests.llm.corpus import (
    collect_by_id,
    documents,
    forbid_python_on_executors,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
)
from tests.support import values

TEXTS = [
    *(generate_text(i % 90, 9) for i in range(150)),
    *["hot"] * 90,
    "Hot",
    "hot ",
    "é",
    "e\u0301",
    "y" * 70_000,
]
ROWS = [*enumerate(TEXTS, -10), *make_edge_case_rows()]


def brute_force_exact_dedup(rows) -> dict[int, dict]:
    expected = {}
    for doc_id, text in normalize_rows(rows):
        group = [
            other_id
            for other_id, other_text in normalize_rows(rows)
            if other_text == text
        ]
        expected_row = [
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            hashlib.sha256(text.encode()).hexdigest(),
        ]
        expected[doc_id] = dict(
            zip(
                ["doc_id", "keep_id", "group_size", "kept", "text_sha256"], expected_row
            )
        )
    return expected


def test_duplicate_groups_match_brute_force_without_python_on_executors(
    spark, monkeypatch, many_tasks
):
    forbid_python_on_executors(monkeypatch)
    assert collect_by_id(
        find_exact_duplicates(documents(spark, ROWS), bucket_capacity=16), ROWS
    ) == brute_force_exact_dedup(ROWS)


def test_single_task_can_merge_multiple_buckets(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), 6)
    docs_df = documents(spark, ROWS)
    assert collect_by_id(index.insert(docs_df), ROWS) == brute_force_exact_dedup(ROWS)
    num_buckets = len(set(index.directory.slots))
    assert (
        task_count(docs_df, num_buckets)
        < len(list(tmp_path.glob("buckets-*/bucket=*/*.parquet")))
        <= num_buckets
    )


def test_hash_collisions_are_resolved_by_chaining(spark, tmp_path):
    index = HashIndex(
        spark, str(tmp_path), 4, hash_of=lambda text: xxhash64(length(text))
    )
    assert collect_by_id(
        index.insert(documents(spark, ROWS)), ROWS
    ) == brute_force_exact_dedup(ROWS)
    assert index.entries().agg(F.max("chain")).first()[0] > 2


def test_directory_doubles_only_when_splitting_a_single_slot_bucket():
    directory = Directory([1])
    slots_after_split = [
        [2, 3],
        [2, 2, 6, 7],
        [2, 2, 6, 7],
        [4, 5, 6, 7],
        [4, 4, 10, 11, 6, 6, 7, 7],
    ]
    for bucket, expected_slots in zip([1, 3, 3, 2, 5], slots_after_split):
        directory.split(bucket)
        assert directory.slots == expected_slots


def test_incremental_inserts_split_buckets_and_rewrite_only_affected_ones(
    spark, tmp_path
):
    batches, inserted_rows, depths = [ROWS[:20], ROWS[20:], [(5000, "hot")]], [], []
    for batch in batches:
        dirs_before = set(tmp_path.glob("buckets-*/bucket=*"))
        index = HashIndex(spark, str(tmp_path), 12)
        inserted_rows += batch
        assert (
            collect_by_id(index.insert(documents(spark, batch)), batch).items()
            <= brute_force_exact_dedup(inserted_rows).items()
        )
        depths.append(index.directory.depth)
    assert depths[0] < depths[1] == depths[2]
    assert len(set(tmp_path.glob("buckets-*/bucket=*")) - dirs_before) == 1
    assert values(index.entries(), "text") == sorted(
        {(text.encode(),) for _, text in normalize_rows(inserted_rows)}
    )
    assert (
        index.entries().groupBy("bucket").count().agg(F.max("count")).first()[0] <= 12
    )
