"""Decontamination tests. All benchmark items are synthetic."""

import random
from itertools import combinations

import pytest

from placeflow.llm import decontamination
from placeflow.llm.decontamination import OverlapConfig, contamination_report
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
)
from tests.support import values

BENCHMARK_ITEMS = [
    *enumerate(
        [
            generate_text(101, 13),
            generate_text(102, 45),
            generate_text(103, 8),
            "too short",
            None,
        ],
        1,
    ),
    (None, generate_text(104, 20)),
]


def build_report(spark, rows, items=BENCHMARK_ITEMS):
    return contamination_report(
        documents(spark, rows), documents(spark, items + items[:1], ("item_id", "text"))
    )


def brute_force_contamination(text: str) -> tuple[int, list[int]]:
    words = text.split()
    overlap_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS[:3]:
        ngram_size = min(13, len(item.split()))
        for ngram in zip(*(item.split()[shift:] for shift in range(ngram_size))):
            for start in range(len(words) - ngram_size + 1):
                if sum(
                    doc_word != item_word
                    for doc_word, item_word in zip(words[start:], ngram)
                ) <= 2 * (ngram_size == 13):
                    overlap_positions.update(range(start, start + ngram_size))
                    matched_item_ids.add(item_id)
    return len(overlap_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "broadcast_limit, crowd_limit", [(0, 256), (100_000, 256), (100_000, 0)]
)
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_limit, crowd_limit):
    monkeypatch.setattr(decontamination, "MAX_CONTEXTS_PER_SEED", crowd_limit)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_limit)
    rng, (short_item, long_item, tiny_item) = random.Random(0), (
        text for _, text in BENCHMARK_ITEMS[:3]
    )
    passages = [
        *(
            replace_words(short_item, list(positions))
            for positions in combinations(range(13), 2)
        ),
        *(replace_words(short_item, rng.sample(range(13), 3)) for _ in range(30)),
        *(
            replace_words(long_item, rng.sample(range(45), num_edits))
            for num_edits in range(20)
        ),
        *(
            tiny_item,
            replace_words(tiny_item, [7]),
            f"{short_item} {tiny_item} {short_item}",
            "too short",
            " ".join(long_item.split()[5:15]),
        ),
    ]
    rows = [
        (i, f"{generate_text(i, i % 4)} {passage} {generate_text(-i, i % 3)}")
        for i, passage in enumerate(passages, 200)
    ]
    actual = collect_by_id(build_report(spark, rows), rows)
    for doc_id, text in rows:
        overlap_words, item_ids = brute_force_contamination(text)
        assert list(actual[doc_id].values()) == [
            doc_id,
            bool(item_ids),
            overlap_words,
            item_ids,
        ]


def test_matching_ignores_case_and_punctuation_and_respects_document_boundaries(spark):
    words = BENCHMARK_ITEMS[0][1].split()
    rows = [
        (1, " ".join(words[:7])),
        (2, " ".join(words[7:])),
        (3, f"{generate_text(9, 40_000)}({',\n'.join(words).upper()})"),
    ]
    actual = collect_by_id(
        build_report(spark, rows + rows[2:] + make_edge_case_rows()),
        rows + rows[2:] + make_edge_case_rows(),
    )
    assert [doc_id for doc_id, row in actual.items() if row["contaminated"]] == [3]


def test_shared_item_template_does_not_cause_join_explosion(spark, monkeypatch):
    pair_counts = []
    original_hits = decontamination._hits

    def hits_spy(*args):
        pair_counts.append(original_hits(*args).count())
        return original_hits(*args)

    monkeypatch.setattr(decontamination, "_hits", hits_spy)
    items = [
        (item_id, f"{generate_text(0, 9)} {generate_text(item_id, 12)}")
        for item_id in range(1, 301)
    ]
    rows = [(doc_id, f"{generate_text(0, 9)} w x y z") for doc_id in range(200)] + [
        (200, items[41][1])
    ]
    assert values(
        build_report(spark, rows, items).filter("contaminated"),
        "doc_id",
        "overlap_words",
    ) == [(200, 21)]
    assert sum(pair_counts) < 2000


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = build_report(spark, [(1, generate_text(1, 50))], [])
    assert values(report_df, "contaminated", "overlap_words", "item_ids") == [
        (False, 0, [])
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapConfig(masks=("111111",))
