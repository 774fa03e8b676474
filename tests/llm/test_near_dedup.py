import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from placeflow.llm import near_dedup
from placeflow.llm.minhash import MinHash
from placeflow.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    replace_words,
    tokenize,
)


def brute_force_near_dedup(rows) -> dict[int, dict]:
    shingles = {}
    for doc_id, text in normalize_rows(rows):
        words = tokenize(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            merged_roots = {component_ids[left], component_ids[right]}
            component_ids = {
                doc_id: min(merged_roots) if root in merged_roots else root
                for doc_id, root in component_ids.items()
            }
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in component_ids.items()
    }


def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 700).split()
    edited_texts = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 4)), i)
        for i in range(60)
    ]
    chained_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)
    ]
    threshold_texts = [
        " ".join(f"w{i}" for i in range(num_words)) for num_words in (44, 34, 26)
    ]
    short_texts = [
        "a b",
        "A  b\n",
        "a b c",
        "É b",
        "é b",
        *["one two three four five"] * 40,
    ]
    texts = [
        *edited_texts,
        *chained_texts,
        *threshold_texts,
        *short_texts,
        None,
        replace_words(generate_text(-1, 30_000), [29_990]),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -20), *make_edge_case_rows()]
    assert collect_by_id(
        find_near_duplicates(documents(spark, rows)), rows
    ) == brute_force_near_dedup(rows)


def test_finds_edges_missed_by_first_bucket_centre(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(near_dedup, "CENTRE_GROWTH", 3)
    passage = generate_text(3, 400)
    # With one MinHash bin, nearly all documents share an LSH bucket whose centre is the passage-only document.
    paired_texts = [
        f"{passage} {generate_text(10 + i // 2, 8)} end{i}" for i in range(12)
    ]
    rows = list(enumerate([passage, *paired_texts]))
    actual = collect_by_id(
        find_near_duplicates(
            documents(spark, rows), percent=99, minhash=MinHash(bands=1, rows=1)
        ),
        rows,
    )
    assert [actual[doc_id]["component_id"] for doc_id in range(13)] == [
        0,
        1,
        1,
        3,
        3,
        5,
        5,
        7,
        7,
        9,
        9,
        11,
        11,
    ]


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(edges_df, *args):
        pair_counts.append(edges_df.distinct().count())
        return original_confirmed(edges_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    rows = [
        (doc_id, f"{generate_text(0, 100)} {generate_text(doc_id, 25)}")
        for doc_id in range(1, 501)
    ]
    assert find_near_duplicates(documents(spark, rows)).filter("kept").count() == 500
    assert sum(pair_counts) < 20 * len(rows)


@pytest.mark.parametrize("words", [12, 60, 3000])
def test_densified_signatures_estimate_similarity_without_bias(words):
    minhash, errors = MinHash(), []
    for seed in range(60):
        text = generate_text(seed, words)
        left, right = minhash.shingle_sets(
            pa.array(
                [
                    text.encode(),
                    f"{text} {generate_text(-seed - 99, words // 3)}".encode(),
                ]
            )
        )
        jaccard = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
        errors.append(
            np.mean(minhash.signature(left) == minhash.signature(right)) - jaccard
        )
        assert set(minhash.signature(left)) <= set(left)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.05
