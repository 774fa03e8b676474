import os
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeflow.llm.repeats import remove_repeats
from placeflow.llm.suffix_arrays import longest_previous_factors, suffix_order
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
)


def brute_force_repeats(rows, length: int, keep_first: bool) -> dict[int, dict]:
    texts = {doc_id: text.encode() for doc_id, text in sorted(normalize_rows(rows))}
    window_positions = defaultdict(list)
    for doc_id, text in texts.items():
        for start in range(len(text) - length + 1):
            window_positions[text[start : start + length]].append((doc_id, start))
    masks = {doc_id: bytearray(len(text)) for doc_id, text in texts.items()}
    for occurrences in window_positions.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else []:
            masks[doc_id][start : start + length] = b"\1" * length
    results = {}
    for doc_id, text in texts.items():
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), masks[doc_id].__getitem__)
            if is_removed
        ]
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "kept": bytes(
                byte for byte, is_removed in zip(text, masks[doc_id]) if not is_removed
            ),
        }
    return results


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("windows_per_block", [100_000, 300])
def test_remove_repeats_matches_brute_force(spark, keep_first, windows_per_block):
    passage = generate_text(0, 70)
    boundary_text = random.Random(1).randbytes(300).hex()
    texts = [
        *(
            f"{generate_text(seed, seed % 50)} {passage} {generate_text(seed + 500, 30)}"
            for seed in range(1, 60)
        ),
        *[generate_text(77, 90)] * 25,
        *(
            f"<{boundary_text[:200]}>",
            f"[{boundary_text[:200]}]",
            f"<{boundary_text[200:399]}>",
            f"[{boundary_text[200:399]}]",
        ),
        *(boundary_text[400:500], boundary_text[500:], boundary_text[400:]),
        *(
            "ab" * 101,
            "c" * 200,
            "spam " * 900,
            f"{generate_text(88, 50)}|{generate_text(88, 50)}",
            generate_text(-1, 30_000)[-40_000:],
        ),
    ]
    rows = [*enumerate(texts, -5), *make_edge_case_rows()]
    result_df = remove_repeats(
        documents(spark, rows), 200, keep_first, windows_per_block
    )
    assert collect_by_id(result_df, rows) == brute_force_repeats(rows, 200, keep_first)


@pytest.mark.parametrize("length, keep_first", [(8, True), (14, False), (50, True)])
def test_remove_repeats_matches_brute_force_on_random_two_letter_texts(
    spark, many_tasks, length, keep_first
):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", [length, 8], k=rng.randint(0, 300))))
        for doc_id in range(60)
    ]
    result_df = remove_repeats(
        documents(spark, rows), length, keep_first, windows_per_block=200
    )
    assert collect_by_id(result_df, rows) == brute_force_repeats(
        rows, length, keep_first
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=12, max_size=60).map(bytes),
    st.integers(1, 12),
)
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(len(text) - depth + 1)
    order, lcp = suffix_order(text, starts, depth)
    prefixes = [text[start : start + depth] for start in starts]
    assert [prefixes[start] for start in order] == sorted(prefixes)
    match_lengths = [
        [
            len(os.path.commonprefix([prefixes[start], other]))
            for other in prefixes[:start]
        ]
        for start in order
    ]
    assert list(longest_previous_factors(order, lcp)) == [
        max(lengths, default=0) for lengths in match_lengths
    ]
