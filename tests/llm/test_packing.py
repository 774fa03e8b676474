import os
import random
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from placeflow.llm import tokens
from placeflow.llm.bin_completion import best_fit, complete_bins, bin_count_lower_bound
from placeflow.llm.packing import pack_pieces
from placeflow.llm.tokens import tokenize_documents
from tests.llm.corpus import documents, make_edge_case_rows, normalize_rows
from tests.support import get_env_dir_or_skip, collect_rows, values


def compute_optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def find_min_bins(num_packed: int, loads: tuple[int, ...]) -> int:
        if num_packed == len(lengths):
            return len(loads)
        candidates = [
            (*loads[:i], load + lengths[num_packed], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            find_min_bins(num_packed + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return find_min_bins(0, ())


def assert_valid_packing(bins, lengths, capacity):
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 20) | st.integers(4, 10), max_size=11), st.integers(20, 21)
)
def test_completed_search_is_optimal(lengths, capacity):
    bins = complete_bins(lengths, capacity, 10**6)
    assert_valid_packing(bins, lengths, capacity)
    assert (
        bin_count_lower_bound(lengths, capacity)
        <= len(bins)
        == compute_optimal_bin_count(lengths, capacity)
    )


@pytest.mark.parametrize("seed", range(8))
def test_finds_perfect_packings_missed_by_best_fit(seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(380, 480), rng.randint(251, 265)) for _ in range(12)]
    lengths = [length for pair in pairs for length in (*pair, 1000 - sum(pair))]
    assert len(complete_bins(lengths, 1000, 10**6)) == 12 < len(best_fit(lengths, 1000))


@pytest.mark.parametrize("steps", [0, 1, 30, 500, 5000])
def test_step_limited_search_returns_valid_packing_no_worse_than_best_fit(steps):
    lengths = random.Random(steps).choices(range(150, 900), k=400)
    bins = complete_bins(lengths, 2048, steps)
    assert_valid_packing(bins, lengths, 2048)
    assert len(bins) <= len(best_fit(lengths, 2048))


def test_word_encoder_matches_text_encoder(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)
    tokenizer_json = Path(
        get_env_dir_or_skip("TOKENIZER_DIR"), "word_bpe_49k.json"
    ).read_text("utf-8")
    word_encoder = tokens.WordEncoder(tokenizer_json)
    text_encoder = tokens.TextEncoder(tokenizer_json)
    rng = random.Random(0)
    symbols = [
        *map(chr, range(0x140)),
        *tokens.LETTERS * 9,
        *tokens.MARKS * 20,
        *" " * 400,
    ]
    symbols += ["\u0301", "'s", "<|endoftext|>"]
    for _ in range(20):
        texts = pa.array(
            ["".join(rng.choices(symbols, k=rng.randrange(400))) for _ in range(20)]
        )
        assert word_encoder.encode(texts) == text_encoder.encode(texts)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_reference_tokenizer(spark, name, by_word):
    tokenizer_path = os.path.join(get_env_dir_or_skip("TOKENIZER_DIR"), name)
    texts = ["a " * 63, "a " * 64, "a ~ b~ ~~", " a<|endoftext|>b\x0b<|ENDOFTEXT|>"]
    texts.append("it's O'Neil's ΣΑΣ é ́İ\x1c\x85x\xa0y 1,5")
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = []
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in normalize_rows(rows):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7], "<u4"
        )
        chunks = [
            token_ids[start : start + 64] for start in range(0, len(token_ids), 64)
        ]
        expected += [
            (doc_id, index, 64 * index, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    pieces_df = tokenize_documents(documents(spark, rows), tokenizer_path, 64, 7)
    assert tokens.WordEncoder.suits(Path(tokenizer_path).read_text("utf-8")) == by_word
    assert values(pieces_df, "doc_id", "piece", "start", "length", "ids") == sorted(
        expected
    )


def test_packing_is_contiguous_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, min(512, int(rng.lognormvariate(4.8, 0.9)) + 1), "clash", None)
        for doc_id in range(3000)
    ]
    pieces_df = spark.createDataFrame(
        [*rows, rows[0]],
        "doc_id long, piece int, length long, offset string, note string",
    )
    packed_df = pack_pieces(pieces_df, 512, pieces_per_group=1000)
    sequences = defaultdict(list)
    for row in collect_rows(packed_df):
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
    lengths = [row[2] for row in [*rows, rows[0]]]
    assert_valid_packing(
        [[length for _, length in spans] for spans in sequences.values()], lengths, 512
    )
    assert len(sequences) <= 1.005 * sum(lengths) / 512 + 4
    repacked_df = pack_pieces(pieces_df.repartition(7), 512, pieces_per_group=1000)
    assert values(repacked_df, "doc_id", "sequence_id", "offset") == values(
        packed_df, "doc_id", "sequence_id", "offset"
    )


def test_groups_in_same_task_get_distinct_sequence_ids(spark):
    pieces_df = spark.range(600).selectExpr(
        "id as doc_id", "0 as piece", "id % 50 + 1 as length"
    )
    sequences = pack_pieces(pieces_df, 64, pieces_per_group=20).groupBy("sequence_id")
    sizes = values(
        sequences.agg(expr("sum(length) as held"), expr("max(offset + length) as end")),
        "held",
        "end",
    )
    assert (
        all(num_tokens == end <= 64 for num_tokens, end in sizes)
        and sum(num_tokens for num_tokens, _ in sizes) == 12 * 1275
    )
