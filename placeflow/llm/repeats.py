"""Exact substring deduplication using longest-previous-factor arrays over a distributed suffix array.

A window is a substring of the minimum repeat length. Its key is its minimizer: the smallest hash among the shorter
anchor substrings it contains. Identical windows have the same key, and adjacent windows usually do too, so they are
shuffled together as one segment. The suffix array can therefore be built separately for each key:

1. Count the keys. A segment with a unique key cannot match another, so its bytes are not sorted.
2. Group the remaining segments by key into blocks and sort each block's suffixes. A window duplicates an earlier one
   if its longest previous factor equals the window length.
3. Split hot keys across several blocks. First occurrences within a block are then compared across blocks by a 128-bit
   digest, with at most one row per digest from each block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from placeflow.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    offsets_to_group_ids,
    concat_ranges,
    run_starts,
    text_batches,
)
from placeflow.llm.frames import select_texts
from placeflow.llm.suffix_arrays import longest_previous_factors, suffix_order
from placeflow.llm.words import HASH_MULTIPLIER, sliding_uint64_view, mix64
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import salted_join

WINDOWS_PER_BLOCK = 100_000
# Number of text positions hashed at a time, which also limits the length of a segment.
STRIDE = 1 << 15

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeats(
    documents: DataFrame,
    length: int = 200,
    keep_first: bool = True,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Remove repeated substrings from the corpus and return (`doc_id`, `n_bytes`, `removed`, `kept`).

    `removed` lists the maximal removed spans as (`start`, `end`), and `kept` contains the remaining bytes.

    A byte is removed if it is part of a substring of `length` UTF-8 bytes that also occurs earlier, ordered by id and
    position. If `keep_first` is False, the first occurrence is removed too. Occurrences may overlap or be in the same
    document, but never cross document boundaries, so texts shorter than `length`, including empty ones, are unchanged.
    Span boundaries may split a multi-byte character.

    Duplicate rows count as the same document, not as repeats. Null text is treated as empty, and long texts are
    searched in full. Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    texts = select_texts(documents)
    candidates = _candidate_segments(texts, length, windows_per_block)
    segments = (
        texts.join(
            _collect_spans(candidates, "key", "part", "start", "windows"), "doc_id"
        )
        .select("doc_id", "text", inline("spans"))
        .withColumn(
            "text", substring("text", col("start") + 1, col("windows") + (length - 1))
        )
    )
    block_spans = map_batches(
        segments.repartition("key", "part").sortWithinPartitions("key", "part"),
        _find_repeats,
        "doc_id bigint, start int, end int, digest binary, repeated boolean",
        length=length,
        keep_first=keep_first,
        windows_per_block=windows_per_block,
    )
    spans = _collect_spans(
        _resolve_cross_block_repeats(block_spans, keep_first), "start", "end"
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
    return map_batches(texts.join(spans, "doc_id", "left"), _remove_spans, schema)


def _collect_spans(df: DataFrame, *fields: str) -> DataFrame:
    """Aggregate each document's rows into a `spans` array, so both span joins can reuse one shuffle of the texts."""
    return df.groupBy("doc_id").agg(collect_list(struct(*fields)).alias("spans"))


def _candidate_segments(
    texts: DataFrame, length: int, windows_per_block: int
) -> DataFrame:
    """Return the segments that may contain a repeat. `part` is 0 unless the key is split across several blocks.

    Segments are computed twice, which is cheaper than materializing all of them.
    """
    schema = "doc_id bigint, start int, windows int, key bigint, periodic boolean"
    segments = map_batches(texts, _extract_segments, schema, length=length)
    # Add a per-segment overhead, because even a single-window segment adds `length` bytes to its block.
    load = F.sum(col("windows") + length // 4)
    anchor_count = F.sum(col("periodic").cast("int") + 1)
    key_stats = segments.groupBy("key").agg(
        anchor_count.alias("anchors"), ceil(load / windows_per_block).alias("parts")
    )
    repeated_keys = materialize(key_stats.filter("anchors > 1"))
    # Generate about one row per candidate segment to detect hot keys without rescanning the texts.
    key_distribution = repeated_keys.selectExpr("*", "explode(sequence(1, parts))")
    key_distribution = key_distribution.selectExpr(
        "key", "explode(sequence(1, anchors div parts))"
    )
    part_counts = repeated_keys.select("key", "parts").hint("shuffle_hash")
    joined = salted_join(
        segments.drop("periodic"),
        part_counts,
        ["key"],
        salt_by="doc_id",
        like=key_distribution,
    )
    part = when(
        col("parts") > 1, pmod(xxhash64("doc_id", "start"), "parts") + 1
    ).otherwise(0)
    return joined.withColumn("part", part)


def _resolve_cross_block_repeats(block_spans: DataFrame, keep_first: bool) -> DataFrame:
    """Return the spans that are repeated within their block or, by digest, across blocks."""
    by_digest = Window.partitionBy(
        "digest", when(col("digest").isNull(), col("doc_id"))
    )
    occurrences = (
        row_number().over(by_digest.orderBy("doc_id", "start"))
        if keep_first
        else count("*").over(by_digest)
    )
    return block_spans.withColumn("others", occurrences).filter(
        "repeated or others > 1"
    )


def _extract_segments(batches: Batches, length: int) -> Batches:
    for batch in text_batches(batches):
        docs = batch["text"].to_pylist()
        text, doc_offsets = b"".join(docs), sizes_to_offsets([len(doc) for doc in docs])
        # A segment must not mix windows inside a document with windows that extend past its end.
        boundaries = np.union1d(doc_offsets, doc_offsets - length + 1)
        runs = [
            _runs(text, offset, boundaries, length)
            for offset in range(0, len(text) - length + 1, STRIDE)
        ]
        if runs:
            starts, window_counts, keys, is_periodic = map(np.concatenate, zip(*runs))
            rows = np.searchsorted(doc_offsets, starts, "right") - 1
            segments = {
                "doc_id": batch["doc_id"].take(rows),
                "start": (starts - doc_offsets[rows]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "key": keys.view(np.int64),
                "periodic": is_periodic,
            }
            yield pa.record_batch(segments).filter(
                starts + length <= doc_offsets[rows + 1]
            )


def _runs(
    text: bytes, offset: int, boundaries: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, size and key of each run of windows in one stride, and whether its anchor repeats within it."""
    hashes = mix64(
        sliding_uint64_view(text[offset : offset + STRIDE + length - 1]).copy()
    )
    anchor_length = 8
    while anchor_length * 2 <= length // 3:
        hashes = (
            hashes[:-anchor_length] ^ (hashes[:-anchor_length] >> np.uint64(29))
        ) * HASH_MULTIPLIER + hashes[anchor_length:]
        anchor_length *= 2
    keys, covered_length = hashes, anchor_length
    while covered_length < length:
        shift = min(covered_length - anchor_length + 1, length - covered_length)
        keys = np.minimum(keys[:-shift], keys[shift:])
        covered_length += shift
    split_points = boundaries[
        np.searchsorted(boundaries, offset) : np.searchsorted(
            boundaries, offset + len(keys)
        )
    ]
    starts = np.union1d(run_starts(keys), split_points - offset)
    repeated_anchor_starts = np.flatnonzero(hashes[: len(keys) - 1] == keys[1:])
    is_periodic = np.zeros(len(starts), bool)
    is_periodic[np.searchsorted(starts, repeated_anchor_starts, "right") - 1] = True
    return offset + starts, np.diff(starts, append=len(keys)), keys[starts], is_periodic


def _find_repeats(
    batches: Batches, length: int, keep_first: bool, windows_per_block: int
) -> Batches:
    for block in _group_into_blocks(batches, windows_per_block):
        yield from _find_block_repeats(block, length, keep_first)


def _group_into_blocks(
    batches: Batches, windows_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted segments into blocks without splitting any (`key`, `part`) group."""
    buffer = []
    capacity = windows_per_block
    last_group = None
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        parts = batch["part"].to_numpy()
        group_starts = run_starts(keys, parts)[
            1 if last_group == (keys[0], parts[0]) else 0 :
        ]
        window_offsets = sizes_to_offsets(batch["windows"].to_numpy())
        start = 0
        group_offsets = window_offsets[group_starts]
        while (
            group := np.searchsorted(group_offsets, window_offsets[start] + capacity)
        ) < len(group_starts):
            yield pa.concat_batches([*buffer, batch[start : group_starts[group]]])
            buffer = []
            capacity = windows_per_block
            start = group_starts[group]
        buffer.append(batch[start:])
        capacity = capacity - (window_offsets[-1] - window_offsets[start])
        last_group = (keys[-1], parts[-1])
    if buffer:
        yield pa.concat_batches(buffer)


def _find_block_repeats(
    block: pa.RecordBatch, length: int, keep_first: bool
) -> Batches:
    block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    block = block.take(
        run_starts(block["doc_id"].to_numpy(), block["start"].to_numpy())
    )
    # Identical segments have the same suffixes, so only the first occurrence needs sorting.
    codes = pc.dictionary_encode(block["text"]).indices.to_numpy()
    _, first_rows, segment_counts = np.unique(
        codes, return_index=True, return_counts=True
    )
    duplicate_rows = np.delete(np.arange(len(block)), first_rows)
    yield _build_span_batch(
        block,
        duplicate_rows,
        0,
        block["windows"].to_numpy()[duplicate_rows] + length - 1,
    )

    block = block.take(first_rows)
    window_counts = block["windows"].to_numpy()
    text = b"".join(block["text"].to_pylist())
    segment_starts = sizes_to_offsets(window_counts + length - 1)[:-1]
    starts = concat_ranges(segment_starts, window_counts)
    rows = offsets_to_group_ids(sizes_to_offsets(window_counts))
    offsets = starts - segment_starts[rows]
    suffix_array, lcp = suffix_order(text, starts, length)
    has_earlier_match, is_repeat = np.empty((2, len(starts)), bool)
    has_earlier_match[suffix_array] = is_repeat[suffix_array] = (
        longest_previous_factors(suffix_array, lcp, length) > 0
    )
    if not keep_first:
        is_repeat[suffix_array] |= (
            longest_previous_factors(-suffix_array, lcp, length) > 0
        )
        is_repeat |= segment_counts[rows] > 1

    runs = run_starts(rows, is_repeat)
    sizes = np.diff(runs, append=len(rows))[is_repeat[runs]]
    runs = runs[is_repeat[runs]]
    yield _build_span_batch(block, rows[runs], offsets[runs], sizes + length - 1)
    first_occurrences = np.flatnonzero(
        ~has_earlier_match & (block["part"].to_numpy() > 0)[rows]
    )
    digests = [
        xxhash.xxh3_128_digest(text[start : start + length])
        for start in starts[first_occurrences].tolist()
    ]
    yield _build_span_batch(
        block, rows[first_occurrences], offsets[first_occurrences], length, digests
    )


def _build_span_batch(
    block: pa.RecordBatch,
    rows: np.ndarray,
    offsets: ArrayLike,
    sizes: ArrayLike,
    digests: list | None = None,
) -> pa.RecordBatch:
    """Build a batch of spans in the given segments: confirmed repeats, or cross-block candidates if given `digests`."""
    starts = block["start"].to_numpy()[rows] + offsets
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(rows),
            "start": starts.astype(np.int32),
            "end": (starts + sizes).astype(np.int32),
            "digest": (
                pa.nulls(len(rows), pa.binary())
                if digests is None
                else pa.array(digests, pa.binary())
            ),
            "repeated": np.full(len(rows), digests is None),
        }
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in text_batches(batches):
        texts = batch["text"].to_pylist()
        removed_spans = []
        cleaned_texts = []
        starts, ends = (
            column.to_numpy() for column in batch["spans"].flatten().flatten()
        )
        span_offsets = sizes_to_offsets(
            pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        ).tolist()
        for text, lo, hi in zip(texts, span_offsets, span_offsets[1:]):
            bounds = _merge_intervals(starts[lo:hi], ends[lo:hi]) if hi > lo else []
            removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
            cleaned_texts.append(
                b"".join(
                    text[start:stop]
                    for start, stop in zip(
                        [0, *bounds[1::2]], [*bounds[::2], len(text)]
                    )
                )
            )
        columns = [
            batch["doc_id"],
            list(map(len, texts)),
            pa.array(removed_spans, _SPANS_TYPE),
            cleaned_texts,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Merge overlapping or adjacent intervals into a flat list of [start, end, start, end, ...]."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return [
        int(starts[0]),
        *np.column_stack([ends[gaps], starts[gaps + 1]]).ravel().tolist(),
        int(ends[-1]),
    ]
