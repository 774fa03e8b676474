"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, where it tolerates substitutions.
Training seeds are joined with benchmark seeds, and each candidate match is verified against its context words. A Bloom
filter of the benchmark seeds drops nearly all training seeds before the join, with no false negatives.

A seed shared by many items, such as one from a prompt template, is a hot key that would fan out in the join. For these
seeds, the surrounding windows are hashed with every full-length mask instead, and equal hashes need no verification.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from placeflow.llm.batches import (
    Batches,
    list_array_to_matrix,
    map_batches,
    matrix_to_list_array,
    text_batches,
)
from placeflow.llm.frames import select_texts
from placeflow.llm.words import TokenizedTexts, combine_hashes, mix64, split_words
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import broadcast_or_salted_join, salted_join

# Translation table that lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps the rest to spaces.
WITHOUT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
FILTER_BITS_PER_SEED = 256
# Cap the Bloom filter at 64 MB. Larger benchmarks get a higher false positive rate, so more seeds reach the join.
MAX_FILTER_CELLS = 1 << 23
MAX_BROADCAST_SEEDS = 200_000
MAX_CONTEXTS_PER_SEED = 256

_SEED_SCHEMA = (
    "doc_id bigint, n_words int, position int, seed bigint, around array<int>"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: `window` consecutive words of a benchmark item, with at most `substitutions` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than the shortest mask could match by
    chance and are never reported. The masks are validated to detect every overlap, regardless of where the
    substitutions occur.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self):
        if max(map(len, self.masks)) > self.window:
            raise ValueError("a mask is longer than the window")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask survives substitutions at words {substituted}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def full_masks(self) -> list[str]:
        """One mask per substitution pattern in a full window, plus an exact-match mask per shorter item length."""
        positions = range(self.window)
        gaps = combinations(positions, self.substitutions)
        fuzzy_masks = [
            "".join("0" if position in gap else "1" for position in positions)
            for gap in gaps
        ]
        return fuzzy_masks + [
            "1" * length for length in positions[self.window - self.lead :]
        ]


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return (`doc_id`, `item_id`, `start`, `end`) for each verified match, with zero-based document word offsets.

    `benchmark` must have `item_id` and `text` columns. Matching ignores case and ASCII punctuation. Passages shared by
    several items are attributed to the smallest `item_id`.
    """
    items = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    benchmark_seeds = materialize(
        map_batches(items, _extract_seeds, _SEED_SCHEMA, overlap=overlap, wanted=None)
        .withColumn("needed", least("n_words", lit(overlap.window)))
        .groupBy("seed", col("around").alias("item_around"), "needed")
        .agg(F.min("doc_id").alias("item_id"))
    )
    doc_seeds = materialize(
        map_batches(
            select_texts(documents),
            _extract_seeds,
            _SEED_SCHEMA,
            overlap=overlap,
            wanted=_build_bloom_filter(benchmark_seeds),
        )
    )
    hot_keys = (
        benchmark_seeds.groupBy("seed")
        .count()
        .filter(col("count") > MAX_CONTEXTS_PER_SEED)
        .select("seed")
    )
    if hot_keys.isEmpty():
        return _verified_overlaps(doc_seeds, benchmark_seeds, overlap)
    hot_keys = materialize(hot_keys)
    rare_seeds, hot_seeds = (
        broadcast_or_salted_join(
            benchmark_seeds, hot_keys, ["seed"], how, salt_by="item_id"
        )
        for how in ("anti", "semi")
    )
    hot_doc_seeds = broadcast_or_salted_join(
        doc_seeds, hot_keys, ["seed"], "semi", salt_by="doc_id"
    )
    return _verified_overlaps(doc_seeds, rare_seeds, overlap).union(
        _overlaps_by_window_join(hot_doc_seeds, hot_seeds, overlap)
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return (`doc_id`, `contaminated`, `overlap_words`, `item_ids`) for each document.

    Null and empty texts are reported as clean, with no overlapping words or items, as are all texts if the benchmark
    is empty. Long texts are not truncated, and duplicate rows get the same result. Rows with a null ID and extra
    columns are ignored in both inputs. If `documents` is empty, so is the result.
    """
    spans = sort_array(collect_set(struct("start", "end")))
    doc_overlaps = materialize(
        find_benchmark_overlaps(documents, benchmark, overlap)
        .groupBy("doc_id")
        .agg(
            _count_covered_words(spans).alias("overlap_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    num_matches = doc_overlaps.select(F.sum(F.size("item_ids"))).first()[0] or 0
    return (
        select_texts(documents)
        .join(
            (
                broadcast(doc_overlaps)
                if num_matches <= MAX_BROADCAST_SEEDS
                else doc_overlaps
            ),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("overlap_words", lit(0)).alias("overlap_words"),
            coalesce("item_ids", array().cast("array<bigint>")).alias("item_ids"),
        )
    )


def _verified_overlaps(
    seeds: DataFrame, known: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    schema = "doc_id bigint, item_id bigint, start int, end int"
    return map_batches(_hits(seeds, known), _verify, schema, overlap=overlap)


def _overlaps_by_window_join(
    seeds: DataFrame, known: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Find the same overlaps as `_verified_overlaps` by joining on window hashes, with one benchmark row per hash."""
    schema = "doc_id bigint, seed bigint, start int, end int"
    items = known.selectExpr(
        "item_id as doc_id", "0 as position", "item_around as around", "needed"
    )
    item_windows = map_batches(
        items, _extract_window_seeds, schema, overlap=overlap, wanted=None
    )
    item_windows = materialize(
        item_windows.groupBy("seed").agg(F.min("doc_id").alias("item_id"))
    )
    doc_windows = materialize(
        map_batches(
            seeds,
            _extract_window_seeds,
            schema,
            overlap=overlap,
            wanted=_build_bloom_filter(item_windows),
        )
    )
    return _hits(doc_windows, item_windows).select("doc_id", "item_id", "start", "end")


def _hits(seeds: DataFrame, known: DataFrame) -> DataFrame:
    if known.count() <= MAX_BROADCAST_SEEDS:
        return seeds.join(broadcast(known), "seed")
    return salted_join(seeds, known, ["seed"], salt_by="doc_id")


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    return aggregate(
        sorted_spans, struct(lit(0).alias("words"), lit(0).alias("end")), merge_span
    )["words"]


def _build_bloom_filter(known: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter in which each seed sets two bits of a 64-bit cell.

    Cells are aggregated on the executors, so no seeds are collected to the driver.
    """
    size = min(known.count() * FILTER_BITS_PER_SEED // 64 + 1, MAX_FILTER_CELLS)
    seed_bits = map_batches(
        known.select("seed"), _bloom_filter_bits, "cell bigint, bits bigint", size=size
    )
    merged = seed_bits.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(size, np.int64)
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return known.sparkSession.sparkContext.broadcast(cells)


def _bloom_filter_bits(batches: Batches, size: int) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            list(_cell_and_bits(batch["seed"].to_numpy(), size)), ["cell", "bits"]
        )


def _cell_and_bits(seeds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return ((seeds >> 32) & 0xFFFFFFFF) * size >> 32, 1 << (seeds & 63) | 1 << (
        seeds >> 6 & 63
    )


def _probe_bloom_filter(seeds: np.ndarray, wanted: Broadcast | None) -> np.ndarray:
    """Return the indices of seeds that pass the Bloom filter `wanted`, or all indices if it is None."""
    if wanted is None:
        return np.arange(len(seeds))
    cells, bits = _cell_and_bits(seeds, len(wanted.value))
    return np.flatnonzero(wanted.value[cells] & bits == bits)


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    try:
        lowercased = pc.utf8_lower(texts.cast(pa.string()))
    except pa.ArrowInvalid:
        lowercased = pc.utf8_lower(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )
    return split_words(lowercased.cast(pa.binary()), WITHOUT_PUNCTUATION)


def _extract_seeds(
    batches: Batches, overlap: OverlapConfig, wanted: Broadcast | None
) -> Batches:
    """Yield seeds with 32-bit hashes of their context words in `around`, using 0 for positions outside the text."""
    for batch in text_batches(batches):
        words = _normalize_words(batch["text"])
        padded = np.pad(words.hashes, (0, overlap.window))
        for mask_idx, mask in enumerate(overlap.masks):
            selected_hashes = (
                padded[offset : offset + len(words.hashes)]
                for offset in _mask_offsets(mask)
            )
            seeds = combine_hashes(selected_hashes, mask_idx).view(np.int64)
            starts = _probe_bloom_filter(seeds, wanted)
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + len(mask) <= words.bounds[rows + 1]
            starts, rows = starts[in_bounds], rows[in_bounds]
            doc_start = words.bounds[rows]
            doc_end = words.bounds[rows + 1]
            context_idx = starts[:, None] + np.arange(-overlap.lead, overlap.window)
            context = np.where(
                (context_idx >= doc_start[:, None]) & (context_idx < doc_end[:, None]),
                padded[context_idx].astype(np.int32) | 1,
                0,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "n_words": (doc_end - doc_start).astype(np.int32),
                    "position": (starts - doc_start).astype(np.int32),
                    "seed": seeds[starts],
                    "around": matrix_to_list_array(context),
                }
            )


def _extract_window_seeds(
    batches: Batches, overlap: OverlapConfig, wanted: Broadcast | None
) -> Batches:
    """Hash each distinct window around the seeds with every full-length mask.

    Benchmark items only use masks of their `needed` length.
    """
    for batch in filter(len, batches):
        context = list_array_to_matrix(batch["around"], overlap.lead + overlap.window)
        rows, offsets = np.divmod(
            np.arange(len(batch) * (overlap.lead + 1)), overlap.lead + 1
        )
        starts = batch["position"].to_numpy()[rows] - overlap.lead + offsets
        windows = context[rows[:, None], offsets[:, None] + np.arange(overlap.window)]
        _, unique_idx = np.unique(
            np.column_stack([batch["doc_id"].take(rows), starts, windows]), True, axis=0
        )
        rows = rows[unique_idx]
        starts = starts[unique_idx]
        word_hashes = mix64(windows[unique_idx].T.astype(np.uint64))
        valid_lengths = np.logical_and.accumulate(word_hashes != 0).sum(axis=0)
        for mask_idx, mask in enumerate(overlap.full_masks):
            eligible = valid_lengths >= len(mask)
            if "needed" in batch.column_names:
                eligible &= batch["needed"].to_numpy()[rows] == len(mask)
            seeds = combine_hashes(word_hashes[_mask_offsets(mask)], mask_idx).view(
                np.int64
            )
            selected_idx = np.flatnonzero(eligible)[
                _probe_bloom_filter(seeds[eligible], wanted)
            ]
            start = starts[selected_idx].astype(np.int32)
            columns = [
                batch["doc_id"].take(rows[selected_idx]),
                seeds[selected_idx],
                start,
                start + len(mask),
            ]
            yield pa.record_batch(columns, ["doc_id", "seed", "start", "end"])


def _verify(batches: Batches, overlap: OverlapConfig) -> Batches:
    width = overlap.lead + overlap.window
    offsets = np.arange(overlap.lead + 1)
    for batch in batches:
        doc_context, item_context = (
            list_array_to_matrix(batch[column], width)
            for column in ("around", "item_around")
        )
        required_words = batch["needed"].to_numpy()[:, None]
        both_present = (doc_context != 0) & (item_context != 0)
        max_mismatches = np.where(
            required_words == overlap.window, overlap.substitutions, 0
        )
        in_bounds = (
            _window_sums(both_present, offsets, required_words) == required_words
        )
        is_match = in_bounds & (
            _window_sums(doc_context != item_context, offsets, required_words)
            <= max_mismatches
        )
        context_start = batch["position"].to_numpy() - overlap.lead
        start = context_start + is_match.argmax(axis=1)
        end = (
            context_start
            + overlap.lead
            - is_match[:, ::-1].argmax(axis=1)
            + required_words[:, 0]
        )
        columns = [
            batch["doc_id"],
            batch["item_id"],
            start.astype(np.int32),
            end.astype(np.int32),
        ]
        yield pa.record_batch(columns, ["doc_id", "item_id", "start", "end"]).filter(
            is_match.any(axis=1)
        )


def _window_sums(
    flags: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    prefix_sums = np.pad(flags.cumsum(axis=1), ((0, 0), (1, 0)))
    return (
        np.take_along_axis(prefix_sums, offsets + lengths, axis=1)
        - prefix_sums[:, offsets]
    )
