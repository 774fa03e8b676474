"""Count tables keyed by 64-bit hashes, encoded as compressed blocks for shuffling or sorted arrays for memory mapping.

Tables are sharded into equal hash ranges, so shards are balanced regardless of the data. In a stored shard, a
directory indexes the leading bits of the sorted hashes, so only the following bits are stored. Counts are
dictionary-encoded, since few distinct combinations occur.
"""

import uuid
from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from placeflow.llm.batches import sizes_to_offsets, resolve_filesystem, run_starts
from placeflow.llm.words import combine_hashes

BLOCK_SCHEMA = "shard int, size int, planes array<array<binary>>"
ROWS_PER_SLOT = 16


class Counts(NamedTuple):
    """Columnar count table keyed by `keys`. `labels` columns are constant per key; `counts` columns are additive."""

    keys: np.ndarray
    labels: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def joined(cls, tables: Iterable[Self]) -> Self:
        keys, labels, counts = zip(*tables)
        labels, counts = (
            [np.concatenate(column) for column in zip(*group)]
            for group in (labels, counts)
        )
        return cls(np.concatenate(keys), labels, counts)

    def summed(self) -> Self:
        """Sum the counts by key, returning one row per key in sorted order."""
        order, starts = _sorted_runs(self.keys)
        unique_idx = order[starts]
        counts = [_run_sums(column, order, starts) for column in self.counts]
        return type(self)(
            self.keys[unique_idx],
            [column[unique_idx] for column in self.labels],
            counts,
        )

    def blocks(self, shards: int) -> pa.RecordBatch:
        """Encode the output of `summed` as one block per shard. Keys are omitted, as they derive from the labels.

        Each block is sorted by its first label column, which is delta-encoded. Compressing each byte plane of a column
        separately then reduces the size to a few bytes per row.
        """
        rows = []
        for shard, start, end in _shard_ranges(self.keys, shards):
            order = start + np.argsort(self.labels[0][start:end])
            sort_column, *other_columns = (
                column[order] for column in self.labels + self.counts
            )
            deltas = np.diff(sort_column, prepend=sort_column.dtype.type(0))
            rows.append(
                (
                    shard,
                    end - start,
                    [
                        _encode_byte_planes(column)
                        for column in (deltas, *other_columns)
                    ],
                )
            )
        dtypes = (pa.int32(), pa.int32(), pa.list_(pa.list_(pa.binary())))
        columns = [
            pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(dtypes)
        ]
        return pa.record_batch(columns, ["shard", "size", "planes"])


class Layout(NamedTuple):
    """Count table schema: the number of label and count columns, and the function that derives keys from labels."""

    labels: int
    counts: int
    keys_of: Callable[[list[np.ndarray]], np.ndarray]

    def unpacked(self, size: int, planes: list[list[bytes]]) -> Counts:
        """Decode one compressed block into a count table."""
        deltas, *columns = (
            _decode_byte_planes(size, encoded)
            for encoded in planes or [[]] * (self.labels + self.counts)
        )
        labels = [
            downcast(np.cumsum(deltas, dtype=np.uint64)),
            *columns[: self.labels - 1],
        ]
        return Counts(self.keys_of(labels), labels, columns[self.labels - 1 :])


def downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def write_shard(
    folder: str,
    shard: int,
    shards: int,
    keys: np.ndarray,
    columns: list[np.ndarray],
    kept_bits: int,
) -> None:
    """Write distinct keys and their columns to an Arrow file. The write is atomic and idempotent.

    With `kept_bits=64`, lookups are exact. With 32, about 1 in 300 million matches the wrong key, at any table size.
    """
    slot_bits = (len(keys) // ROWS_PER_SLOT).bit_length()
    order = np.argsort(keys * np.uint64(shards), kind="stable")
    slots, remainders = _split_keys(
        keys[order], shards, slot_bits, np.dtype(f"u{kept_bits // 8}")
    )
    row_hashes = combine_hashes(column.astype(np.uint64) for column in columns)
    unique_idx, codes = _unique_with_inverse(row_hashes)
    directory = downcast(sizes_to_offsets(np.bincount(slots, minlength=1 << slot_bits)))
    arrays = {
        "directory": directory,
        "remainders": remainders,
        "codes": downcast(codes[order]),
    }
    arrays |= {f"column{i}": column[unique_idx] for i, column in enumerate(columns)}
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )

    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    fs.move(temp_path, f"{path}/{shard}.arrow")


class MappedShard:
    """A memory-mapped shard. Workers on the same machine share its pages."""

    def __init__(self, folder: str, shard: int):
        batch = pa.ipc.open_file(pa.memory_map(f"{folder}/{shard}.arrow")).get_batch(0)
        arrays = [column.values.to_numpy() for column in batch.columns]
        self.directory, self.remainders, self.codes, *self.columns = arrays

    def find(self, keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dictionary codes of the keys found, using a vectorized binary search within slots."""
        if not len(self.codes):
            return np.empty((2, 0), np.int64)
        slots, targets = _split_keys(
            keys,
            shards,
            (len(self.directory) - 1).bit_length() - 1,
            self.remainders.dtype,
        )
        low = self.directory[slots].astype(np.int64)
        high = self.directory[slots + 1].astype(np.int64) - 1
        positions = np.minimum(low, high)
        for bit in reversed(range(int((high - positions).max()).bit_length())):
            probes = np.minimum(positions + (1 << bit), high)
            positions = np.where(self.remainders[probes] <= targets, probes, positions)
        matched_idx = np.flatnonzero(
            (self.remainders[positions] == targets) & (low <= high)
        )
        return matched_idx, self.codes[positions[matched_idx]]


class MappedTable:
    """A sharded table in a mounted directory. Each shard is memory-mapped on first access."""

    def __init__(self, folder: str, shards: int, width: int):
        self.folder = folder
        self.shards = shards
        self.width = width
        self._mapped: dict[int, MappedShard] = {}

    def shard(self, shard_id: int) -> MappedShard:
        if shard_id not in self._mapped:
            self._mapped[shard_id] = MappedShard(self.folder, shard_id)
        return self._mapped[shard_id]

    def look_up(self, keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the first `width` columns for the distinct keys (0 if missing) and each input key's row index."""
        unique_idx, inverse = _unique_with_inverse(keys)
        unique_keys = keys[unique_idx]
        results = [np.zeros(len(unique_keys), np.int64) for _ in range(self.width)]
        for shard_id, start, end in _shard_ranges(unique_keys, self.shards):
            matched_idx, codes = self.shard(shard_id).find(
                unique_keys[start:end], self.shards
            )
            for result, column in zip(results, self.shard(shard_id).columns):
                result[start + matched_idx] = column[codes]
        return results, inverse


def _sorted_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes and the start offset of each run of equal hashes in that order.

    `np.sort` is several times faster than `np.argsort`, so each index is packed into the low bits of its hash. A second
    sort fixes the order in the rare case that hashes differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, run_starts(sorted_hashes)


def _run_sums(column: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    if not column.any():
        return np.zeros(len(starts), np.uint8)
    prefix_sums = sizes_to_offsets(column[order])
    return downcast(np.diff(prefix_sums[starts], append=prefix_sums[-1]))


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash, in ascending hash order, and the inverse indices as in `np.unique`."""
    order, starts = _sorted_runs(hashes)
    boundary_flags = np.zeros(len(hashes), np.int64)
    inverse = np.empty(len(hashes), np.int64)
    boundary_flags[starts[1:]] = 1
    inverse[order] = np.cumsum(boundary_flags, out=boundary_flags)
    return order[starts], inverse


def _split_keys(
    keys: np.ndarray, shards: int, slot_bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each key's position in its shard's range into a slot (leading bits) and a remainder sized to `dtype`."""
    positions = keys * np.uint64(shards)
    slots = positions >> np.uint64(32) >> np.uint64(32 - slot_bits)
    return slots.view(np.int64), (
        positions << np.uint64(slot_bits) >> np.uint64(64 - 8 * dtype.itemsize)
    ).astype(dtype)


def _shard_ranges(sorted_keys: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    shard_ids = (sorted_keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    return [
        (int(shard_ids[start]), start, end)
        for start, end in pairwise([*run_starts(shard_ids).tolist(), len(shard_ids)])
    ]


def _encode_byte_planes(values: np.ndarray) -> list[bytes]:
    num_planes = (int(values.max()).bit_length() + 7) // 8
    byte_matrix = (
        values.astype(values.dtype.newbyteorder("<"), copy=False)
        .view(np.uint8)
        .reshape(len(values), -1)
    )
    return [
        pa.compress(byte_matrix[:, i].tobytes(), "zstd", asbytes=True)
        for i in range(num_planes)
    ]


def _decode_byte_planes(size: int, planes: list[bytes]) -> np.ndarray:
    itemsize = 1 << (max(len(planes), 1) - 1).bit_length()
    byte_matrix = np.zeros((size, itemsize), np.uint8)
    for i, plane in enumerate(planes):
        byte_matrix[:, i] = np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8)
    return byte_matrix.view(f"<u{itemsize}")[:, 0]
