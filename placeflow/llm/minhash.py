"""Shingling and MinHash signatures using one-permutation hashing with optimal densification.

See Li, Owen and Zhang (2012) and Shrivastava (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from placeflow.llm.words import combine_hashes, mix64, split_words


@dataclass(frozen=True)
class MinHash:
    """MinHash with banded locality-sensitive hashing (LSH).

    Sets with Jaccard similarity s collide in at least one band with probability 1 - (1 - s^rows)^bands. With the
    defaults, this is 0.999998 at s = 0.75.
    """

    shingle_words: int = 5
    bands: int = 48
    rows: int = 5

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. Non-empty text shorter than a shingle counts as one."""
        words = split_words(texts)
        width = self.shingle_words
        padded = np.pad(words.hashes, (0, width))
        shingles = combine_hashes(
            padded[shift : shift + len(words.hashes)] for shift in range(width)
        )
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                doc_shingles = np.sort(shingles[start : end - width + 1])
                yield doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]
            else:
                yield (
                    combine_hashes(words.hashes[start:end, None])
                    if end > start
                    else shingles[:0]
                )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each bin for a non-empty shingle set.

        An empty bin copies the first non-empty bin in its probe sequence. All sets use the same probe sequences.
        """
        bin_starts = np.searchsorted(shingles, self._bin_floors)
        is_filled = bin_starts < np.concatenate([bin_starts[1:], [len(shingles)]])
        empty_bins = np.flatnonzero(~is_filled)
        probe_indices = is_filled.take(self._probes[empty_bins]).argmax(axis=1)
        bin_starts[empty_bins] = bin_starts[self._probes[empty_bins, probe_indices]]
        return shingles[bin_starts]

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each signature."""
        by_row = signatures.reshape(-1, self.bands, self.rows).transpose(2, 0, 1)
        return combine_hashes([*by_row, np.arange(self.bands, dtype=np.uint64)]).view(
            np.int64
        )

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    @cached_property
    def _bin_floors(self) -> np.ndarray:
        return np.array(
            [(bin_index << 64) // self.bins for bin_index in range(self.bins)],
            np.uint64,
        )

    @cached_property
    def _probes(self) -> np.ndarray:
        """The probe sequence for each bin: an independent random permutation of all bins."""
        sort_keys = mix64(np.arange(1, self.bins**2 + 1, dtype=np.uint64))
        return np.argsort(sort_keys.reshape(self.bins, self.bins), axis=1)
