"""Word shingling and segment partitioning for the Jaccard similarity join."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, least
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import splitmix64

# One in every _SPARE segments is redundant, giving each text some choice of which to probe.
_SPARE = 8


@dataclass(frozen=True)
class Similarity:
    """The shingle size (``words``) and minimum Jaccard similarity (``percent``) for a match.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size yields a single shingle, and one with no words yields none.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} needs at least one word, and 1 to 100 percent")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*[words[offset:] for offset in range(min(self.words, len(words)))])
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the 64-bit hashes of the distinct shingles, in ascending order."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        rolling_hashes = word_hashes
        for offset in range(1, min(self.words, len(word_hashes))):
            rolling_hashes = (
                rolling_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
                + word_hashes[offset:]
            )
        sorted_hashes = np.sort(splitmix64(rolling_hashes))
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def bands(self, size: int) -> Iterator[int]:
        """Yield the size bands in which a set can have a match, identified by segment count.

        A pair is compared in the band of its smaller set, whose segment count exceeds the maximum
        number of differences allowed between them.
        """
        min_match_size = -(-size * self.percent // 100)
        band = 1
        while band - band // _SPARE <= self._max_differences(min_match_size):
            band *= 2
        yield band
        while band - band // _SPARE <= self._max_differences(size):
            band *= 2
            yield band

    def differences_to_rule_out(self, size: Column, band: Column) -> Column:
        """Return the number of differences needed to prune a candidate pair in ``band``."""
        max_differences = floor(size * (100 - self.percent) / self.percent)
        return least(max_differences + 1, band - floor(band / _SPARE))

    def _max_differences(self, size: int) -> int:
        return size * (100 - self.percent) // self.percent


def partition_into_segments(
    hashes: np.ndarray, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index of each hash and the signature of each segment's subset.

    A signature is the sum of the subset's hashes plus a salt derived from the band and segment, so
    a shingle can be deleted by subtracting its hash.
    """
    segments = ((hashes >> 32) * np.uint64(band) >> 32).astype(np.intp)
    signatures = splitmix64(np.arange(band, 2 * band, dtype=np.uint64))
    np.add.at(signatures, segments, hashes)
    return segments, signatures.view(np.int64)
