"""Parity sketches of shingle sets, with the bounds needed for an exact similarity join.

Each shingle's hash selects one bucket of a sketch and is XOR-ed into it. Shingles that two sets
share cancel out, so the number of buckets in which their sketches differ, the Hamming distance, is
at most the size of their symmetric difference. Buckets come in two widths: 64-bit *blocks* are
selective enough to be join keys, and single bits are small enough to compare many sketches at once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.words import EncodedWords

# The constants of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose word shingle sets have a Jaccard index of at least ``percent``.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle; a
    text without words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100."
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingle set of a text."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*(words[start:] for start in range(width)), strict=False))

    def of(self, left: set, right: set) -> float | None:
        """Return the Jaccard index of two sets, or None if they do not meet the threshold."""
        overlap = len(left & right)
        union = len(left) + len(right) - overlap
        return (
            overlap / union
            if overlap and 100 * overlap >= self.percent * union
            else None
        )

    def max_difference(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def max_distance(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return a tighter bound than :meth:`max_difference` for candidates of known size."""
        return (size + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        window_hashes = _hash_windows(hashes, self.shingle_words)
        for start, stop in words.spans():
            if stop - start >= self.shingle_words:
                sorted_hashes = np.sort(
                    window_hashes[start : stop - self.shingle_words + 1]
                )
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
            else:
                yield _hash_windows(hashes[start:stop], max(stop - start, 1))

    def banded_sketches(self, hashes: np.ndarray) -> Iterator["BlockSketch"]:
        """Yield a sketch for the set's own size band and each lower band that could hold a match.

        Band ``b`` covers sizes with bit length ``b``. Two sets are joined in the smaller's band.
        """
        size = len(hashes)
        min_match_size = -(-size * self.percent // 100)
        for band in range(max(min_match_size.bit_length(), 1), size.bit_length() + 1):
            max_size = (1 << band) - 1
            # Allocate 50% more blocks than can differ, so that frequent keys can be skipped.
            n_blocks = self.max_difference(max_size) * 3 // 2 + 1
            buckets = _bucket_indices(hashes, n_blocks)
            keys = _mix64(np.arange(n_blocks, dtype=np.uint64) + np.uint64(band << 48))
            np.bitwise_xor.at(keys, buckets, hashes)
            prefix_len = self.max_difference(min(size, max_size)) + 1
            yield BlockSketch(
                band,
                keys.view(np.int64),
                np.bincount(buckets, None, n_blocks),
                prefix_len,
            )


@dataclass(frozen=True)
class BlockSketch:
    """A set's sketch of 64-bit blocks in one size band.

    By the pigeonhole principle, a matching set agrees on at least one of any ``needed`` blocks. If
    all sets rank blocks by the same rule, the first ``needed`` of each suffice (prefix filtering).
    """

    band: int
    keys: np.ndarray
    """Each block's value, salted with its band and index."""
    loads: np.ndarray
    """The number of shingles in each block."""
    needed: int

    def fullest(self) -> np.ndarray:
        """Return the top ``needed`` keys by shingle count, breaking ties by block index."""
        return self._ranked()[: self.needed]

    def occupied(self) -> np.ndarray:
        """Return the keys of non-empty blocks, padded to ``needed`` with the first empty ones."""
        return self._ranked()[: max(self.needed, np.count_nonzero(self.loads))]

    def _ranked(self) -> np.ndarray:
        return self.keys[np.argsort(-self.loads, kind="stable")]


def build_parity_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of 64-bit words per set, flipping one bit for each shingle."""
    n_words = max(map(len, hash_sets)) * _BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros((len(hash_sets), n_words), np.uint64)
    for sketch, hashes in zip(sketches, hash_sets, strict=True):
        np.bitwise_xor.at(
            sketch,
            _bucket_indices(hashes, n_words),
            np.uint64(1) << (hashes & np.uint64(63)),
        )
    return sketches


def hamming_distances(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each row of ``candidates``."""
    return np.bitwise_count(candidates ^ sketch).sum(axis=1, dtype=np.int64)


def _bucket_indices(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for start in range(width):
        combined = combined * _SPLITMIX_GAMMA + hashes[start : start + n_windows]
    return _mix64(combined)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))
