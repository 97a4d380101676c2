"""Shingle sets and their parity sketches.

A sketch XORs each shingle of a set into one position. Shingles shared by two sets cancel out, so
the number of positions where their sketches differ is at most the size of their symmetric
difference. In a *bit sketch*, each shingle flips one of 2,048 bits. In a *segment sketch*, its full
hash is XORed into one of many 64-bit segments, each of which can serve as a join key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import hash_texts, split_words

_SKETCH_BITS = 2048

_FIRST_BAND_UPPER_BOUND = 8
# Wider bands oversize the sketches of small sets; narrower ones put more sets into two bands.
_BAND_GROWTH = 1.6


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``shingle_words``) and minimum Jaccard similarity (``percent``) to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must lie in 1 to 100"
            )

    def allowance(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> list[int]:
        """Return the upper bounds of the size bands where a set can match, its own band last.

        Two sets are compared in the band of the smaller one.
        """
        upper_bounds = [_FIRST_BAND_UPPER_BOUND]
        while upper_bounds[-1] < size:
            upper_bounds.append(int(upper_bounds[-1] * _BAND_GROWTH))
        return [bound for bound in upper_bounds if 100 * bound >= self.percent * size]


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text shorter than ``shingle_words`` has a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_texts(words.vocabulary)[words.codes]
    shingles = _hash_ngrams(word_hashes, shingle_words)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        else:
            yield _hash_ngrams(word_hashes[start:stop], max(stop - start, 1))


def compute_segment_sketch(shingles: np.ndarray, n_segments: int) -> np.ndarray:
    """Return the XOR of the shingles in each segment, or 0 for an empty segment."""
    sketch = np.zeros(n_segments, np.uint64)
    np.bitwise_xor.at(
        sketch, (shingles % np.uint64(n_segments)).view(np.int64), shingles
    )
    return sketch


def compute_segment_keys(sketch: np.ndarray, band: int) -> np.ndarray:
    """Return join keys that match when segments have the same band, position and value."""
    positions = np.arange(len(sketch), dtype=np.uint64) + np.uint64(band << 32)
    return (sketch ^ _splitmix64(positions)).view(np.int64)


def compute_bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Return the parity of the shingle count at each bit, packed into 64-bit words."""
    counts = np.bincount(
        (shingles >> 32).view(np.int64) % _SKETCH_BITS, minlength=_SKETCH_BITS
    )
    return np.packbits(counts % 2).view(np.int64)


def _hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive word hashes."""
    ngram_hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngram_hashes = _splitmix64(
            ngram_hashes + word_hashes[offset : offset + len(ngram_hashes)]
        )
    return ngram_hashes


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with good avalanche behavior."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
