"""Vectorised steps on the Arrow batches of texts that a task receives."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

# Working arrays take some twenty times the room of the text that they describe.
_TEXT_BYTES_PER_STEP = 2 << 20


class TokenizedBatch(NamedTuple):
    """The words of a batch of texts, in reading order, as ``codes`` into a ``vocabulary``.

    ``rows`` names the text of each word; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """The same rows in batches of a few megabytes of ``text``, or of one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, stop in split_ranges_by_size(sizes, _TEXT_BYTES_PER_STEP):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(sizes: np.ndarray, target: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose ``sizes`` add up to at most ``target`` plus one item."""
    steps = np.cumsum(sizes, dtype=np.int64) // target
    return pairwise([*np.flatnonzero(np.diff(steps, prepend=-1)).tolist(), len(sizes)])


def rebatch_by_group(batches: Batches, column: str, n_rows: int) -> Batches:
    """Regroup rows that are sorted by a column into small batches that split none of its groups."""
    rest = []
    for batch in batches:
        pending = pa.concat_batches([*rest, batch])
        done = 0
        groups = pending[column].to_numpy()
        for border in (np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist():
            if border - done >= n_rows:
                yield pending.slice(done, border - done)
                done = border
        rest = [pending.slice(done)]
    yield from (batch for batch in rest if len(batch))


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Cut texts at ASCII white space: the space and the characters from tab to carriage return."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pieces.flatten(), "")
    words = pieces.flatten().filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    return TokenizedBatch(
        words.dictionary, words.indices.to_numpy().astype(np.int64), rows, bounds
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Each text in UTF-8."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text, the same on every machine."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(texts)), np.uint64, len(texts)
    )


def compute_repeat_distances(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many words back each word last stood in its text; 0 for its first occurrence."""
    order = np.sort(codes << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    earlier, later = order[:-1], order[1:]
    repeats = (codes[earlier] == codes[later]) & (rows[earlier] == rows[later])
    distances = np.zeros(len(codes), np.int64)
    distances[later] = (later - earlier) * repeats
    return distances


def common_prefix_length(left: bytes, right: bytes) -> int:
    """The number of leading bytes on which two strings agree."""
    size = min(len(left), len(right))
    differing = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (differing.bit_length() + 7) // 8
