"""Prefix-free parsing and suffix array construction.

A rolling hash marks some 8-byte strings as triggers, and a phrase runs from one trigger to the end
of the next. Phrase suffixes longer than a trigger form a prefix-free set, so two text suffixes can
be compared by the remainder of their current phrases, with ties broken by the sequences of phrases
that follow (Boucher et al., "Prefix-free parsing for building big BWTs", 2019). Only the suffixes
of distinct phrases need sorting, and repetitive text has few distinct phrases.
"""

from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import common_prefix_length

TRIGGER_BYTES = 8

_MEAN_PHRASE_BYTES = 128
_TRIGGER_HASH_THRESHOLD = 2**32 // _MEAN_PHRASE_BYTES
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_rolling_hashes(text: bytes) -> np.ndarray:
    """Return a 32-bit hash of the ``TRIGGER_BYTES`` bytes starting at each position.

    The base-256 rolling polynomial of eight bytes equals those bytes read as a 64-bit integer, so
    an overlapping strided view hashes all positions in one vectorised pass.
    """
    polynomials = np.ndarray(len(text) - TRIGGER_BYTES + 1, "<u8", text, strides=(1,))
    return (polynomials ^ _HASH_MULTIPLIER) * _HASH_MULTIPLIER >> 32


def parse_phrases(text: bytes) -> list[bytes]:
    """Split the text into phrases, each overlapping the next by one trigger."""
    starts = [
        0,
        *(
            np.flatnonzero(compute_rolling_hashes(text)[1:] < _TRIGGER_HASH_THRESHOLD)
            + 1
        ).tolist(),
    ]
    return [text[start : end + TRIGGER_BYTES] for start, end in pairwise(starts)] + [
        text[starts[-1] :]
    ]


def find_anchors(text: bytes, length: int) -> np.ndarray:
    """Return a content-defined anchor position for each window of ``length`` bytes.

    The anchor is the trigger that ends the window's first phrase, or the position of the window's
    minimum hash if that phrase extends past the window.
    """
    hashes = compute_rolling_hashes(text)[1:]
    hashes[hashes < _TRIGGER_HASH_THRESHOLD] = 0
    minima = hashes << 32 | np.arange(1, len(hashes) + 1, dtype=np.uint64)
    width = 1
    while step := min(width, length - TRIGGER_BYTES - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def build_window_suffix_array(
    texts: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a suffix array over all windows of ``length`` bytes in the texts.

    Returns the text indices and offsets in sorted order, plus a mask marking whether each window
    (except the last) equals the next. All windows of a text must start within its first phrase.
    """
    phrases_by_text = [parse_phrases(text) for text in texts]
    dictionary = sorted(set(chain.from_iterable(phrases_by_text)))
    rank_by_phrase = {phrase: rank for rank, phrase in enumerate(dictionary)}
    parses = [
        [rank_by_phrase[phrase] for phrase in phrases] for phrases in phrases_by_text
    ]

    n_windows = np.array([len(text) - length + 1 for text in texts])
    text_ids = np.repeat(np.arange(len(texts)), n_windows)
    offsets = np.arange(len(text_ids)) - (np.cumsum(n_windows) - n_windows)[text_ids]
    first_phrase_ids = np.array([ranks[0] for ranks in parses])

    phrase_offsets, suffix_ranks = _rank_dictionary_suffixes(
        dictionary, first_phrase_ids, n_windows, length
    )
    dictionary_ranks = suffix_ranks[
        phrase_offsets[first_phrase_ids][text_ids] + offsets
    ]
    parse_suffix_array = sorted(range(len(texts)), key=lambda i: parses[i][1:])
    parse_ranks = np.argsort(parse_suffix_array)[text_ids]
    order = np.argsort(dictionary_ranks * len(texts) + parse_ranks)
    text_ids = text_ids[order]
    offsets = offsets[order]
    dictionary_ranks = dictionary_ranks[order]

    first_phrase_sizes = np.array([len(phrases[0]) for phrases in phrases_by_text])
    tails = [text[size:] for text, size in zip(texts, first_phrase_sizes.tolist())]
    equals_next = dictionary_ranks[:-1] == dictionary_ranks[1:]
    ties = np.flatnonzero(equals_next)
    tail_lcp = _common_prefix_lengths(tails, text_ids[ties], text_ids[ties + 1])
    equals_next[ties] = (
        first_phrase_sizes[text_ids[ties]] - offsets[ties] + tail_lcp >= length
    )
    return text_ids, offsets, equals_next


def _rank_dictionary_suffixes(
    dictionary: Sequence[bytes],
    first_phrase_ids: np.ndarray,
    n_windows: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rank the phrase suffixes at which windows start, by their first ``length`` bytes.

    Returns each phrase's offset into the rank array, and the rank array itself.
    """
    suffix_counts = np.zeros(len(dictionary), np.int64)
    np.maximum.at(suffix_counts, first_phrase_ids, n_windows)
    suffixes = (
        phrase[start : start + length]
        for phrase, n_suffixes in zip(dictionary, suffix_counts.tolist())
        for start in range(n_suffixes)
    )
    ranks = pc.rank(pa.array(suffixes, pa.large_binary()), tiebreaker="dense")
    return np.cumsum(suffix_counts) - suffix_counts, ranks.to_numpy().astype(np.int64)


def _common_prefix_lengths(
    texts: Sequence[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of text indices.

    Most pairs are duplicates, so each distinct pair is computed only once.
    """
    unique_pairs, inverse = np.unique(left * len(texts) + right, return_inverse=True)
    index_pairs = (divmod(pair, len(texts)) for pair in unique_pairs.tolist())
    return np.array(
        [common_prefix_length(texts[i], texts[j]) for i, j in index_pairs], np.int64
    )[inverse]
