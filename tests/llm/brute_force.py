"""Brute-force reference implementations used to verify the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def repeated_spans(texts, length):
    """Return each text's maximal byte ranges covered by ``length``-byte repeats in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    windows_by_text = [
        [text[i : i + length] for i in range(len(text) - length + 1)]
        for text in encoded
    ]
    window_counts = Counter(window for windows in windows_by_text for window in windows)
    result = []
    for windows in windows_by_text:
        spans = []
        for start in (
            i for i, window in enumerate(windows) if window_counts[window] > 1
        ):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        result.append(spans)
    return result


def shingles(text, size=5):
    """Return the set of ``size``-word shingles; a shorter, non-empty text is a single shingle."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def links(shingle_sets, percent=80):
    """Return the index pairs of sets whose Jaccard similarity meets the ``percent`` threshold."""
    inverted_index = defaultdict(list)
    for set_idx, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(set_idx)
    intersection_sizes = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    return [
        (left, right)
        for (left, right), n_shared in intersection_sizes.items()
        if 100 * n_shared
        >= percent * (len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared)
    ]


def find_connected_components(shingle_sets, percent=80):
    """Label each set with the lowest index in its connected component of the similarity graph."""
    roots = list(range(len(shingle_sets)))
    for left, right in links(shingle_sets, percent):
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def overlaps(text, items, window_size=13, max_substitutions=2, min_words=7):
    """Return the text's maximal word ranges covered by n-grams that fuzzy-match part of an item."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    covered = [False] * len(words)
    for item_words in (re.findall(r"[^\W_]+", (item or "").lower()) for item in items):
        size, max_mismatches = (
            (window_size, max_substitutions)
            if len(item_words) >= window_size
            else (len(item_words), 0)
        )
        for text_start in range(len(words) - size + 1) if size >= min_words else ():
            for item_start in range(len(item_words) - size + 1):
                pairs = zip(
                    words[text_start : text_start + size], item_words[item_start:]
                )
                if sum(left != right for left, right in pairs) <= max_mismatches:
                    covered[text_start : text_start + size] = [True] * size
    runs = (
        list(run)
        for is_covered, run in groupby(range(len(words)), covered.__getitem__)
        if is_covered
    )
    return [(run[0], run[-1] + 1) for run in runs]


def find_well_formed_pii(text):
    """Return ``(kind, start, end)`` for each well-formed email, IP, card and phone number."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(number - 9 * (number > 9) for number in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda ip: max(map(float, ip.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda number: 13 <= len(extract_digits(number)) <= 19
            and passes_luhn(number),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda number: 9 <= len(extract_digits(number)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
