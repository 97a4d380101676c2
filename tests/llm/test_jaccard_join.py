"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jaccard_join, sketch_tiles, unshared_segments
from tallyhouse.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.parity_sketch import (
    SimilarityConfig,
    compute_bit_sketch,
    compute_segment_sketch,
    compute_shingle_sets,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_words,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
)
from tests.support import collect_rows, values


def make_edge_case_texts():
    """Build near-threshold pairs in many size bands, chains, boilerplate and a large cluster."""
    rng = random.Random(2)
    texts = ["a b", "A\tB", "a  b c", "É", "é", "x " * 9, "x " * 5, "x " * 4]
    for size in range(4, 130, 4):
        for extra in (0, 1):
            words = generate_text(
                f"{size} {extra}", size + 4 + size // 4 + extra
            ).split()
            texts += [" ".join(words), " ".join(words[: size + 4])]
    chain = generate_text("chain", 400).split()
    texts += [
        " ".join(chain[start : start + 100]) for start in [*range(0, 200, 10), 215, 225]
    ]
    texts += [
        f"{generate_text('boilerplate', 80)} {generate_text(i, rng.randrange(8, 40))}"
        for i in range(60)
    ]
    original = generate_text("crowd", 150)
    return texts + [
        replace_words(original, *rng.sample(range(150), i % 7)) for i in range(90)
    ]


def test_sketches_never_overestimate_symmetric_difference():
    texts = make_edge_case_texts()
    shingle_sets = list(compute_shingle_sets(pa.array(texts), 5))
    assert list(map(len, shingle_sets)) == [
        len(brute_force.shingles(text)) for text in texts
    ]
    for left, right in zip(shingle_sets, shingle_sets[1:]):
        difference = len(np.setxor1d(left, right))
        differing_bits = (compute_bit_sketch(left) ^ compute_bit_sketch(right)).view(
            np.uint64
        )
        assert np.bitwise_count(differing_bits).sum() <= difference
        assert (
            compute_segment_sketch(left, 40) != compute_segment_sketch(right, 40)
        ).sum() <= difference


@pytest.mark.parametrize(
    "similarity, cramped",
    [(SimilarityConfig(), False), (SimilarityConfig(3, 85), True)],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, similarity, cramped
):
    if cramped:
        monkeypatch.setattr(sketch_tiles, "_TILE_SIDE", 8)
        monkeypatch.setattr(unshared_segments, "_SEGMENTS_PER_SORT", 1000)
        monkeypatch.setattr(jaccard_join, "_COMPARISONS_PER_ROUND", 1)
        monkeypatch.setattr(jaccard_join, "_CROWD", 0.25)
    texts = make_edge_case_texts()
    shingle_sets = [
        brute_force.shingles(text, similarity.shingle_words) for text in texts
    ]
    roots = brute_force.find_connected_components(shingle_sets, similarity.percent)
    result = find_near_duplicates(make_numbered_documents_df(spark, texts), similarity)
    assert values(result.members, *result.members.columns[:5]) == [
        (i, len(shingle_sets[i]), root, roots.count(root), i == root)
        for i, root in enumerate(roots)
    ]
    assert min(values(result.links, "jaccard")) >= similarity.percent / 100


def test_all_links_returns_every_edge_between_distinct_sets(spark):
    texts = make_edge_case_texts()
    result = find_near_duplicates(
        make_numbered_documents_df(spark, texts), all_links=True
    )
    set_id_by_doc = dict(values(result.members, "doc_id", "set_id"))
    pairs = brute_force.links([brute_force.shingles(text) for text in texts])
    expected = {frozenset(map(set_id_by_doc.get, pair)) for pair in pairs}
    edges = [frozenset(edge) for edge in values(result.links, "set_id", "peer_set_id")]
    assert Counter(edges) == Counter(edge for edge in expected if len(edge) == 2)


def test_edge_count_stays_linear_for_large_near_duplicate_cluster(spark):
    original = generate_text("popular", 200)
    texts = [replace_words(original, i % 200, i // 200 + 50) for i in range(1000)]
    result = find_near_duplicates(make_numbered_documents_df(spark, texts))
    assert set(values(result.members, "component_id")) == {0}
    assert result.links.count() < 3000


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, replace_words(LONG_TEXT, 30_000)),
        (8, replace_words(generate_text("no id", 120), 0)),
    ]
    docs = make_documents_df(spark, rows)
    assert values(
        find_near_duplicates(docs).members, "doc_id", "component_id", "kept"
    ) == [
        (-906, -906, True),
        (7, -906, False),
        (8, 8, True),
        *((doc_id, doc_id, True) for doc_id in (901, 902, 903, 904, 904, 905, 905)),
        (None, 8, False),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [-906, 8, 901, 902, 903, 904, 905, 905]


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_table_and_null_text(spark, texts):
    result = find_near_duplicates(make_numbered_documents_df(spark, texts))
    assert len(collect_rows(result.members)) == len(texts) and result.links.isEmpty()


@pytest.mark.parametrize("side, most_rows", [(64, 40), (16, 200)])
def test_tiles_cover_each_probe_member_pair_once_without_duplicate_rows(
    spark, monkeypatch, side, most_rows
):
    monkeypatch.setattr(sketch_tiles, "_TILE_SIDE", side)
    members = spark.range(40).selectExpr(
        *(f"id AS {name}" for name in sketch_tiles.MEMBER_COLUMNS),
        *("7L AS bucket", "40L AS size", "true AS probes", "40L AS n_probes"),
    )
    rows = collect_rows(sketch_tiles._partition_into_tiles(members, 1600))
    assert len(rows) <= most_rows
    pair_counts = Counter(
        (probe["node"], member["node"])
        for probe in rows
        for member in rows
        if probe["tile"] == member["tile"] and probe["is_probe"] and member["is_member"]
    )
    assert pair_counts == Counter(
        (left, right) for left in range(40) for right in range(40)
    )


def test_skewed_bucket_gets_pivots_despite_many_small_buckets(spark, monkeypatch):
    max_outside_counts = []

    def spy_pairs_with_outsiders(members, *args):
        max_outside_counts.append(max(values(members, "n_outside")))
        return sketch_tiles.pairs_with_outsiders(members, *args)

    monkeypatch.setattr(jaccard_join, "pairs_with_outsiders", spy_pairs_with_outsiders)
    monkeypatch.setattr(jaccard_join, "_COMPARISONS_PER_ROUND", 16)
    # One bucket holds 60 similar sets; 1,000 dissimilar sets are split into buckets of two.
    sets_df = spark.range(1060).selectExpr(
        "id AS node",
        "string(id) AS set_id",
        "20L AS n_shingles",
        "if(id < 60, sequence(-19L, -1L), sequence(id * 100, id * 100 + 18)) || array(id) shingles",
        "array(if(id < 60, 0L, xxhash64(id))) AS bits",
    )
    bucketed_df = sets_df.selectExpr(
        "* EXCEPT (shingles)",
        "array(if(node < 60, 0L, node div 2)) AS buckets",
        "buckets AS first_buckets",
        *("node AS peer", "set_id AS peer_set_id", "false AS is_link", "0D AS jaccard"),
    )
    edges_df = jaccard_join._find_spanning_edges(
        bucketed_df, sets_df, SimilarityConfig(), jaccard_join.stage
    )
    assert max(max_outside_counts) == 1 and edges_df.count() == 59
