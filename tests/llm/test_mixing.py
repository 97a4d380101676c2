"""Tests for temperature mixing: exponent selection, token budgets and sampling."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_by_temperature
from tallyhouse.llm.mixing import MixTarget, choose_exponent, mix_sources
from tallyhouse.llm.queries import temperature_mixture
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_rows, values

SIZES = {100_000: 1, 8_000: 3, 500: 2}


def weights(exponent):
    powers = [size**exponent for size, count in SIZES.items() for _ in range(count)]
    return [power / sum(powers) for power in powers]


@pytest.mark.parametrize("entropy", [0.6, 0.9, 1.0])
def test_exponent_meets_target_entropy(entropy):
    exponent = choose_exponent(SIZES, MixTarget(entropy, max_epochs=1000))
    actual_entropy = -sum(weight * math.log(weight) for weight in weights(exponent))
    assert actual_entropy == pytest.approx(entropy * math.log(6))


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = choose_exponent(SIZES, MixTarget(entropy=1, size=1, max_epochs=3))
    assert min(weights(exponent)) * 125_000 == pytest.approx(3 * 500)


def test_weights_are_unchanged_when_target_entropy_is_already_met():
    assert choose_exponent(SIZES, MixTarget(entropy=0.1)) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(size=3, max_epochs=2)


def test_sampling_fills_each_budget_contiguously_epoch_by_epoch(spark):
    sources = ["hot"] * 500 + ["warm"] * 80 + [None] * 20
    docs = make_documents_df(
        spark, [(i, generate_text(i, 5 + i % 30)) for i in range(600)], sources
    )
    target = MixTarget(entropy=0.9, size=0.7, max_epochs=2.5)
    mixture = mix_sources(docs, target, block_tokens=100)
    draws_by_source = defaultdict(list)
    for draw in collect_rows(mixture.draws.orderBy("position")):
        draws_by_source[draw["source"]].append(draw)

    for source, budget in values(mixture.sources, "source", "budget"):
        end_offsets = [
            draw["position"] + draw["n_tokens"] for draw in draws_by_source[source]
        ]
        assert [draw["position"] for draw in draws_by_source[source]] == [
            0,
            *end_offsets[:-1],
        ]
        assert abs(end_offsets[-1] - budget) <= 17
        draw_counts = Counter(
            draw["document"]["doc_id"] for draw in draws_by_source[source]
        )
        counts_in_source = [draw_counts[i] for i in range(600) if sources[i] == source]
        assert (
            max(counts_in_source) - min(counts_in_source) <= 1
            and max(counts_in_source) <= 3
        )
    assert len(draws_by_source["hot"]) < 500 and len(draws_by_source[None]) > 40

    epoch_orders = [
        [d["document"]["doc_id"] for d in draws_by_source[None] if d["epoch"] == e]
        for e in (0, 1)
    ]
    assert epoch_orders[0] != epoch_orders[1] and sorted(epoch_orders[0]) == sorted(
        epoch_orders[1]
    )
    rerun_df = mix_sources(docs.repartition(7), target, block_tokens=100).documents()
    assert values(rerun_df, "doc_id") == values(mixture.documents(), "doc_id")


def test_balanced_sources_keep_every_document_once(spark, tmp_path):
    docs = make_documents_df(
        spark, [(i, generate_text(i, 10)) for i in range(100)], ["a"] * 52 + ["b"] * 48
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert values(temperature_mixture(spark, str(tmp_path)), "doc_id") == list(
        range(100)
    )
    assert values(mix_by_temperature(spark, docs, str(tmp_path)), "doc_id") == list(
        range(100)
    )


def test_rebalancing_skewed_sources_preserves_corpus_size(spark, tmp_path):
    docs = make_documents_df(
        spark, [(i, generate_text(i, 10)) for i in range(100)], ["a"] * 90 + ["b"] * 10
    )
    sampled_sources = values(mix_by_temperature(spark, docs, str(tmp_path)), "source")
    assert Counter(sampled_sources) == {"a": 80, "b": 20}


def test_mixture_query_stays_in_jvm_and_does_not_shuffle_text(
    spark, sample_dir, capsys
):
    temperature_mixture(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Cartesian", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not re.search("text#|document#", "".join(shuffle_inputs))


def test_rows_without_tokens_are_filtered_before_shuffle(spark, sample_dir, capsys):
    temperature_mixture(spark, sample_dir).explain()
    assert re.search(
        r"FileScan .*DataFilters: \[[^\]]*RLIKE\(text", capsys.readouterr().out
    )


def test_explicit_token_counts_override_word_counts(spark):
    docs = make_documents_df(spark, [(i, None) for i in (None, -3, 0, 4, 9)])
    draws = mix_sources(docs, MixTarget(size=1), tokens=F.col("doc_id")).draws
    assert values(draws, "document.doc_id", "n_tokens") == [(4, 4), (9, 9)]


def test_edge_case_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS, ["wordless"] * 2 + [None] * 7)
    sampled_df = mix_sources(docs, MixTarget(size=1)).documents()
    assert sampled_df.columns == docs.columns
    assert values(sampled_df, "doc_id") == [-906, 904, 904, 905, 905, None]


def test_empty_table(spark):
    assert collect_rows(mix_sources(make_documents_df(spark, [])).draws) == []
