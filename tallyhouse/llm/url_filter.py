"""Filter URLs by allow/block rules and by the empirical-Bayes reputation of their hosts.

A host's bad-page rate has a beta prior derived from the other hosts of its registered domain,
whose prior comes from the other domains of its suffix, and so on up to the global rate. The
dispersion of each level around its parent is estimated from the labels by the method of moments.
A host with few labels is therefore shrunk towards its parent, while one with many is dominated by
its own data. A host is blocked only if the lower credible bound of its rate exceeds a threshold.

Pages are aggregated to counts per host first, and all steps are Spark SQL expressions.
"""

import string
from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import Stage, stage, temporary_stages
from tallyhouse.operators.joins import join_lookup, union_by_name

# The most common two-label public suffixes. Every top-level domain is also a suffix.
COMMON_SUFFIXES = frozenset("""
    ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx
    com.tr com.tw edu.au gov.br gov.uk net.au org.au org.br org.uk blogspot.com github.io
    """.split())

_HOST_LEVELS = ("web", "suffix", "domain", "site")

# Bounds on the intra-group correlation: above 0, so that a host's labels always affect its
# estimate, and well below 1, so that a single page never determines the verdict.
_CORRELATION_RANGE = (1e-3, 0.5)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def compute_host_reputation(
    urls: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of each site.

    Returns ``site``, ``domain``, ``suffix``, ``n_labelled``, ``bad_share`` and ``bad_share_floor``,
    the rate's lower credible bound at the given ``confidence``.

    ``outcomes`` has one row per labelled page, with its ``url`` and whether it is ``bad``; nulls
    count as unlabelled. A site is a host from either table without user info, port or trailing dot.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("the confidence must be at least 0.5 and below 1")
    sites = (
        union_by_name(
            urls.select("url"), outcomes.select("url", F.col("bad").cast("boolean"))
        )
        .groupBy(_normalize_host(_host("url")).alias("site"))
        .agg(F.count("bad").alias("n"), F.count_if("bad").alias("k"))
        .withColumns(_parent_domains(F.col("site"), suffixes))
    )
    with temporary_stages(urls.sparkSession) as materialize:
        sites = materialize(sites)
        posteriors = _label_counts(sites, _HOST_LEVELS[:1]).selectExpr(
            "web", "k + 1d AS a", "n - k + 1d AS b"
        )
        for depth in range(2, len(_HOST_LEVELS) + 1):
            posteriors = _shrink_to_parent(
                _label_counts(sites, _HOST_LEVELS[:depth]),
                posteriors,
                _HOST_LEVELS[: depth - 1],
                materialize,
            )
        a, b = F.col("a"), F.col("b")
        return stage(
            posteriors.select(
                "site",
                "domain",
                "suffix",
                F.col("n").alias("n_labelled"),
                (a / (a + b)).alias("bad_share"),
                beta_lower_bound(a, b, confidence).alias("bad_share_floor"),
            )
        )


def score_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages`` based on its ``url``.

    Returns the input row as the struct ``page``, plus ``host``, ``path``, the longest matching
    ``rule`` as host and path, the host's ``bad_share`` and ``bad_share_floor``, and the ``verdict``.
    Rules take precedence, with ties on length going to the first listed. If no rule matches, a page
    is blocked when ``bad_share_floor`` exceeds ``max_bad_share``. Null URLs and URLs without
    ``://`` have an empty host and path, and are treated as a single site.
    """
    parsed_urls = pages.select(
        F.struct("*").alias("page"),
        _host("url").alias("host"),
        _path("url").alias("path"),
    ).withColumn("site", _normalize_host(F.col("host")))
    rule_matches = (
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    reputation_verdict = F.when(
        F.col("bad_share_floor") > max_bad_share, "block"
    ).otherwise("allow")
    return (
        join_lookup(
            parsed_urls,
            reputation.select("site", "bad_share", "bad_share_floor"),
            ["site"],
            "left",
        )
        .withColumn("fit", F.coalesce(*rule_matches, F.lit(None).cast("array<string>")))
        .withColumn("rule", F.get("fit", 0))
        .withColumn("verdict", F.coalesce(F.get("fit", 1), reputation_verdict))
        .select(
            "page", "host", "path", "rule", "verdict", "bad_share", "bad_share_floor"
        )
    )


def beta_lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """Return the ``1 - confidence`` quantile of Beta(a, b), using Paulson's approximation."""
    z = NormalDist().inv_cdf(confidence)
    # The approximation fails for a tiny b, and raising b can only lower the bound.
    b = F.greatest(b, F.lit(0.5))
    var_a, var_b = 1 / (9 * a), 1 / (9 * b)
    margin = (1 - var_a) ** 2 - z**2 * var_a
    cube_root = margin / (
        (1 - var_a) * (1 - var_b)
        + z * F.sqrt(var_a * (1 - var_b) ** 2 + var_b * margin)
    )
    odds = cube_root**3 * a / b
    return F.when((var_a < 1) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _host(url_col: str) -> Column:
    host = F.coalesce(F.regexp_extract(url_col, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _path(url_col: str) -> Column:
    return F.coalesce(F.regexp_extract(url_col, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _parent_domains(site: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """Extract the longest public suffix and registered domain; an IP address is its own domain."""
    n_labels = F.lit(1)
    for size in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_public_suffix = F.substring_index(site, ".", -size).isin(sorted(suffixes))
        n_labels = F.when(is_public_suffix, size).otherwise(n_labels)

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])\z")
    return {
        "web": F.lit(True),
        "suffix": F.when(is_ip_address, "").otherwise(get_last_labels(n_labels)),
        "domain": F.when(is_ip_address, site).otherwise(get_last_labels(n_labels + 1)),
    }


def _label_counts(sites: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Count the labelled pages (``n``) and bad pages (``k``) in each group."""
    return sites.groupBy(*levels).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))


def _shrink_to_parent(
    groups: DataFrame, parents: DataFrame, join_keys: Sequence[str], materialize: Stage
) -> DataFrame:
    """Compute each group's beta posterior ``a``, ``b`` from its counts and its parent's posterior.

    The group's own counts are first subtracted from the parent to avoid double counting.
    """
    priors = materialize(
        join_lookup(groups, parents.select(*join_keys, "a", "b"), join_keys).selectExpr(
            *groups.columns,
            "(a - k) / (a + b - n) AS mean",
            "1 / (a + b - n + 1) AS doubt",
        )
    )
    # Var(k) = n mean (1 - mean) (1 + (n - 1) (doubt + correlation (1 - doubt))).
    (estimate,) = (
        priors.filter("n > 1")
        .selectExpr(
            "try_divide(sum(pow(k - n * mean, 2) / n - mean * (1 - mean) * (1 + (n - 1) * doubt)),"
            " sum((n - 1) * mean * (1 - mean) * (1 - doubt)))"
        )
        .first()
    )
    min_correlation, max_correlation = _CORRELATION_RANGE
    correlation = min(
        max(estimate or min_correlation, min_correlation), max_correlation
    )
    prior_strength = 1 / (F.col("doubt") + correlation * (1 - F.col("doubt"))) - 1
    return priors.select(
        *groups.columns,
        (F.col("k") + prior_strength * F.col("mean")).alias("a"),
        (F.col("n") - F.col("k") + prior_strength * (1 - F.col("mean"))).alias("b"),
    )
