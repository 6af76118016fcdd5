"""Allow or block pages using explicit URL rules, falling back to host reputation.

Reputation is an empirical-Bayes estimate of a host's share of bad pages. The model is hierarchical:
hosts are beta-distributed around their registered domain, domains around their public suffix, and
suffixes around the global mean. Dispersion is estimated from the labels by the method of moments
(Kleinman 1973). Estimates for hosts with few labels shrink towards the parent level, while hosts
with many labels stay close to their observed share.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.lineage import materialize_and_count
from colophon.llm.columns import ascii_lower
from colophon.llm.staging import staging
from colophon.operators.skew import skew_join

# Common multi-label public suffixes.
PUBLIC_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "blogspot.com",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
    ),
    *(
        "com.ar",
        "com.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "edu.au",
        "github.io",
    ),
    *("gov.uk", "org.au", "org.uk"),
)

_LEVELS = ["suffix", "domain", "site"]
_AUTHORITY_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for reputation-based blocking.

    A host is blocked if its share of bad pages exceeds ``max_bad_share`` at the given
    ``confidence``. Prior strength is a pseudo-count of labels. Its estimates are clamped to
    ``strength_range``, and ``default_strength`` is used when no siblings can be compared.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    default_strength: float = 10.0
    strength_range: tuple[float, float] = (1.0, 200.0)
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES


def _extract_url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url_col, F.lit("")), _AUTHORITY_PATH_PATTERN, group
    )


def extract_host(url_col: str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(_extract_url_part(url_col, 1))


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _add_domain_and_suffix(
    sites: DataFrame, public_suffixes: Collection[str]
) -> DataFrame:
    """Add ``suffix`` and ``domain``. An IP address is its own domain, with an empty suffix."""
    suffix_depth = F.lit(1)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        has_public_suffix = F.substring_index("site", ".", -num_labels).isin(
            [
                suffix
                for suffix in public_suffixes
                if suffix.count(".") + 1 == num_labels
            ]
        )
        suffix_depth = F.when(has_public_suffix, num_labels).otherwise(suffix_depth)

    def extract_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", F.col("site"), F.lit("."), -count)

    is_ip_address = F.col("site").rlike(r"\A(\[.*|[\d.]+)\z")
    return sites.withColumns(
        {
            "suffix": F.when(is_ip_address, "").otherwise(
                extract_last_labels(suffix_depth)
            ),
            "domain": F.when(is_ip_address, F.col("site")).otherwise(
                extract_last_labels(suffix_depth + 1)
            ),
        }
    )


def _estimate_prior_strength(
    nodes: DataFrame, parent_keys: Sequence[str], config: ReputationConfig
) -> float:
    """Estimate the strength of the beta prior from the overdispersion among sibling nodes."""
    num_labels = F.col("labels")
    num_bad = F.col("bad")
    pooled_share = F.sum(num_bad) / F.sum(num_labels)
    degrees_of_freedom = F.count("*") - 1
    variance = pooled_share * (1 - pooled_share)
    sum_of_squares = (
        F.sum(num_bad * num_bad / num_labels) - F.sum(num_bad) * pooled_share
    )
    size_factor = (
        F.sum(num_labels)
        - F.sum(num_labels * num_labels) / F.sum(num_labels)
        - degrees_of_freedom
    )
    excess, max_excess = (
        nodes.filter(num_labels > 0)
        .groupBy(*parent_keys)
        .agg(
            (sum_of_squares - variance * degrees_of_freedom).alias("excess"),
            (variance * size_factor).alias("most"),
        )
        .agg(F.sum("excess"), F.sum("most"))
        .first()
    )
    if (max_excess or 0) < 1e-6:
        return config.default_strength
    min_strength, max_strength = config.strength_range
    return (
        min(max(max_excess / excess - 1, min_strength), max_strength)
        if excess > 0
        else max_strength
    )


def _wilson_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Approximate a lower quantile of the beta distribution with the Wilson score bound."""
    z = NormalDist().inv_cdf(confidence)
    margin = z * F.sqrt(weight * mean * (1 - mean) + z * z / 4)
    return (weight * mean + z * z / 2 - margin) / (weight + z * z)


def compute_host_reputation(
    pages: DataFrame, outcomes: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Return ``(site, domain, suffix, n_labelled, bad_share, bad_share_low)`` for each host.

    ``pages`` needs a ``url`` column; ``outcomes`` needs ``url`` and the boolean ``bad``. Every row
    with a non-null ``bad`` counts as one label. ``bad_share`` is the posterior mean and
    ``bad_share_low`` is its lower bound.
    """
    all_urls = outcomes.select("url", "bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    site_counts = all_urls.groupBy(
        _normalize_host(extract_host("url")).alias("site")
    ).agg(
        F.count("bad").cast("double").alias("labels"),
        F.count_if("bad").cast("double").alias("bad"),
    )
    num_labels = F.col("labels")
    num_bad = F.col("bad")
    with staging(pages.sparkSession) as stage:
        # Bottom-up pass: discount heavily labelled children so one large host cannot dominate.
        nodes, levels = _add_domain_and_suffix(site_counts, config.public_suffixes), []
        for depth in reversed(range(len(_LEVELS))):
            nodes, parent_keys = stage(nodes), _LEVELS[:depth]
            strength = _estimate_prior_strength(nodes, parent_keys, config)
            discount = (strength + 1) / (strength + F.greatest(num_labels, F.lit(1.0)))
            levels.append((nodes, parent_keys, strength, discount))
            nodes = nodes.groupBy(*parent_keys).agg(
                F.sum(num_labels * discount).alias("labels"),
                F.sum(num_bad * discount).alias("bad"),
            )

        # Top-down pass: a child's prior is its parent's posterior, excluding the child's labels.
        total_labels, total_bad = nodes.fillna(0).first()
        root_posterior = {
            "parent_weight": F.lit(total_labels + 2),
            "parent_bad": F.lit(total_bad + 1),
        }
        parents = None
        for nodes, parent_keys, strength, discount in reversed(levels):
            nodes = (
                skew_join(nodes, parents, parent_keys)
                if parent_keys
                else nodes.withColumns(root_posterior)
            )
            prior_mean = (F.col("parent_bad") - num_bad * discount) / (
                F.col("parent_weight") - num_labels * discount
            )
            posterior_weight, posterior_bad = (
                num_labels + strength,
                num_bad + strength * prior_mean,
            )
            parents = nodes.select(
                *_LEVELS[: len(parent_keys) + 1],
                posterior_weight.alias("parent_weight"),
                posterior_bad.alias("parent_bad"),
            )

        posterior_mean = posterior_bad / posterior_weight
        hosts = nodes.select(
            *reversed(_LEVELS),
            num_labels.cast("long").alias("n_labelled"),
            posterior_mean.alias("bad_share"),
            _wilson_lower_bound(
                posterior_mean, posterior_weight, config.confidence
            ).alias("bad_share_low"),
        )
        return materialize_and_count(hosts)[0]


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), *rule), reverse=True
    )
    rule_array = F.from_json(
        F.lit(json.dumps([rule._asdict() for rule in sorted_rules])),
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = host.endswith(F.concat(F.lit("."), rule["host"])) | (
            host == rule["host"]
        )
        return host_matches & path.startswith(rule["path"])

    return F.get(F.filter(rule_array, matches_url), 0)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` and the host reputation for each page.

    The longest matching rule applies, and ``block`` wins ties. If no rule matches, ``verdict`` is
    ``block`` when the lower bound from :func:`compute_host_reputation` exceeds
    ``config.max_bad_share``, and ``allow`` otherwise.

    A URL that is null or lacks ``://`` gets an empty host and path. Without any labels, only rules
    can block a page. Duplicate pages are preserved. Other columns are ignored.
    """
    host = F.col("host")
    path = F.col("path")
    rule = F.col("rule")
    parsed_pages = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        _extract_url_part("url", 2).alias("path"),
    ).withColumns(
        {
            "site": _normalize_host(host),
            "rule": _longest_matching_rule(host, path, rules),
        }
    )
    exceeds_threshold = F.col("bad_share_low") > config.max_bad_share
    return skew_join(
        parsed_pages, compute_host_reputation(pages, outcomes, config), ["site"], "left"
    ).select(
        "page_id",
        host,
        path,
        F.concat(rule["host"], rule["path"]).alias("rule"),
        F.coalesce(
            rule["verdict"], F.when(exceeds_threshold, "block"), F.lit("allow")
        ).alias("verdict"),
        *("domain", "n_labelled", "bad_share", "bad_share_low"),
    )
