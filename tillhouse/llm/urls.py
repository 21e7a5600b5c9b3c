"""URL filtering by explicit rules, falling back to host reputation.

Reputation is an empirical-Bayes estimate of a host's bad page rate. Each level (suffix, registered
domain and host) gets a beta prior centred on its parent level, with a strength fitted to the
variance between siblings. As a result, a single bad page does not get a host blocked, while a new
host under a bad domain inherits a high prior. A host is blocked only if the lower bound of its
posterior exceeds the threshold.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    when,
)

from tillhouse.llm.columns import (
    WORD_PATTERN,
    ascii_lower,
    count_matches,
    let,
    or_empty,
    share,
)
from tillhouse.llm.frames import lookup
from tillhouse.sources.scratch import materialize

# Labels that are part of the public suffix when followed by a country code, as in co.uk or com.au.
SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")
# Keywords that indicate gambling, pharmacy, adult and ad-tracking pages.
SPAM_WORDS = (
    "ads-track",
    "bets",
    "casino",
    "cialis",
    "escorts",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "viagra",
    "xxx",
)
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Return the lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    return regexp_extract(or_empty(url), "://[^/?#]*([^?#]*)", 1)


def is_low_quality(html: Column | str) -> Column:
    """Flag pages with spam words or a high ratio of symbols and repeated exclamation marks.

    This is a heuristic label for unreviewed pages. It is noisy per page, but aggregating by host
    compensates for that. Returns null for a page with no words.
    """

    def classify_text(text: Column) -> Column:
        has_spam_words = text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
        is_symbol_heavy = (
            share(count_matches(text, "[#*$%|]|!!"), count_matches(text, WORD_PATTERN))
            > 0.2
        )
        return when(text.rlike(WORD_PATTERN), has_spam_words | is_symbol_heavy)

    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
    return let(regexp_replace(html, markup_pattern, " "), classify_text)


def compute_host_reputation(pages: DataFrame, z_score: float = 1.645) -> DataFrame:
    """Compute ``n_labelled``, ``n_bad``, ``bad_rate`` and ``bad_rate_low`` per ``url`` host.

    ``bad`` is the page's label, or null if unlabelled; a host with no labels gets its prior. The
    lower bound is ``z_score`` posterior standard deviations below the mean, roughly the 5% quantile
    by default. Duplicate rows are counted separately, and pages without a host are excluded.
    """
    is_bad = col("bad").cast("boolean")
    hosts = materialize(
        pages.groupBy(extract_host("url").alias("host"))
        .agg(count(is_bad).alias("n_labelled"), count_if(is_bad).alias("n_bad"))
        .filter(col("host") != "")
        .withColumns(_extract_parent_domains(col("host")))
    )
    totals = [F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]
    overall = hosts.agg(*totals).first()
    base_rate = ((overall.n_bad or 0) + 0.5) / ((overall.n_labelled or 0) + 1)

    suffixes = _add_beta_posterior(
        hosts.groupBy("suffix").agg(*totals).withColumn("prior", lit(base_rate))
    )
    domains = _add_beta_posterior(
        _join_parent_prior(
            hosts.groupBy("suffix", "domain").agg(*totals), suffixes, ["suffix"]
        )
    )
    posterior = _add_beta_posterior(
        _join_parent_prior(hosts, domains, ["suffix", "domain"])
    )
    lower_bound = greatest(col("bad_rate") - z_score * col("deviation"), lit(0.0))
    return posterior.select(
        "host", "n_labelled", "n_bad", "bad_rate", lower_bound.alias("bad_rate_low")
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, host reputation and a ``verdict`` to each row.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, a page is blocked when its host's ``bad_rate_low`` exceeds ``max_bad_rate``. A ``url``
    that is null or lacks ``://`` has an empty host and path and is allowed. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    host, path = col("host"), col("path")
    matched_rule = lit(None).cast("string")
    verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_matches = host_matches & path.startswith(rule.path)
        matched_rule = when(rule_matches, rule.name).otherwise(matched_rule)
        verdict = when(rule_matches, rule.verdict).otherwise(verdict)
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return lookup(parsed, reputation, ["host"]).withColumns(
        {"rule": matched_rule, "verdict": verdict}
    )


def _extract_parent_domains(host: Column) -> dict[str, Column]:
    """Extract the public suffix and registered domain.

    An IP address is treated as its own domain, with an empty suffix.
    """
    hostname = regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    suffix_pattern = rf"(?:(?:{'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}|[^.]*)"
    is_ip_address = hostname.rlike(r"^(\[|[\d.]+\z)")
    return {
        "suffix": when(is_ip_address, "").otherwise(
            regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})\z", 1)
        ),
        "domain": when(is_ip_address, hostname).otherwise(
            regexp_extract(hostname, rf"(?:^|\.)((?:[^.]*\.)?{suffix_pattern})\z", 1)
        ),
    }


def _join_parent_prior(
    children: DataFrame, parents: DataFrame, join_keys: list[str]
) -> DataFrame:
    return children.join(
        parents.select(*join_keys, col("bad_rate").alias("prior")), join_keys
    )


def _add_beta_posterior(counts: DataFrame) -> DataFrame:
    """Add each row's beta posterior mean and standard deviation, given its ``prior`` mean."""
    strength = _estimate_prior_strength(counts)
    concentration = col("n_labelled") + strength
    mean = (col("n_bad") + strength * col("prior")) / concentration
    stddev = sqrt(mean * (1 - mean) / (concentration + 1))
    return materialize(counts.withColumns({"bad_rate": mean, "deviation": stddev}))


def _estimate_prior_strength(counts: DataFrame) -> float:
    """Estimate the prior's effective sample size, in pages, by the method of moments.

    A beta-binomial count has variance ``n p (1 - p) (1 + (n - 1) / (strength + 1))``. Each row is
    normalized by its ``n`` so that one very large host does not dominate the estimate.
    """
    n, prior = col("n_labelled"), col("prior")
    binomial_var = prior * (1 - prior)
    squared_error = (col("n_bad") - n * prior) ** 2 / n
    excess_var, scale = (
        counts.filter(n > 1)
        .agg(F.sum(squared_error - binomial_var), F.sum((n - 1) * binomial_var))
        .first()
    )
    lower, upper = _PRIOR_STRENGTH_BOUNDS
    return (
        min(max(scale / excess_var - 1, lower), upper)
        if excess_var and excess_var > 0
        else upper
    )
