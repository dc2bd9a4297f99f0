"""Filter pages by URL using explicit rules, falling back to host reputation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from actiontally.llm.columns import nest_row, unnest_row
from actiontally.llm.staging import (
    join_materialized,
    materialize_result,
    scratch_tables,
)

# Common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
COMMON_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LEVELS = ["web", "suffix", "domain", "site"]
# Prior strength as a page pseudo-count: clamped to [1, 100], or 10 if it can't be estimated.
_WEAKEST_PRIOR = 1.0
_USUAL_PRIOR = 10.0
_STRONGEST_PRIOR = 100.0


class Rule(NamedTuple):
    """Allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit(""))
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is none."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return (``rule``, ``verdict``) for the longest matching rule, or null. Block wins ties."""
    matches = [lit(None).cast("STRUCT<rule STRING, verdict STRING>")]
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        matches.append(when(host_matches & path.startswith(rule.path), result))
    return coalesce(*reversed(matches))


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of Beta(``alpha``, ``beta``) at the given ``confidence``.

    Uses Paulson's cube-root approximation, which requires shape parameters of at least 0.5. A
    smaller ``beta`` is clamped and a smaller ``alpha`` returns 0; either can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    p, q = 1 / (9 * alpha), 1 / (9 * beta)
    constant = greatest((1 - p) ** 2 - z**2 * p, lit(0))
    linear = (1 - p) * (1 - q)
    quadratic = (1 - q) ** 2 - z**2 * q
    odds = (
        alpha
        / beta
        * (constant / (linear + sqrt(linear**2 - quadratic * constant))) ** 3
    )
    return when(alpha >= 0.5, odds / (1 + odds)).otherwise(0.0)


@dataclass(frozen=True)
class UrlFilter:
    """Blocks hosts whose bad-page rate exceeds ``max_bad_rate`` with the given confidence."""

    rules: Sequence[Rule] = ()
    max_bad_rate: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] = COMMON_SUFFIXES

    def judge(self, pages: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Add an allow or block ``verdict`` to every row of ``pages`` based on its ``url``.

        The longest matching ``rule`` takes precedence, falling back to the host's
        :meth:`reputation`. Adds or overwrites ``host``, ``path``, ``rule``, ``verdict``,
        ``labelled_pages``, ``bad_rate`` and ``bad_rate_bound``. A URL that is null or lacks ``://``
        gets an empty host and path and is evaluated like any other. Duplicate rows are preserved,
        and empty input yields empty output.
        """
        df = nest_row(
            pages, host=extract_host(col("url")), path=extract_path(col("url"))
        )
        matched_rule = match_rule(col("host"), col("path"), self.rules)
        df = df.withColumns(
            {"fitting": matched_rule, "site": _normalize_host(col("host"))}
        )
        reputation_verdict = when(
            col("bad_rate_bound") > self.max_bad_rate, "block"
        ).otherwise("allow")
        return unnest_row(
            join_materialized(df, self.reputation(pages, outcomes), "site"),
            host=col("host"),
            path=col("path"),
            rule=col("fitting.rule"),
            verdict=coalesce("fitting.verdict", reputation_verdict),
            **{
                name: col(name)
                for name in ("labelled_pages", "bad_rate", "bad_rate_bound")
            },
        )

    def reputation(self, pages: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Compute the posterior ``bad_rate`` and its lower bound for each ``site`` in either table.

        A site is a host without its user info, port or trailing dot. ``outcomes`` has a ``url`` and
        a ``bad`` label; every row with a non-null label is counted.

        The beta priors are hierarchical: a suffix's is centred on the global rate, a registered
        domain's on its suffix's rate, and a site's on its domain's rate. Each level's concentration
        is estimated from the variance between siblings. Each prior excludes the child's own pages
        to avoid double counting. An unlabelled site falls back to its prior, and with no labels at
        all nothing is blocked.
        """
        bad = col("bad").cast("boolean").cast("int")
        urls = pages.select("url", lit(None).alias("bad")).union(
            outcomes.select("url", bad)
        )
        with scratch_tables(pages.sparkSession, "reputation") as materialize:
            site_counts = materialize(
                urls.groupBy(_normalize_host(extract_host(col("url"))).alias("site"))
                .agg(
                    count("bad").alias("site_pages"),
                    count_if(bad == 1).alias("site_bad"),
                )
                .withColumns(self._ancestors(col("site")))
            )
            sites = site_counts
            for level in ("domain", "suffix"):
                totals = materialize(
                    site_counts.groupBy(level).agg(*_level_totals(level))
                )
                sites = join_materialized(sites, totals, level)
            global_totals = site_counts.agg(*_level_totals("web")).first().asDict()
            sites = sites.withColumns(
                {name: lit(total or 0) for name, total in global_totals.items()}
            )
            bad_shape = col("bad_shape")
            good_shape = col("strength") - col("bad_shape")
            lower_bound = beta_lower_bound(bad_shape, good_shape, self.confidence)
            return materialize_result(
                _with_posterior(sites).select(
                    "site",
                    col("site_pages").alias("labelled_pages"),
                    (bad_shape / col("strength")).alias("bad_rate"),
                    lower_bound.alias("bad_rate_bound"),
                ),
                "reputation",
            )

    def _ancestors(self, site: Column) -> dict[str, Column]:
        """Return the registered domain and public suffix. IP addresses share an empty suffix."""
        domain = substring_index(site, ".", -2)
        suffix = substring_index(site, ".", -1)
        for num_labels in sorted({s.count(".") + 1 for s in self.suffixes}):
            candidate_suffix = substring_index(site, ".", -num_labels)
            is_public = candidate_suffix.isin(list(self.suffixes))
            domain = when(
                is_public, substring_index(site, ".", -num_labels - 1)
            ).otherwise(domain)
            suffix = when(is_public, candidate_suffix).otherwise(suffix)
        is_ip_address = site.rlike(r"^\[|^[\d.]+\z")
        return {
            "domain": when(is_ip_address, site).otherwise(domain),
            "suffix": when(is_ip_address, "").otherwise(suffix),
        }


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _level_totals(level: str) -> list[Column]:
    return [
        F.sum(f"site_{metric}").alias(f"{level}_{metric}")
        for metric in ("pages", "bad")
    ]


def _with_posterior(sites: DataFrame) -> DataFrame:
    """Add each site's Beta posterior as ``bad_shape`` (alpha) and ``strength`` (alpha + beta)."""
    level_pairs = list(pairwise(_LEVELS))
    concentrations = sites.agg(
        *(_estimate_concentration(*pair) for pair in level_pairs)
    ).first()

    def update_posterior(
        df: DataFrame, num_pages: Column, num_bad: Column
    ) -> DataFrame:
        return df.withColumns(
            {
                "bad_shape": col("bad_shape") + num_bad,
                "strength": col("strength") + num_pages,
            }
        )

    sites = sites.withColumns({"bad_shape": lit(1.0), "strength": lit(2.0)})
    for (parent, child), concentration in zip(level_pairs, concentrations):
        sibling_counts = (
            col(f"{parent}_{metric}") - col(f"{child}_{metric}")
            for metric in ("pages", "bad")
        )
        # A child varies around an uncertain parent rate; rescale the Beta to the combined variance.
        discount = concentration / (concentration + col("strength") + 1)
        discounted = {name: col(name) * discount for name in ("bad_shape", "strength")}
        sites = update_posterior(sites, *sibling_counts).withColumns(discounted)
    return update_posterior(sites, col("site_pages"), col("site_bad"))


def _estimate_concentration(parent: str, child: str) -> Column:
    """Estimate the beta-binomial concentration of child rates around their parent rates.

    Uses the method of moments. The sums run over sites, each weighted by its share of the child's
    pages, so every child has equal weight.
    """
    child_pages = col(f"{child}_pages")
    parent_pages = col(f"{parent}_pages")
    parent_rate = try_divide(f"{parent}_bad", parent_pages)
    residual = col(f"{child}_bad") - child_pages * parent_rate
    chi_square = try_divide(residual**2, child_pages * parent_rate * (1 - parent_rate))
    dof = 1 - try_divide(child_pages, parent_pages)
    weight = when(chi_square.isNotNull(), try_divide("site_pages", child_pages**2))
    correlation = try_divide(
        F.sum(weight * (chi_square - dof)), F.sum(weight * (child_pages - 1) * dof)
    )
    return (
        when(correlation.isNull(), _USUAL_PRIOR)
        .when(correlation <= 1 / (_STRONGEST_PRIOR + 1), _STRONGEST_PRIOR)
        .otherwise(greatest(try_divide(lit(1), correlation) - 1, lit(_WEAKEST_PRIOR)))
    )
