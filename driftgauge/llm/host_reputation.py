"""URL filtering by empirical-Bayes host reputation, implemented with the DataFrame API only.

Most hosts have few or no labelled pages, so their raw bad-page rate is unreliable. Rates are therefore
modelled hierarchically: a host's rate is drawn from a beta distribution centred on its registered domain's
rate, the domain's on its public suffix's, and the suffix's on the global rate. The concentration at each
level is estimated from the labels. A host is blocked only if the lower bound of its posterior exceeds
the threshold.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.llm import urls
from driftgauge.llm.joins import attach
from driftgauge.storage.workspace import checkpoint_rows

_HIERARCHY_LEVELS = ("name", "domain", "suffix", "web")

# Prior strength (the beta distribution's a + b): the default for levels with too few labels, and bounds on estimates.
_DEFAULT_PRIOR_STRENGTH = 10.0
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1000.0


@dataclass(frozen=True)
class ReputationSettings:
    """Settings that determine when a host is blocked.

    Attributes:
        max_bad_rate: A host is blocked if the lower bound of its bad-page rate exceeds this threshold.
        z: Number of posterior standard deviations from the mean to the lower bound; 1.645 gives about 95% confidence.
        public_second_levels: See `urls.public_suffix`.
    """

    max_bad_rate: float = 0.3
    z: float = 1.645
    public_second_levels: Collection[str] = urls.PUBLIC_SECOND_LEVEL_DOMAINS


def _estimate_prior_strength(counts: DataFrame, parent_level: str) -> float:
    """Estimate the strength (a + b) of the beta prior on sibling rates by the method of moments.

    Uses the ANOVA estimator of the intraclass correlation 1 / (a + b + 1) between pages in the same group.
    """
    n, bad = F.col("n"), F.col("bad")
    by_parent = counts.where(n > 0).groupBy(parent_level)
    anova_terms = by_parent.agg(
        (F.sum(bad * bad / n) - F.sum(bad) ** 2 / F.sum(n)).alias("between"),
        (F.count("*") - 1).alias("df_between"),
        F.sum(bad - bad * bad / n).alias("within"),
        F.sum(n - 1).alias("df_within"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
    ).where(F.col("df_between") > 0)
    ss_between, dof_between, ss_within, dof_within, weight = anova_terms.agg(
        *map(F.sum, anova_terms.columns[1:])
    ).first()
    if not dof_between or dof_within < 1 or ss_between + ss_within < 1e-9:
        return _DEFAULT_PRIOR_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        min(max(var_within / var_between, _MIN_STRENGTH), _MAX_STRENGTH)
        if var_between > 0
        else _MAX_STRENGTH
    )


def compute_host_reputation(
    pages: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Compute one reputation row per hostname (`name`) from `url` and `is_bad` (null for unlabelled pages).

    The result has `domain`, `suffix`, `n_labelled`, `n_bad`, the posterior mean `bad_rate` and `bad_rate_lower`.

    Counts are first aggregated bottom-up. Each child is discounted to at most one draw from its parent's
    distribution, so a single large host cannot dominate its domain. Priors are then propagated top-down,
    leaving out each child's own contribution so that no page is counted twice.
    """
    name = F.col("name")
    is_bad = F.col("is_bad").cast("boolean")
    counts = (
        pages.groupBy(
            urls.normalise_hostname(urls.extract_host(F.col("url"))).alias("name")
        )
        .agg(
            F.count(is_bad).cast("double").alias("n"),
            F.count_if(is_bad).cast("double").alias("bad"),
        )
        .withColumn(
            "domain", urls.registered_domain(name, settings.public_second_levels)
        )
        .withColumn(
            "suffix", urls.public_suffix(F.col("domain"), settings.public_second_levels)
        )
        .withColumn("web", F.lit(""))
    )
    levels = []
    for height in range(1, len(_HIERARCHY_LEVELS)):
        counts = checkpoint_rows(counts)
        strength = round(_estimate_prior_strength(counts, _HIERARCHY_LEVELS[height]), 6)
        discount = (strength + 1) / (strength + F.col("n"))
        counts = counts.withColumns(
            {"n_up": F.col("n") * discount, "bad_up": F.col("bad") * discount}
        )
        levels.append(
            (counts, _HIERARCHY_LEVELS[height - 1], _HIERARCHY_LEVELS[height], strength)
        )
        counts = counts.groupBy(*_HIERARCHY_LEVELS[height:]).agg(
            F.sum("n_up").alias("n"), F.sum("bad_up").alias("bad")
        )

    posterior = counts.withColumns(
        {"a": F.col("bad") + 0.5, "a_plus_b": F.col("n") + 1}
    )
    for counts, level, parent_level, strength in reversed(levels):
        with_parent = attach(
            counts,
            posterior.select(parent_level, "a", "a_plus_b"),
            parent_level,
            spread_by=[level],
        )
        leave_one_out_n = F.col("a_plus_b") - F.col("n_up")
        # Reduce the prior weight to account for uncertainty in the parent's own rate.
        prior_weight = strength * leave_one_out_n / (strength + leave_one_out_n + 1)
        prior_mean = (F.col("a") - F.col("bad_up")) / leave_one_out_n
        posterior = with_parent.withColumns(
            {
                "a": prior_weight * prior_mean + F.col("bad"),
                "a_plus_b": prior_weight + F.col("n"),
            }
        )

    mean = F.col("a") / F.col("a_plus_b")
    stddev = F.sqrt(mean * (1 - mean) / (F.col("a_plus_b") + 1))
    return posterior.select(
        "name",
        "domain",
        "suffix",
        F.col("n").cast("long").alias("n_labelled"),
        F.col("bad").cast("long").alias("n_bad"),
        F.round(mean, 9).alias("bad_rate"),
        F.round(F.greatest(mean - settings.z * stddev, F.lit(0.0)), 9).alias(
            "bad_rate_lower"
        ),
    )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[urls.UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`) using rules and host reputation fitted on `labels` (`url`, `is_bad`).

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_lower`. The verdict, "allow" or
    "block", comes from the longest matching rule, falling back to the host's reputation.

    Each input row yields one output row, including duplicates; other columns are ignored. Null and malformed URLs
    map to the empty host. Null labels are ignored and duplicate labels each count. An unlabelled host falls back
    to its domain and suffix. With no labels at all, reputation blocks nothing. Empty `pages` gives an empty result.
    """
    observations = labels.select("url", "is_bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    reputation = compute_host_reputation(observations, settings).select(
        "name", "bad_rate", "bad_rate_lower"
    )
    parsed = pages.select(
        "page_id",
        urls.extract_host(F.col("url")).alias("host"),
        urls.extract_path(F.col("url")).alias("path"),
    )
    with_hostname = parsed.withColumn("name", urls.normalise_hostname(F.col("host")))
    reputation_verdict = F.when(
        F.col("bad_rate_lower") > settings.max_bad_rate, "block"
    ).otherwise("allow")
    return (
        attach(with_hostname, reputation, "name", spread_by=["page_id", "path"])
        .withColumn(
            "fitting", urls.match_longest_rule(F.col("host"), F.col("path"), rules)
        )
        .withColumn("verdict", F.coalesce("fitting.verdict", reputation_verdict))
        .select(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            "verdict",
            "bad_rate",
            "bad_rate_lower",
        )
    )


def is_junk_page(
    html: Column, min_bytes: int = 300, max_symbol_ratio: float = 0.03
) -> Column:
    """Return a weak label for unlabelled crawls: true if the tag-stripped text is too short or symbol-heavy.

    Returns null if `html` is null.
    """
    text = F.regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)", ""
    )
    n_symbols = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, r"[#$%*|]+", "")
    )
    return (F.octet_length(text) < min_bytes) | (
        n_symbols > max_symbol_ratio * F.octet_length(text)
    )
