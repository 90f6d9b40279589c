"""Column expressions for parsing URLs and matching them against allow and block rules."""

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second-level domains that form a public suffix under a country-code TLD, as in `co.uk`.
PUBLIC_SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lower-casing ASCII letters. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def normalise_hostname(host: Column) -> Column:
    """Strip the user info, port and trailing dot, so they cannot be used to evade a host's reputation."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _is_ip_address(hostname: Column) -> Column:
    return hostname.rlike(r"\A(\[.*\]|[0-9.]+)\z")


def _count_suffix_labels(hostname: Column, public_slds: Collection[str]) -> Column:
    last_two = F.substring_index(hostname, ".", -2)
    is_public_suffix = F.substring_index(last_two, ".", 1).isin(
        *public_slds
    ) & last_two.rlike(r"\.[a-z]{2}\z")
    return F.when(is_public_suffix, 2).otherwise(1)


def _last_labels(hostname: Column, count: Column) -> Column:
    return F.call_function("substring_index", hostname, F.lit("."), -count)


def public_suffix(
    hostname: Column, public_slds: Collection[str] = PUBLIC_SECOND_LEVEL_DOMAINS
) -> Column:
    """Return the hostname's public suffix, or an empty string for an IP address."""
    return F.when(_is_ip_address(hostname), "").otherwise(
        _last_labels(hostname, _count_suffix_labels(hostname, public_slds))
    )


def registered_domain(
    hostname: Column, public_slds: Collection[str] = PUBLIC_SECOND_LEVEL_DOMAINS
) -> Column:
    """Return the public suffix plus one label (eTLD+1). An IP address is returned unchanged."""
    return F.when(_is_ip_address(hostname), hostname).otherwise(
        _last_labels(hostname, _count_suffix_labels(hostname, public_slds) + 1)
    )


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError("a rule's verdict is 'allow' or 'block'")


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of `rule` and `verdict` for the longest matching rule, or null. Block rules win ties.

    The rules are inlined into the query plan, so this is intended for small, hand-maintained lists.
    """
    match_exprs = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
