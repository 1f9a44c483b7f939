"""Match URLs against host and path allowlists and blocklists of any size.

As in Safe Browsing, suffix and prefix matching is rewritten as an equi-join: each URL is expanded into its
candidate lookup expressions, which are joined on short prefixes of their SHA-256 digests. Only the prefix
matches are then joined to the full rules to verify the complete digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.rows import nest, unnest
from forecourt.operators.lookup import Lookup
from forecourt.runtime import checkpoint_and_measure

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TARGET_KEYS = ["host_end", "path_start"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, the best matching ``rule``, and its ``verdict``.

    ``rules`` must follow ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest match takes precedence; ties prefer block rules, then the longer host.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A port is treated as part of the host.

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. URLs may be of any
    length. Rules without a host or verdict are ignored, and a null rule path matches every path. Duplicate rows
    are kept, other columns pass through unless a result overwrites them, and either table may be empty.
    """
    rules, rule_stats = checkpoint_and_measure(
        _rank_rules(rules),
        n_labels=F.max(F.size(F.split("host", r"\."))),
        path_lengths=F.collect_set(F.length("path")),
    )
    max_labels = rule_stats["n_labels"] or 1
    path_lengths = sorted(rule_stats["path_lengths"] or [0])
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    urls_df = nest(pages, host=_ascii_lower(host), path=path).withColumns(
        {
            "host_end": F.substring_index("host", ".", -max_labels),
            "path_start": F.substring("path", 1, path_lengths[-1]),
        }
    )

    digests_df = _build_lookup_digests(
        urls_df.select(*_TARGET_KEYS).distinct(), max_labels, path_lengths
    )
    digest_prefix = F.substring("digest", 1, prefix_bytes)
    prefix_lookup = Lookup.of(
        rules.select(digest_prefix.alias("short")).distinct(), ["short"]
    )
    candidates_df = prefix_lookup.attach(
        digests_df.withColumn("short", digest_prefix), "left_semi"
    )
    matches_df = Lookup.of(rules.select("digest", "claim"), ["digest"]).attach(
        candidates_df, "inner"
    )
    best_rule_lookup = Lookup.of(
        matches_df.groupBy(*_TARGET_KEYS).agg(F.max("claim").alias("claim")),
        _TARGET_KEYS,
    )
    return unnest(
        best_rule_lookup.attach(urls_df),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("claim.rule"),
        verdict=F.coalesce("claim.verdict", F.lit(default)),
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules with their digests and a ``claim`` struct that sorts by precedence."""
    normalised_df = rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    precedence = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    return normalised_df.where("host != '' AND verdict IS NOT NULL").withColumns(
        {"digest": _host_path_digest(), "claim": precedence}
    )


def _build_lookup_digests(
    targets: DataFrame, max_labels: int, path_lengths: list[int]
) -> DataFrame:
    """Hash every combination of host suffix (up to ``max_labels`` labels) and path prefix (per ``path_lengths``)."""
    host_suffixes = F.array(
        *(F.substring_index("host_end", ".", -n) for n in range(1, max_labels + 1))
    )
    path_prefixes = F.transform(
        F.lit(path_lengths), lambda length: F.substring("path_start", 1, length)
    )
    exploded_df = targets.withColumn("host", F.explode(F.array_distinct(host_suffixes)))
    return exploded_df.withColumn(
        "path", F.explode(F.array_distinct(path_prefixes))
    ).select(*_TARGET_KEYS, _host_path_digest().alias("digest"))


def _host_path_digest() -> Column:
    return F.unhex(F.sha2(F.concat("host", F.lit("#"), "path"), 256))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
