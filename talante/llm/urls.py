"""Allow or block URLs by host and path rules, using a Bloom filter cascade.

A rule can only match a URL if it is a suffix of the host followed by a prefix of the path. These
candidate keys, across the whole corpus, form the cascade's universe. Lookups are therefore exact
at only about nine bits per rule, and the pages are never joined or shuffled.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import collect_small, materialize
from talante.llm import cascade

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A-Z.

    Returns an empty string if there is no `://`.
    """
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    )


def path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def apply_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    error_rate: float = cascade.ERROR_RATE,
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each `url`.

    `rules` has `verdict`, `host` and `path` columns. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    the longer host, then by block over allow. If no rule matches, as with a null URL, the rule is
    null and the verdict is `default`.

    A null rule path is treated as empty and matches any path. A rule is ignored if it has no host,
    a non-empty path that does not start with `/`, or a verdict other than allow or block.
    """
    rules = materialize(_valid_rules(rules))
    shapes = rules.select(F.size(F.split("host", "[.]")), F.length("path")).distinct()
    shapes = zip(*collect_small(shapes, "shapes of rules").to_pydict().values())
    parsed = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    keys = _lookup_keys(sorted(shapes))
    rule_keys = rules.select(
        F.concat("verdict", F.lit(" "), "host", "path").alias("key")
    )
    filters = cascade.build(
        rule_keys, parsed.select(F.explode(keys).alias("key")), error_rate
    )

    def precedence(key: Column) -> Column:
        verdict = F.substring_index(key, " ", 1)
        rule = F.substr(key, F.instr(key, " ") + 1)
        host_length = F.length(F.substring_index(rule, "/", 1))
        return F.struct(
            F.length(rule), host_length, verdict.alias("verdict"), rule.alias("rule")
        )

    matched = parsed.withColumn(
        "rule", F.array_max(F.transform(filters.listed(keys), precedence))
    )
    verdict = F.coalesce("rule.verdict", F.lit(default))
    return matched.withColumns({"rule": F.col("rule.rule"), "verdict": verdict})


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _valid_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    well_formed = (
        "host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    return normalized.filter(F.col("verdict").isin(ALLOW, BLOCK)).filter(well_formed)


def _lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's lookup keys: one per verdict and rule shape (host label count, path length)."""
    shapes = F.from_json(
        F.lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )

    def build_keys(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        rule = F.concat(suffix, F.left("path", shape[1]))
        return F.array(
            *[F.concat(F.lit(f"{verdict} "), rule) for verdict in (ALLOW, BLOCK)]
        )

    candidate_shapes = F.filter(shapes, lambda shape: shape[1] <= F.length("path"))
    return F.flatten(F.transform(candidate_shapes, build_keys))
