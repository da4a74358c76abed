"""URL filtering with site-level allow and block rules, and an arbitrarily large URL blocklist."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.bloom import build_filter, probe_filter
from trackloom.llm.tables import wrap_row, unwrap_row
from trackloom.operators.joins import skew_join
from trackloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)"
# Distinct key prefixes let rules and blocklisted URLs share one Bloom filter and one join.
_RULE, _ADDRESS = "rule ", "address "


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to `/`, `?` or `#`; empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`; empty if absent."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of `url`, or null if it has no host.

    Drops the scheme, user info, `www.`, default ports, repeated and trailing slashes, tracking
    parameters and the fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(extract_path(url), r"/(?=/|$)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER),
    )
    query = F.regexp_replace(F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?")
    return F.when(host != "", F.concat(host, path, query))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    **filter_options,
) -> DataFrame:
    """Add or replace `host`, `path`, `rule`, `verdict` and `listed` for the `url` of every row.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule (host plus path) wins; ties go to a block rule, then to the last in sort order. If no rule
    matches, a URL is blocked if its canonical form is in the blocklist, and allowed otherwise.

    Each URL is expanded into all lookup keys that could match a rule or a blocklist entry. A blocked
    Bloom filter of the stored keys discards nearly all of them map-side. An exact hash join on the
    rest removes false positives, and rows with no candidate keys are never shuffled.

    A null URL or one without `://` has an empty host and path, and is allowed. Rules without a host
    or a verdict are ignored, and a null path is treated as empty. Rules and blocklist entries are
    deduplicated; duplicate pages are each evaluated.

    Args:
        rules: `host`, `path` and `verdict`, which is `allow` or `block`.
        blocklist: URLs to block, in the column `url`.
        filter_options: `bits_per_key` and `max_bytes`, passed to `build_filter`.
    """
    rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        F.translate("host", ascii_uppercase, ascii_lowercase).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rule_lookup = materialize(_build_rule_lookup(rules, blocklist))
    bloom_filter = build_filter(rule_lookup.select("key"), **filter_options)

    url = F.col("url")
    parsed = wrap_row(pages, url=url, host=extract_host(url), path=extract_path(url))
    probed = parsed.withColumn(
        "keys",
        probe_filter(pages.sparkSession, bloom_filter, _build_url_lookup_keys(rules)),
    )
    candidate_pages = probed.filter("size(keys) > 0")
    candidate_keys = candidate_pages.select("url", F.explode("keys").alias("key"))
    precedence = F.when(
        F.col("rule").isNotNull(), F.struct(F.length("rule"), "verdict", "rule")
    )
    matches = (
        candidate_keys.join(rule_lookup.hint("shuffle_hash"), "key")
        .groupBy("url")
        .agg(
            F.max(precedence).alias("best"),
            F.max(F.col("rule").isNull()).alias("listed"),
        )
    )
    annotated = skew_join(
        candidate_pages.drop("keys"), matches, "url", "left"
    ).unionByName(
        probed.filter("size(keys) = 0").drop("keys"), allowMissingColumns=True
    )
    return unwrap_row(
        annotated,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=F.coalesce(
            "best.verdict", F.when(F.col("listed"), BLOCK), F.lit(ALLOW)
        ),
        listed=F.coalesce("listed", F.lit(False)),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)", group_index
    )


def _build_rule_lookup(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Return (key, rule, verdict), with null `rule` and `verdict` for blocklist entries."""
    entries = rules.selectExpr(
        f"concat('{_RULE}', host, '#', path) AS key", "host || path AS rule", "verdict"
    )
    if blocklist is not None:
        blocklist_keys = blocklist.select(
            F.concat(F.lit(_ADDRESS), canonicalize_url(F.col("url"))).alias("key")
        )
        entries = entries.unionByName(blocklist_keys.dropna(), allowMissingColumns=True)
    return entries.distinct()


def _build_url_lookup_keys(rules: DataFrame) -> Column:
    """Build a URL's lookup keys: its canonical form, and its host and path truncated to each rule shape.

    A shape is a host label count and a path length. Shapes larger than the URL's own cannot match, so
    the number of keys is bounded by the URL's size however varied the rules are.
    """
    shapes = (
        rules.select(F.size(F.split("host", r"\.")), F.length("path"))
        .distinct()
        .collect()
    )
    shapes_sql = ", ".join(
        f"array({n_labels}, {n_chars})" for n_labels, n_chars in sorted(shapes)
    )
    shape_filter = "shape[1] <= octet_length(path) AND substring_index('.' || host, '.', -shape[0]) != '.' || host"
    rule_keys = F.expr(
        f"transform(filter(CAST(array({shapes_sql}) AS array<array<int>>), shape -> {shape_filter}),"
        f" shape -> concat('{_RULE}', substring_index(host, '.', -shape[0]), '#', substr(path, 1, shape[1])))"
    )
    blocklist_key = F.concat_ws("", F.lit(_ADDRESS), canonicalize_url(F.col("url")))
    return F.array_distinct(F.concat(rule_keys, F.array(blocklist_key)))
