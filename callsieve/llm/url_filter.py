"""URL allowlist and blocklist filtering, using a Bloom filter cascade instead of a join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    least,
    left,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from callsieve.llm.bloom import BloomFilterCascade
from callsieve.llm.rows import expand_struct_once, let, named, pack_rows, unpack_rows
from callsieve.llm.text_statistics import ascii_lower
from callsieve.session import materialize
from callsieve.sources.scratch import scratch_table

KEYS_PER_CASCADE = 8_000_000

# A key is one of these tags, a host and, for rules, a path. Among equally long rules, the tag that sorts last wins.
_ALLOW, _BLOCK, _DOMAIN = "a", "b", "d"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Evaluate each row's ``url`` and add ``host``, ``path``, the matched ``rule`` and the ``verdict``.

    An entry in ``rules (host, path, verdict)`` matches its host and all subdomains if its path is a prefix
    of the page's path. The longest match wins, with ties going to ``block``. A page with no matching rule is
    blocked if it belongs to one of the ``blocked_domains (host)``, and allowed otherwise.

    The cascade is built over the candidate keys of all pages, so lookups are exact. Pages are never
    shuffled, so host skew has no effect. If there are more than ``keys_per_cascade`` rule and domain keys,
    they are hash-partitioned into shards and processed one shard per pass, which bounds task memory.

    A null URL, or one without ``://``, gets an empty host and path and is allowed. Duplicate rows are kept,
    URLs are never truncated, and empty input gives empty output. Entries that cannot match any URL, and rules
    with a verdict other than ``allow`` or ``block``, are ignored; a null rule path matches every path. Other
    columns are preserved unless their names collide with an output column.
    """
    rule_keys = scratch_table(_build_rule_keys(rules, blocked_domains))
    num_keys, max_labels, path_lengths = rule_keys.agg(
        count("*"), F.max("labels"), collect_set("path_length")
    ).first()
    url = coalesce("url", lit(""))
    packed = pack_rows(
        pages,
        host=ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)),
        path=regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
        found=array().cast("array<string>"),
    )
    page_keys = _build_page_keys(
        col("host"), col("path"), max_labels or 1, sorted(path_lengths)
    )
    num_shards = math.ceil(num_keys / keys_per_cascade)
    for shard in range(num_shards):
        packed = _add_matching_keys(
            materialize(packed) if shard else packed,
            page_keys,
            rule_keys,
            shard,
            num_shards,
        )

    matches = F.filter("found", lambda key: ~key.startswith(_DOMAIN))
    best_match = array_max(
        transform(matches, lambda key: struct(*named(length=F.length(key), key=key)))
    )["key"]
    is_blocked = coalesce(best_match.startswith(_BLOCK), size("found") > 0)
    return unpack_rows(
        packed,
        host=col("host"),
        path=col("path"),
        rule=substr(best_match, lit(2)),
        verdict=when(is_blocked, "block").otherwise("allow"),
    )


def _build_rule_keys(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    tag = when(col("verdict") == "allow", _ALLOW).when(
        col("verdict") == "block", _BLOCK
    )
    entries = rules.select(
        "host", *named(mark=tag, path=coalesce("path", lit("")))
    ).unionByName(
        blocked_domains.select("host", lit(_DOMAIN).alias("mark")),
        allowMissingColumns=True,
    )
    return entries.filter(
        "mark IS NOT NULL AND host RLIKE '^[^/]+$' AND coalesce(path, '') RLIKE '^(/|$)'"
    ).select(
        concat_ws("", "mark", ascii_lower(col("host")), "path").alias("key"),
        size(split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    )


def _build_page_keys(
    host: Column, path: Column, max_labels: int, path_lengths: list[int]
) -> Column:
    """Build candidate keys from host suffixes and path prefixes, limited to ``max_labels`` and ``path_lengths``."""
    depths = sequence(lit(1), least(size(split(host, r"\.")), lit(max_labels)))
    domains = transform(
        depths, lambda depth: call_function("substring_index", host, lit("."), -depth)
    )
    prefix_lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def build_keys(domain: Column, prefixes: Column) -> Column:
        def with_tag(tag: str) -> Column:
            return transform(prefixes, lambda prefix: concat(lit(tag), domain, prefix))

        return concat(
            with_tag(_ALLOW), with_tag(_BLOCK), array(concat(lit(_DOMAIN), domain))
        )

    path_prefixes = transform(prefix_lengths, lambda length: left(path, length))
    return let(
        path_prefixes,
        lambda prefixes: flatten(
            transform(domains, lambda domain: build_keys(domain, prefixes))
        ),
    )


def _add_matching_keys(
    pages: DataFrame,
    page_keys: Column,
    rule_keys: DataFrame,
    shard: int,
    num_shards: int,
) -> DataFrame:
    """Append to ``found`` the page keys that occur in the given shard of ``rule_keys``."""

    def in_shard(key: Column) -> Column:
        return pmod(xxhash64(key), lit(num_shards)) == shard

    keyed = pages.select(
        "*", expand_struct_once(struct(F.filter(page_keys, in_shard).alias("keys")))
    )
    cascade = BloomFilterCascade.build(
        rule_keys.filter(in_shard(col("key"))),
        keyed.select(explode("keys").alias("key")),
    )
    matched_keys = concat(
        "found", cascade.listed_among(pages.sparkSession, col("keys"))
    )
    return keyed.withColumn("found", matched_keys).drop("keys")
