from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from callsieve.llm import jobs, jobs_sql
from callsieve.llm.bloom import BloomFilterCascade
from callsieve.llm.url_filter import filter_urls
from callsieve.sources.tables import create_small_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    get_final_plan,
    with_conflicting_columns,
)

RULES = [
    *jobs.URL_RULES,
    ("Tie.org", "/x", "allow"),
    ("tie.org", "/x", "block"),
    ("whole.org", None, "block"),
    (None, "/", "block"),
    ("bad.co", "m/", "block"),
    ("org", "/", "unsure"),
]

# Synthetic URLs, each with its expected host, path, matched rule and verdict.
URL_CASES = [
    (
        "https://WWW.Example.com/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.c.example.com/en/",
        "a.b.c.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("ftp://x.net/fr/a://b", "x.net", "/fr/a://b", "net/fr/", "block"),
    ("http://x.net:80/fr/", "x.net:80", "/fr/", None, "allow"),
    ("http://Ä.bad.org#/", "Ä.bad.org", "", None, "block"),
    ("http://bad.com/", "bad.com", "/", "com/", "allow"),
    ("http://tie.org/xy", "tie.org", "/xy", "tie.org/x", "block"),
    ("http://whole.org", "whole.org", "", "whole.org", "block"),
    (
        f"://{'a.' * 50_000}net/es/{'b' * 100_000}",
        f"{'a.' * 50_000}net",
        f"/es/{'b' * 100_000}",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    *[(None, "", "", None, "allow")] * 2,
]


def run_url_filter(
    spark,
    urls,
    rules=RULES,
    domains=("bad.org", "bad.org", "bad.com", None, ""),
    **options,
):
    return filter_urls(
        with_conflicting_columns(
            create_small_df(spark, [(url,) for url in urls], "url string"),
            "host",
            "Verdict",
        ),
        create_small_df(spark, rules, "host string, path string, verdict string"),
        create_small_df(spark, [(domain,) for domain in domains], "host string"),
        **options,
    )


def test_bloom_cascade_is_exact_over_universe_and_smaller_than_key_list(spark):
    universe_df = spark.range(60_000, numPartitions=2).selectExpr(
        "string(if(id % 3 = 0, 7, id)) AS key"
    )
    cascade = BloomFilterCascade.build(
        spark.range(0, 80_000, 20, 2).selectExpr("string(id) AS key"), universe_df
    )
    keys = np.array([key for key in range(60_000) if key % 3])
    assert (cascade.contains(pa.array(keys.astype(str))) == (keys % 20 == 0)).all()
    assert len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 4000


@pytest.mark.parametrize("keys_per_cascade", [100, 6])
def test_applies_longest_matching_rule_then_falls_back_to_domain_blocklist(
    spark, keys_per_cascade
):
    result_df = run_url_filter(
        spark, [url for url, *_ in URL_CASES], keys_per_cascade=keys_per_cascade
    )
    rows = result_df.collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows],
        URL_CASES,
    )
    assert_extra_columns_preserved(rows)
    assert "Join" not in get_final_plan(result_df) and "Exchange" not in get_final_plan(
        result_df
    )


def test_handles_empty_input_and_empty_rules(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert (
        run_url_filter(spark, ["http://bad.org/"], rules=[], domains=[]).first().verdict
        == "allow"
    )


def test_job_blocks_spam_domains_across_tlds_when_no_rule_matches(spark, tmp_path):
    # These synthetic URLs have no path, so no rule matches them.
    subdomains = (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
        "garden",
    )
    hosts = [
        f"www.{subdomain}.example.{tld}"
        for subdomain in subdomains
        for tld in ("com", "net", "org")
    ]
    pages = [(page_id, f"https://{host}") for page_id, host in enumerate(hosts)]
    create_small_df(spark, pages, "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts = {
        row.host: (row.rule, row.verdict)
        for row in jobs.url_verdicts(spark, str(tmp_path)).collect()
    }
    assert verdicts == {
        host: (None, "allow" if "garden" in host else "block") for host in hosts
    }


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, sample_dir), sample_dir, jobs_sql.URL_VERDICTS_SQL
    )
