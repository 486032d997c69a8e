"""Test that the filter cascade is exact over its universe and verdicts match a linear rule scan."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.llm import cascade, urls
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import with_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"


def reference_verdict(url, rules):
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + rest
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_sharded_multi_level_cascade_is_exact(spark):
    universe = spark.range(0, 3000, 1, 2).selectExpr(
        "nullif(string(id % 2000), '7') AS key"
    )
    member_keys = spark.range(0, 2500, 10, 1).selectExpr("string(id) AS key")
    filters = cascade.build(member_keys, universe, error_rate=1 / 8, shard_keys=100)
    matched = (
        universe.dropna().select(F.explode(filters.listed(F.array("key")))).distinct()
    )
    assert len(filters.levels) >= 3 and filters.levels[0].shards == 3
    assert_rows(matched, [(str(i),) for i in range(0, 2000, 10)])


def test_verdicts_match_reference_without_join(spark):
    rules = [
        ("allow", "com", "/"),
        ("block", "example.com", "/en/"),
        ("allow", "www.example.com", "/en/"),
        ("block", "net", "/es é/"),
        ("block", "org", "/en/"),
        ("allow", "ab.org", "/"),
        ("allow", "tie.net", ""),
        ("block", "tie.net", ""),
    ]
    invalid = [
        (None, "net", "/"),
        ("block", None, "/"),
        ("block", "co", "m/"),
        ("ban", "net", ""),
    ]
    hosts = [
        "com",
        "Example.COM",
        "a.www.example.com",
        "notexample.com",
        "example.com:80",
        "É.net",
    ]
    hosts += [
        "u@example.com",
        "example.com.",
        ".com",
        "",
        "ab.org",
        "tie.net",
        "a." * 5000 + "com",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es é/x",
        "?q=/en/",
        "/en/#a",
        "/a\nb",
        "/x://y.com/",
    ]
    page_urls = [
        f"http://{host}{path}" for host, path in itertools.product(hosts, paths)
    ]
    page_urls += [None, None, "", "example.com/en/", "://com/", "?a://com/"]
    pages = create_small_df(
        spark, [(url,) for url in page_urls], "url string"
    ).coalesce(2)
    rules_df = create_small_df(
        spark, [*rules, *invalid, ("block", "TIE.net", None)], RULES_SCHEMA
    )
    verdicts = urls.apply_rules(
        with_conflicting_columns(pages, "host", "rule", "key"), rules_df
    )
    expected = [reference_verdict(url, rules) for url in page_urls]
    assert_rows(verdicts.select("url", "host", "path", "rule", "verdict"), expected)
    assert verdicts.first().key == "mine" and not re.search(
        "Join|Exchange", get_physical_plan(verdicts)
    )


@pytest.mark.parametrize("rules", [[], [("allow", "com", "/")]])
def test_handles_no_matching_rules_and_empty_input(spark, rules):
    pages = create_small_df(spark, [("a://b/",)], "url string")
    rules = create_small_df(spark, rules, RULES_SCHEMA)
    assert_rows(
        urls.apply_rules(pages, rules, default="block"),
        [("a://b/", "b", "/", None, "block")],
    )
    assert urls.apply_rules(pages.limit(0), rules).collect() == []
