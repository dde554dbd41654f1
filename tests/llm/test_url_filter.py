"""The longest matching rule applies, even with hash collisions. All URLs are synthetic."""

import pickle
import random
import re
from unittest.mock import patch

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    ascii_lower,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from varve.llm.url_filter import index_rules, apply_url_rules

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "no scheme.org/x",
        "://",
        "http://",
        "http://a",
        "http://a?b/a",
        "http://a#/a",
    ),
    *(
        "HTTP://B.A/A",
        "x://.a/a",
        "x://a./a",
        "x://ba/a",
        "x://a:80/a",
        "x://é.a/é\nb?x://a/b",
    ),
    "x://" + "a." * 50_000 + "a" + "/a" * 50_000,
]


def create_pages_and_rules(spark, rules, urls):
    rules_df = spark.createDataFrame(
        rules, "host string, path string, verdict string"
    ).coalesce(1)
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)
    )
    return pages_df, rules_df


def judged(spark, rules, urls, default="allow", **options):
    pages_df, rules_df = create_pages_and_rules(spark, rules, urls)
    verdict_col = index_rules(rules_df, **options).judge(default=default)
    return pages_df.select("url", verdict_col.alias("judged")).select("url", "judged.*")


def joined(spark, rules, urls, default="allow"):
    result_df = apply_url_rules(
        *create_pages_and_rules(spark, rules, urls),
        default=default,
        max_indexed_rules=-1,
    )
    assert "Python" not in get_physical_plan(result_df).replace(
        "applySchemaToPythonRDD", ""
    )
    assert_conflicting_columns_unchanged(result_df.select("row.*"))
    return result_df.select("row.url", "host", "path", "rule", "verdict")


def brute_force_verdict(rules, url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + path_prefix), verdict, len(rule_host), rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return url, host, path, rule, verdict


def random_rules_and_urls():
    rng = random.Random(3)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 3)))

    def random_path():
        return "".join(rng.choices(["/a", "/b", "/", "/é"], k=rng.randint(0, 3)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    urls = [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
        *(f"https://{random_host()}{random_path()}?q=/a" for _ in range(400)),
    ]
    return rules, urls


@pytest.mark.parametrize("options", [{}, {"digest_bits": 2, "rows_per_shard": 9}])
def test_verdicts_match_brute_force(spark, options):
    rules, urls = random_rules_and_urls()
    result_df = judged(spark, rules * 2, urls, **options)
    assert_same_rows(
        collect_sorted_rows(result_df),
        (brute_force_verdict(rules, url) for url in urls),
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_index_is_distributed_without_collecting_to_driver(spark):
    rules = [(f"host{n}.org", "/", "block") for n in range(1000)]
    urls = [f"x://host{n}.org/" for n in range(0, 1100, 50)]
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    collected = []

    def collect_spy(df):
        collected.append(original_collect(df))
        return collected[-1]

    sc = spark.sparkContext
    with patch.object(dataframe_cls, "collect", collect_spy), patch.object(
        sc, "addFile"
    ) as mock_add_file:
        result_df = judged(spark, rules, urls, rows_per_shard=700)
    assert len(pickle.dumps(collected)) < 1000 and not mock_add_file.called
    assert_same_rows(
        collect_sorted_rows(result_df),
        (brute_force_verdict(rules, url) for url in urls),
    )


def test_join_fallback_for_large_rule_sets_matches_brute_force(spark, as_if_large):
    rules, urls = random_rules_and_urls()
    result_df = joined(spark, rules * 2, urls)
    assert_same_rows(
        collect_sorted_rows(result_df),
        (brute_force_verdict(rules, url) for url in urls),
    )


@pytest.mark.parametrize("judge", [judged, joined])
def test_uses_default_verdict_when_no_rule_matches(spark, judge):
    non_matching_rules = [
        (None, "/", "allow"),
        ("a", "/", None),
        ("a", ".b", "allow"),
        ("a.b/", "", "allow"),
    ]
    for rules in ([], non_matching_rules):
        result_df = judge(spark, rules, ["x://a.b/", "x://a/", None], default="block")
        assert (
            collect_sorted_rows(result_df, "rule", "verdict") == [(None, "block")] * 3
        )


def test_rule_with_null_path_matches_every_path(spark):
    rules = [("A.org", None, "block")]
    assert (
        collect_sorted_rows(
            judged(spark, rules, ["x://a.org", "x://b.a.org/c"]), "rule"
        )
        == [("a.org",)] * 2
    )
    assert judged(spark, rules, []).count() == 0


def test_unknown_verdict_raises(spark):
    with pytest.raises(Exception, match="not a verdict: maybe"):
        judged(spark, [("a", "/", "maybe")], [])
