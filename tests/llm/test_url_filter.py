"""Tests for URL filter rules and path templates. All URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_matches_sql,
    collect_sorted,
    create_df,
    get_physical_plan,
)
from tillroll.llm import queries, url_filter
from tillroll.llm.recipe import URL_RULES
from tillroll.llm.url_filter import Rule, classify_urls, label_by_content
from tillroll.sources.scratch import materialize

SEGMENT_NAMES = [first + second for first in "abcde" for second in "vwxyz"]


def run_url_filter(spark, urls, labelled_urls=(), rules=()):
    pages = create_df(spark, list(enumerate(urls)), "page_id long, url string")
    pages = pages.withColumns(
        dict.fromkeys(["host", "Verdict", "shape_id", "is_bad"], F.lit("x"))
    )
    labels = create_df(spark, labelled_urls, "url string, is_bad boolean")
    return collect_sorted(classify_urls(pages, labels, rules), "page_id")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://M.Example.NET/en/A?x=/#y": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/#a": ("planet", "/", None, "allow"),
        "://\u00c9.org/fr/\n://b.net/": (
            "\u00c9.org",
            "/fr/\n://b.net/",
            "org/fr/",
            "allow",
        ),
        "x://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*URL_RULES, Rule("allow", "tie.test"), Rule("block", "tie.test")]
    rows = run_url_filter(spark, [*cases, *cases], [(None, None)], rules)
    actual = [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]
    assert actual == [*cases.values()] * 2


@pytest.fixture(scope="module")
def learned(spark):
    labelled_urls = [
        (f"http://a.test/{section}/{n}", False)
        for section in ("news", "blog")
        for n in range(30)
    ]
    labelled_urls += [(f"http://b.test/tag/{n}.html", True) for n in range(30)]
    labelled_urls += [(f"http://b.test/post/{n}.html", False) for n in range(30)]
    labelled_urls += [
        (f"http://c.test/user/{name}/ads", True) for name in SEGMENT_NAMES
    ]
    labelled_urls += [
        (f"http://c.test/user/{name}/about", False) for name in SEGMENT_NAMES
    ]
    labelled_urls += [
        (f"http://d.test/{a}/{b}", a == b)
        for a in "pq"
        for b in "pq"
        for _ in range(20)
    ]
    labelled_urls += [("http://e.test/once", True)]
    urls = [
        "http://a.test/news/777",
        "http://a.test/blog/778/",
        "http://b.test/tag/999.html",
        "http://b.test/post/999.html",
        "http://c.test/user/newcomer/ads",
        "http://c.test/user/newcomer/about",
        "http://d.test/p/p",
        "http://d.test/p/q",
        "http://e.test/once",
        "http://f.test/tag/999.html",
        "http://g.test" + "/deep" * 5000,
    ]
    return run_url_filter(spark, urls, labelled_urls)


def get_template_verdicts(rows):
    return [(row["template"], row["verdict"]) for row in rows]


def test_merges_branches_with_similar_labels(learned):
    assert get_template_verdicts(learned[:2]) == [("/*/{n}", "allow")] * 2


def test_blocks_unlabelled_urls_matching_bad_template(learned):
    assert get_template_verdicts(learned[2:4]) == [
        ("/tag/{n}.html", "block"),
        ("/post/{n}.html", "allow"),
    ]


def test_aggregates_labels_across_wildcard_segment(learned):
    assert get_template_verdicts(learned[4:6]) == [
        ("/user/*/ads", "block"),
        ("/user/*/about", "allow"),
    ]


def test_does_not_merge_branches_that_differ_at_deeper_levels(learned):
    assert get_template_verdicts(learned[6:8]) == [("/p/p", "block"), ("/p/q", "allow")]


def test_single_label_is_smoothed_and_unseen_hosts_use_global_prior(learned):
    global_bad_share = 96 / 251
    assert learned[8]["bad_share"] == pytest.approx(
        (1 + 4 * (1 + 4 * global_bad_share) / 5) / 5
    )
    assert learned[9]["bad_share"] == pytest.approx(global_bad_share)
    assert [row["verdict"] for row in learned[8:]] == ["allow"] * 3
    assert learned[10]["template"] == "/*" * 5000


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []) == []


def test_content_labels_use_only_visible_text(spark):
    bodies = [
        "<p>words</p><script>$$$ && |||</script>",
        "<p>buy&amp;&amp; now!!",
        "<p>",
        None,
    ]
    pages = create_df(spark, list(zip("abcd", bodies)), "url string, html string")
    labels = [row["is_bad"] for row in collect_sorted(label_by_content(pages), "url")]
    assert labels == [False, True, None, None]


def test_query_applies_rules_without_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch
):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(url_filter, "materialize", materialize_spy)
    result = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "url_rule_matches")
    matched_rules = {
        (row.rule, row.verdict) for row in result.where("rule IS NOT NULL").collect()
    }
    assert matched_rules == {(rule.name, rule.verdict) for rule in URL_RULES}
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_physical_plan(result) + str(plans),
    )
