"""Test URL template classification and static rule overrides on synthetic sites."""

from __future__ import annotations

from collections import Counter

import pytest

from burstwatch.llm import queries
from burstwatch.llm.url_templates import ALLOW, Rule, TemplateTree, TreeSettings
from tests.builders import to_multiset
from tests.llm.corpora import (
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

SLUGS = [first + second for first in SYLLABLES for second in SYLLABLES]


def fit(spark, labelled_urls: list[tuple], **settings) -> TemplateTree:
    labelled_df = spark.createDataFrame(labelled_urls, "url string, is_bad boolean")
    return TemplateTree.fit(
        with_conflicting_columns(labelled_df), TreeSettings(**settings)
    )


def judge(spark, tree: TemplateTree, urls, *rules: Rule):
    return tree.judge(
        with_conflicting_columns(table(spark, enumerate(urls), "pages")), rules
    )


def test_classifies_unseen_urls_by_host_templates(spark):
    labelled_urls = []
    for n, slug in enumerate(SLUGS[:60]):
        labelled_urls += [
            (f"http://a.example/{section}/{slug}", n % 20 > 0)
            for section in ("tag", "search")
        ]
        labelled_urls += [
            (f"http://a.example/{section}/{slug}", n % 20 == 0)
            for section in ("news", "blog")
        ]
        labelled_urls += [
            (f"http://b.example/tag/{slug}", False),
            (f"http://b.example/tag/{n}", None),
        ]
        labelled_urls += [(f"http://c.example/{slug}/print-{n}", True)]
        labelled_urls += [(f"http://c.example/{slug}/{n:032x}", False)]
    expected = {
        "http://a.example/tag/unseen?x=1": ("/search|.../*", "block"),
        "https://A.example/search/7": ("/search|.../*", "block"),
        "http://a.example/search/help": ("/search|.../*", "allow"),
        "http://a.example/news/unseen": ("/blog|.../*", "allow"),
        "http://a.example/tag": ("/search|...", "allow"),
        "http://a.example/tag/x/deeper": ("/search|.../*/*", "allow"),
        "http://b.example/tag/unseen": ("/*/*", "allow"),
        "http://c.example/unseen/print-98765": ("/*/print-{n}", "block"),
        "http://c.example/*/123e4567-e89b-12d3-a456-426614174000": ("/*/{id}", "allow"),
        "http://unseen.example/tag/x": ("/*/*", "allow"),
    }
    verdicts_df = judge(
        spark, fit(spark, labelled_urls), expected, Rule(ALLOW, "example", "/search/h")
    )
    assert {
        row.url: (row.template, row.verdict) for row in verdicts_df.collect()
    } == expected


def test_purity_smoothing_prevents_blocking_on_single_bad_page(spark):
    labelled_urls = [
        ("x://one/p", True),
        *[("x://many/p", True)] * 19,
        *[("x://good/p", False)] * 80,
    ]
    verdicts = judge(
        spark, fit(spark, labelled_urls), ["x://one/p", "x://many/p"]
    ).collect()
    assert {row.host: (row.purity, row.verdict) for row in verdicts} == {
        "one": (pytest.approx((1 + 4 * (1 + 4 * 0.2) / 5) / 5), "allow"),
        "many": (pytest.approx((19 + 4 * (19 + 4 * 0.2) / 23) / 23), "block"),
    }


def test_paths_beyond_max_depth_share_one_template(spark):
    labelled_urls = [
        ("x://trap" + "/a" * depth, depth > 2)
        for depth in [2] * 30 + list(range(3, 33))
    ]
    verdicts_df = judge(
        spark, fit(spark, labelled_urls, max_depth=2), ["x://trap" + "/a" * 50_000]
    )
    assert to_multiset(verdicts_df, "template", "verdict") == {("/*/*/*", "block"): 1}


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://com/?u=http://b.net/es/": ("com", "/", "com/", "allow"),
        "http://É.EXAMPLE.com/en/X#y": (
            "É.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/\n://": ("a.net", "/fr/\n://", "net/fr/", "block"),
        "http://a.net/FR/": ("a.net", "/FR/", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.net#/es/": ("a.net", "", None, "allow"),
    }
    pages = [(None, url) for url in expected] * 2
    verdicts_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert to_multiset(verdicts_df, "host", "path", "rule", "verdict") == Counter(
        [*expected.values()] * 2
    )


def test_job_learns_to_block_template_of_low_quality_pages(spark, tmp_path):
    low_quality_html = [
        "<p>buy</p> " * 90,
        "<script>" + generate_text(0, 90),
        generate_text(0, 90).replace(" ", "!! "),
    ]
    pages = [
        (n, f"http://a.org/offers/{n}", low_quality_html[n % 3]) for n in range(30)
    ]
    pages += [
        (n, f"http://a.org/essays/{n}", f"<p>{generate_text(n, 90)}</p>")
        for n in range(30, 60)
    ]
    pages += [
        (60, "http://a.org/offers/60", None),
        (61, "http://a.org/essays/61", None),
    ]
    verdicts_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert to_multiset(verdicts_df, "template", "verdict") == {
        ("/offers/*", "block"): 31,
        ("/essays/*", "allow"): 31,
    }
