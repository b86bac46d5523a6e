"""Tests for URL rules, word segmentation and learned verdicts. All URLs are synthetic."""

import re
from math import log

import pytest

from netcord.llm import queries
from netcord.llm.urls import ALLOW, BLOCK, Rule, classify_urls, segment_names
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import read_table

WORD_COUNTS = {
    "free": 50,
    "bets": 10,
    "bet": 30,
    "the": 90,
    "there": 20,
    "rest": 15,
    "news": 40,
}


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def generate_segmentations(name):
    yield [name]
    for i in range(3, len(name) - 2):
        yield from ([name[:i], *rest] for rest in generate_segmentations(name[i:]))


def cost(words):
    log_total = log(sum(WORD_COUNTS.values()))
    return sum(
        log_total - log(WORD_COUNTS.get(word, 26 ** -len(word))) for word in words
    )


def test_viterbi_finds_minimum_cost_segmentation(spark):
    names = (
        "freebets therest therenews xqzfreebetsabcd thefreenewsbet m unknown".split()
    )
    names_df = spark.createDataFrame(
        [(name,) for name in [*names, "m", "", None]], "name string"
    )
    counts_df = spark.createDataFrame(
        list(WORD_COUNTS.items()), "word string, count long"
    )
    actual = dict(segment_names(names_df, counts_df).collect())
    assert actual == {
        name: min(generate_segmentations(name), key=cost) for name in names
    }
    assert actual["xqzfreebetsabcd"] == ["xqz", "free", "bets", "abcd"]


def test_parses_host_and_path_and_matches_longest_rule(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/A?x=/es/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "https://a.example.com/en/#top": ("a.example.com", "/en/", "example.com/en/"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/"),
        "https://example.com?to=http://b.net/es/": ("example.com", "", None),
        "ftp://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/"),
        "http://ÄB.net:80/es/": ("Äb.net:80", "/es/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    actual = collect_by_id(
        classify_urls(pages(spark, expected), queries.URL_RULES), "page_id"
    )
    assert [actual[page_id][1:4] for page_id in range(len(expected))] == list(
        expected.values()
    )
    assert [
        page_id for page_id, row in sorted(actual.items()) if row.verdict == BLOCK
    ] == [1, 5]


def test_blocks_words_cooccurring_with_seed_words(spark):
    topics = "garden recipe travel music history science".split()
    benign_urls = [f"http://{a}-{b}.org/news/{b}" for a in topics for b in topics]
    seed_urls = [f"http://{n}.lucky-casino.org/bonus-spins" for n in range(6)]
    unseen_urls = [
        "http://luckybonusspins.org/",
        "http://gardenhistory.org/",
        "http://casinobonus.org/",
    ]
    rules = [
        Rule(ALLOW, "0.lucky-casino.org"),
        Rule(ALLOW, "tie.org"),
        Rule(BLOCK, "tie.org"),
    ]
    urls = [
        *unseen_urls,
        "http://tie.org/",
        *seed_urls,
        *benign_urls,
        *[benign_urls[0]] * 500,
    ]
    actual = collect_by_id(classify_urls(pages(spark, urls), rules), "page_id")
    assert {page_id for page_id, row in actual.items() if row.verdict == BLOCK} == {
        0,
        2,
        3,
        5,
        6,
        7,
        8,
        9,
    }


def test_handles_edge_case_rows(spark):
    long_url = "http://" + "ab" * 20_000 + ".org/" + "word/" * 20_000
    rows = [
        (1, long_url),
        (2, "http://1.2.3.4/5"),
        (2, "http://1.2.3.4/5"),
        (None, "http://a.org"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string")
    pages_df = with_conflicting_columns(pages_df, "host path rule verdict wording")
    actual = classify_urls(pages_df, seed_words=()).collect()
    assert sorted(row.page_id or 0 for row in actual) == [0, 1, 2, 2]
    assert {row.verdict for row in actual} == {ALLOW}


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, [])).count() == 0


def test_unknown_verdict_raises(spark):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages(spark, []), [Rule("deny", "org")])


def test_sample_verdicts_match_rules(spark, sample):
    actual = collect_by_id(queries.url_verdicts(spark, sample), "page_id")
    for page in read_table(sample, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        rule, row = max(matching_rules, key=len, default=None), actual[page["page_id"]]
        is_spam = re.search("casino|bets|pills|adult|spam|ads-", host)
        assert row[1:5] == (
            host,
            path,
            rule,
            matching_rules.get(rule, BLOCK if is_spam else ALLOW),
        )
