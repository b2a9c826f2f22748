"""Tests for glob matching and URL classification. All URLs are synthetic."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.llm.globs import GlobSet, escape
from plaudit.llm.queries import SITES
from plaudit.llm.url_filter import LOW_VALUE_RULES, classify_urls, site_rules
from tests.llm.corpora import assert_other_columns_preserved, make_documents_df

WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}

LONG_PATH = "/en/" + "x" * 20_000

EXPECTED_URL_RESULTS = {
    "https://Example.NET/en/1?q=/de/#top": (
        "example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://a.b.example.net/en/": (
        "a.b.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://example.org/a.net/": ("example.org", "/a.net/", None, "allow"),
    "x://É.example.com/de/\n://y": (
        "É.example.com",
        "/de/\n://y",
        "example.com/de/",
        "block",
    ),
    "http://casino-x.example.org/fr/": (
        "casino-x.example.org",
        "/fr/",
        "org/fr/",
        "allow",
    ),
    "http://casino-x.example.org": ("casino-x.example.org", "", "gambling", "block"),
    "http://roads.example.org/ads.x": ("roads.example.org", "/ads.x", None, "allow"),
    "http://example.org/a/b.zip?c": ("example.org", "/a/b.zip", "binary file", "block"),
    f"http://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    **dict.fromkeys([None, "", "://", "example.net/"], ("", "", None, "allow")),
}


def matches(glob, text):
    regex = re.sub(
        r"\*\*|.", lambda token: WILDCARDS.get(token[0], re.escape(token[0])), glob
    )
    return re.fullmatch(regex, text) is not None


@given(
    st.lists(st.text("aé/*?", max_size=7), max_size=40),
    st.lists(st.text("aé/日", max_size=8)),
)
@settings(deadline=None, max_examples=300)
def test_glob_set_matches_regex_reference(globs, texts):
    expected = [
        next((i for i, g in enumerate(globs) if matches(g, text)), -1) for text in texts
    ]
    assert GlobSet(globs).first_match(pa.array(texts, pa.string())).tolist() == expected


def test_patterns_span_machine_words_and_can_be_escaped():
    literals = [f"{'ab' * n}*?\\" for n in range(70)]
    match_indices = GlobSet(list(map(escape, literals))).first_match(
        pa.array([*literals, "abx?\\"])
    )
    assert match_indices.tolist() == [*range(70), -1]


def test_applies_longest_site_rule_with_wildcard_fallback(spark):
    rows = [
        (None if i % 5 else 1, url)
        for i, url in enumerate([*EXPECTED_URL_RESULTS, *EXPECTED_URL_RESULTS])
    ]
    classified_df = classify_urls(
        make_documents_df(spark, rows, ("page_id", "url")), [*SITES, *LOW_VALUE_RULES]
    )
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert [(row.url, row[1:]) for row in actual] == [
        (url, EXPECTED_URL_RESULTS[url]) for _, url in rows
    ]
    assert_other_columns_preserved(classified_df, ["host", "rule"])


def test_tied_rules_block_and_unmatched_urls_use_default(spark):
    pages_df = make_documents_df(
        spark, [(1, "x://a.example"), (2, "x://a.examples")], ("page_id", "url")
    )
    rules = site_rules([("allow", "example", ""), ("block", "Example", "")])
    assert [row.verdict for row in classify_urls(pages_df, rules).collect()] == [
        "block",
        "allow",
    ]
    assert {row.verdict for row in classify_urls(pages_df, [], "block").collect()} == {
        "block"
    }
