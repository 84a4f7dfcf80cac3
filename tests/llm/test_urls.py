"""Tests for URL filtering rules. All URLs are made up for the tests."""

import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm.jobs import SITE_RULES, URL_VERDICTS_SQL, url_verdicts
from termloom.llm.texts import Texts
from termloom.llm.urls import ALLOW, BLOCK, GlobAutomaton, UrlRule, classify_urls
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents_df

SCHEMA = "page_id long, url string"

CASES = {
    "https://A.Example.NET/en/x?q#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
        None,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK, None),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK, None),
    "http://net/": ("net", "/", "net/", BLOCK, None),
    "http://a.net": ("a.net", "", None, ALLOW, None),
    "http://a.net?/x": ("a.net", "", None, ALLOW, None),
    "http://a.net:80/": ("a.net:80", "/", None, ALLOW, None),
    "http://a.com/b.net/://org/fr/": ("a.com", "/b.net/://org/fr/", None, ALLOW, None),
    "x://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", ALLOW, None),
    "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", ALLOW, None),
    "http://m.big-casino.org": ("m.big-casino.org", "", None, BLOCK, "*-casino.*"),
    "http://roads.org/casino.html": ("roads.org", "/casino.html", None, ALLOW, None),
    "http://a.org/blog/wp-admin/x": (
        "a.org",
        "/blog/wp-admin/x",
        None,
        BLOCK,
        "**/wp-admin/",
    ),
    "http://example.com/de/"
    + "x"
    * 20_000: ("example.com", "/de/" + "x" * 20_000, "example.com/de/", BLOCK, None),
    "example.net/en/": ("", "", None, ALLOW, None),
    "": ("", "", None, ALLOW, None),
    None: ("", "", None, ALLOW, None),
}


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_urls(
        make_documents_df(spark, [*CASES, (None, None), (None, None)], SCHEMA),
        SITE_RULES,
    )
    assert collect_sorted_rows(classified_df) == [(None, *CASES[None])] * 2 + [
        (n, *row) for n, row in enumerate(CASES.values())
    ]


def test_block_rule_wins_ties_and_default_applies_without_rules(spark):
    pages_df = make_documents_df(spark, ["http://ab.org/"], SCHEMA)
    tied_rules = [UrlRule(ALLOW, "?b.org"), UrlRule(BLOCK, "a?.org")]
    assert collect_sorted_rows(
        classify_urls(pages_df, tied_rules), "rule", "verdict"
    ) == [("a?.org", BLOCK)]
    assert collect_sorted_rows(
        classify_urls(pages_df, [], [], default=BLOCK), "rule", "verdict"
    ) == [(None, BLOCK)]
    assert (
        classify_urls(make_documents_df(spark, [], SCHEMA), tied_rules).collect() == []
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text("aé.*?", min_size=2, max_size=5), st.text("aé/*?", max_size=5)
        ),
        max_size=40,
    ),
    st.lists(
        st.tuples(st.text("aé.", max_size=6), st.text("aé/.", max_size=6)),
        min_size=1,
        max_size=10,
    ),
)
def test_automaton_matches_regex_across_word_boundaries(globs, urls):
    def glob_to_regex(glob: str) -> str:
        return "".join(
            {"*": ".*", "?": "."}.get(char, re.escape(char)) for char in glob
        )

    def matches(glob: tuple[str, str], host: str, path: str) -> bool:
        return bool(
            re.fullmatch(rf"(.*\.)?{glob_to_regex(glob[0])}", host)
            and re.match(glob_to_regex(glob[1]), path)
        )

    automaton = GlobAutomaton([UrlRule(BLOCK, *glob) for glob in globs])
    actual = automaton.first_fits(
        Texts.of(pa.array([f".{host}/{path}".encode() for host, path in urls]))
    )
    assert actual.tolist() == [
        next((n for n, glob in enumerate(globs, 1) if matches(glob, *url)), 0)
        for url in urls
    ]


def test_rule_is_validated_on_construction():
    with pytest.raises(ValueError, match="slash"):
        UrlRule(BLOCK, "example.org/path")


def test_job_matches_reference_query(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/pages.parquet").create_view("pages")
    assert collect_sorted_rows(url_verdicts(spark, sample)) == sorted(
        connection.sql(URL_VERDICTS_SQL).fetchall()
    )
