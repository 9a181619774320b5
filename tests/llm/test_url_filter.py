"""Tests for URL rules on hand-written cases and for the classifier on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

from staypipe.llm.queries import URL_RULES
from staypipe.llm.url_filter import classify_urls, train_url_model
from staypipe.scratch import small_frame
from tests.comparison import assert_same_rows, explain_plan
from tests.llm.corpus import CLASHING_NAMES, with_clashing_columns, words

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
BLOCKED_WORDS = ("casino", "poker", "jackpot", "viagra", "warez", "phishing")
ALLOWED_WORDS = (
    "news",
    "report",
    "library",
    "museum",
    "science",
    "recipes",
    "travel",
    "garden",
)


def labelled_urls(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate labelled URLs with each keyword in the host or path, mixed with seed-dependent filler words."""
    rng, examples = random.Random(seed), []
    keywords = [*(BLOCKED_WORDS + ALLOWED_WORDS) * 30, *words(400, ("name", seed))]
    for word, filler in zip(keywords, words(len(keywords), seed)):
        slug = rng.choice(
            [
                word,
                f"{word}-{filler}",
                f"{filler}-{word}",
                f"{filler}{word}",
                f"{word}{filler}",
            ]
        )
        subdomain, path = rng.choice([(slug, ""), (slug, filler), (filler, slug)])
        examples.append(
            (
                f"https://{subdomain}.example.{rng.choice(['com', 'net', 'org'])}/{path}",
                word in BLOCKED_WORDS,
            )
        )
    return small_frame(spark, examples, LABELLED_URLS_SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(labelled_urls(spark))


def test_parses_host_and_path_and_applies_longest_matching_rule(frame, model):
    cases = [
        (
            "https://A.Example.NET/en/X?q=1#top",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://notexample.net/en/1", "notexample.net", "/en/1", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://news.example.net", "news.example.net", "", None, "allow"),
        ("http://news.example.net?next=/en/", "news.example.net", "", None, "allow"),
        (
            "http://news.example.net:80/fr/",
            "news.example.net:80",
            "/fr/",
            None,
            "allow",
        ),
        (
            "http://m.example.com/de/1\n2",
            "m.example.com",
            "/de/1\n2",
            "example.com/de/",
            "block",
        ),
        (
            "http://casino.example.org/fr/",
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        ("http://casino.example.org/es/", "casino.example.org", "/es/", None, "block"),
        ("x://ÉCOLE.example/a://b", "École.example", "/a://b", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified = classify_urls(
        frame([case[:1] for case in cases], "url string"), model, URL_RULES
    )
    assert_same_rows(classified.drop("score"), cases)
    assert "Exchange" not in explain_plan(classified)


def test_classifies_held_out_urls_accurately(spark, model):
    held_out = labelled_urls(spark, seed=1).subtract(labelled_urls(spark))
    classified = classify_urls(held_out, model).collect()
    assert len(classified) > 500
    assert sum(
        row.blocked == (row.verdict == "block") for row in classified
    ) > 0.95 * len(classified)


def test_allows_unknown_words_and_blocks_compounds_of_blocked_words(frame, model):
    cases = [
        ("https://riverside-bakery.example.com/opening-hours", "allow"),
        ("https://qwzx.example.org/en/17", "allow"),
        ("https://bestonlinecasinos.example.com/", "block"),
        ("https://buy-viagra-now.example.net/de/4.html", "block"),
    ]
    classified = classify_urls(frame([case[:1] for case in cases], "url string"), model)
    assert_same_rows(classified.select("url", "verdict"), cases)


def test_handles_long_url_column_name_collisions_and_empty_input(frame, model):
    pages = frame(
        [("https://news.example.org/" + "report/" * 20_000, "mine")],
        "url string, Verdict string",
    )
    (row,) = classify_urls(with_clashing_columns(pages), model).collect()
    assert list(row.asDict()) == [
        "url",
        *CLASHING_NAMES,
        "host",
        "path",
        "rule",
        "verdict",
        "score",
    ]
    assert (row.verdict, row["row"]) == ("allow", {"name": "row"})
    assert classify_urls(pages.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("examples", "verdict"),
    [
        ([], "allow"),
        ([("http://a.example/", None)], "allow"),
        ([("http://a.example/", True), (None, True)], "block"),
    ],
)
def test_handles_insufficient_training_data(frame, examples, verdict):
    model = train_url_model(frame(examples, LABELLED_URLS_SCHEMA))
    assert (
        classify_urls(frame([("http://b.example/",)], "url string"), model)
        .first()
        .verdict
        == verdict
    )
