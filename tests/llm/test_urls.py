"""Test URL parsing, rule matching and model-based classification. All URLs are synthetic."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, format_string

from airshed.llm.queries import URL_RULES
from airshed.llm.url_labels import build_seed_labels
from airshed.llm.urls import UrlRule, classify_urls, train_url_model
from tests.samples import make_df, collect_dicts


def collect_url_verdicts(spark, urls, model=None, rules=URL_RULES):
    rows = collect_dicts(
        classify_urls(
            make_df(spark, "url string", [(url,) for url in urls]), model, rules
        )
    )
    return {row["url"]: row for row in rows}


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(build_seed_labels(spark))


def test_parses_host_and_path(spark, model):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "example.com/en/": ("", ""),
        "HTTP://WWW.Éxample.COM": ("www.Éxample.com", ""),
        "http://example.com?x=/a#b": ("example.com", ""),
        "x://me@example.com:80/A/b://c#d?e": ("me@example.com:80", "/A/b://c"),
        ":///line\nbreak": ("", "/line\nbreak"),
        "http://example.org/"
        + "long/" * 100_000: ("example.org", "/" + "long/" * 100_000),
    }
    rows = collect_url_verdicts(spark, expected, model)
    assert {url: (row["host"], row["path"]) for url, row in rows.items()} == expected
    assert (rows[None]["rule"], rows[None]["verdict"], rows[None]["block_score"]) == (
        None,
        "allow",
        0.0,
    )


def test_longest_matching_rule_overrides_model(spark, model):
    expected = {
        "http://casino.example.com/de/": ("com/", "allow"),
        "http://library.example.com/en/1": ("example.com/en/", "block"),
        "http://a.WWW.example.com/en/": ("www.example.com/en/", "allow"),
        "http://awww.example.com/en/": ("example.com/en/", "block"),
        "http://example.com/EN/": ("com/", "allow"),
        "http://net/es/": ("net/es/", "block"),
        "http://library.example.net/fr": (None, "allow"),
        "http://casino.example.com": (None, "block"),
    }
    assert {
        url: (row["rule"], row["verdict"])
        for url, row in collect_url_verdicts(spark, expected, model).items()
    } == expected


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [UrlRule("allow", "example.org", "/"), UrlRule("block", "org", "/section/")]
    assert [
        row["verdict"]
        for row in collect_url_verdicts(
            spark, ["http://example.org/section/"], None, rules
        ).values()
    ] == ["block"]


def test_model_generalizes_to_unseen_hostnames(spark, model):
    blocked_names = "grandcasino poker-night88 megaslots adult-tube xxxfilms "
    blocked_names += "cheapviagra pills4you popup-track spamlinks keygens"
    allowed_names = (
        "riverside-library cookbook physicsforum village-news beekeeping garcia "
    )
    allowed_names += "olsen-bakery trailmaps vuxetra choir"
    expected = {
        f"https://m.{name}.example.org/pl/{n}.html": verdict
        for verdict, names in (("block", blocked_names), ("allow", allowed_names))
        for n, name in enumerate(names.split())
    }
    assert (
        sum(
            row["verdict"] == expected[url]
            for url, row in collect_url_verdicts(spark, expected, model, ()).items()
        )
        >= 18
    )


@pytest.mark.parametrize(
    "labels",
    [[], [("http://example.org/", True), (None, False), ("http://example.net/", None)]],
)
def test_training_returns_none_with_fewer_than_two_classes(spark, labels):
    assert (
        train_url_model(make_df(spark, "url string, blocked boolean", labels)) is None
    )


def test_model_works_after_session_uses_observation(spark, model):
    spark.range(1).observe(Observation(), count("*")).collect()
    executor_urls_df = spark.range(1).select(
        format_string("http://casino.example.org/%d", "id").alias("url")
    )
    assert [
        row["verdict"] for row in collect_dicts(classify_urls(executor_urls_df, model))
    ] == ["block"]
