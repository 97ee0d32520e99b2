"""Tests for URL filter rules and the fallback model for unmatched URLs. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import lit

from chalklake.llm import queries
from chalklake.llm.starter_labels import generate_labelled_urls
from chalklake.llm.url_filter import classify_urls, train_url_model
from chalklake.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan

CASES = {
    "https://WWW.Example.com/en/a?b=/c#d": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://casino-poker.com/": ("casino-poker.com", "/", "com/", "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "x://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
    "http://library.net:80/es/": ("library.net:80", "/es/", None, "allow"),
    "http://ÉCOLE.org/a\nb": ("École.org", "/a\nb", None, "allow"),
    "https://mega-casino.example.org/de/1": (
        "mega-casino.example.org",
        "/de/1",
        None,
        "block",
    ),
    "https://example.org/en/cheap-viagra-pills": (
        "example.org",
        "/en/cheap-viagra-pills",
        None,
        "block",
    ),
    "https://museum.org/"
    + "1/" * 50_000: ("museum.org", "/" + "1/" * 50_000, None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(generate_labelled_urls(spark))


def make_pages_df(spark, urls):
    pages_df = spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )
    return pages_df.withColumns(
        dict.fromkeys(["host", "path", "rule", "fit"], lit("mine"))
    )


@pytest.mark.parametrize("urls", [[*CASES, *CASES], []], ids=["repeated", "none"])
def test_applies_longest_matching_rule_with_model_fallback(spark, model, urls):
    classified_df = classify_urls(make_pages_df(spark, urls), model, queries.URL_RULES)
    assert_same_rows(
        classified_df.drop("block_probability"), [(None, *CASES[url]) for url in urls]
    )


def test_model_is_accurate_on_held_out_urls(spark, model):
    classified_df = classify_urls(
        generate_labelled_urls(spark, rows=1000, seed=1).withColumnRenamed(
            "blocked", "page_id"
        ),
        model,
    )
    assert classified_df.filter("page_id = (verdict = 'block')").count() >= 970


@pytest.mark.parametrize(
    ("labels", "verdict"),
    [("false", "allow"), ("NOT blocked", "allow"), ("blocked", "block")],
)
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, labels, verdict
):
    model = train_url_model(generate_labelled_urls(spark, rows=20).filter(labels))
    assert (
        classify_urls(make_pages_df(spark, ["https://example.org/"]), model)
        .first()
        .verdict
        == verdict
    )


def test_pages_are_classified_in_jvm_without_reading_html(spark, medium_dir, model):
    classified_df = classify_urls(read_table(spark, medium_dir, "pages"), model)
    assert not re.search("Python|Arrow|Exchange|html", get_physical_plan(classified_df))
    assert (
        classified_df.filter("(verdict = 'block') = contains(host, '-')").count()
        >= 0.98 * classified_df.count()
    )
