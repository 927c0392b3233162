import pytest

from tallyloom.llm import urls
from tallyloom.llm.urls import apply_url_rules, build_rule_table


def evaluate_url_rules(spark, page_urls, rules, **options):
    pages = spark.createDataFrame(
        list(enumerate(page_urls)), "page_id bigint, url string"
    )
    verdicts = apply_url_rules(
        pages, build_rule_table(spark, rules), **options
    ).orderBy("page_id")
    return verdicts.select("rule", "verdict").collect()


def test_rule_precedence(spark):
    rules = [
        ("allow", "A.org", "/doc"),
        ("block", "a.org", "/docs/old"),
        ("allow", "b.org", "/"),
        ("block", "b.org", "/"),
        ("allow", "c.org", None),
        ("allow", None, "/"),
    ]
    expected = {
        "http://www.a.org/documents": ("a.org/doc", "allow"),
        "http://a.org/docs/older": ("a.org/docs/old", "block"),
        "http://aa.org/doc": (None, "block"),
        "http://b.org/": ("b.org/", "block"),
        "http://c.org": ("c.org", "allow"),
    }
    assert evaluate_url_rules(spark, expected, rules, default="block") == list(
        expected.values()
    )


def test_full_digest_resolves_hash_prefix_collisions(spark, monkeypatch):
    monkeypatch.setattr(urls, "PREFIX_BYTES", 1)
    rules = [("block", f"site{n}.org", "/") for n in range(0, 1000, 2)]
    verdicts = evaluate_url_rules(
        spark, [f"http://site{n}.org/" for n in range(1000)], rules
    )
    assert [row.verdict for row in verdicts] == ["block", "allow"] * 500


def test_empty_rule_set_returns_default_verdict(spark):
    assert evaluate_url_rules(spark, ["http://a.org/"], []) == [(None, "allow")]
