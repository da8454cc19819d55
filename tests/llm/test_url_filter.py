"""Tests for URL rule matching, using explicit cases and a brute-force reference."""

import random

from lotledger.llm.queries import URL_RULES
from lotledger.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tests.helpers import to_multiset, collect_dicts, make_df
from tests.llm.samples import preserves_clashing_columns, with_clashing_columns

RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def pages(spark, urls):
    return with_clashing_columns(make_df(spark, "url string", [(url,) for url in urls]))


def test_parses_and_classifies_urls(spark):
    long_host = "a." * 5000 + "com"
    long_path = "/de/" + "x" * 100_000
    cases = [
        (
            "http://Example.ORG/es/1?a#b",
            "example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://m.example.org/en/17",
            "m.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        (
            "http://m.example.org/en/17",
            "m.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("x://com/de/?u=http://org/", "com", "/de/", "com/de/", BLOCK),
        ("://É.com/fr/\nx", "É.com", "/fr/\nx", "com/fr/", ALLOW),
        (f"http://{long_host}{long_path}", long_host, long_path, "com/de/", BLOCK),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    classified_rows = collect_dicts(
        classify_urls(
            pages(spark, [c[0] for c in cases]), create_rule_table(spark, URL_RULES)
        )
    )
    assert to_multiset(
        tuple(row[name] for name in RESULT_COLUMNS) for row in classified_rows
    ) == to_multiset(cases)
    assert all(
        preserves_clashing_columns(row, *RESULT_COLUMNS) for row in classified_rows
    )


def test_handles_prefix_collisions_ties_and_edge_case_rules_without_broadcast(
    spark, as_if_large
):
    rng = random.Random(5)

    def make_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_path_chars)))

    def build_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
            for verdict, rule_host, path_prefix in [*rules, (ALLOW, "c.c", "")]
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, BLOCK, None))
        return f"http://{host}{path}", host, path, rule, verdict

    rules = [(rng.choice([ALLOW, BLOCK]), *make_host_and_path(3, 4)) for _ in range(80)]
    edge_case_rules = [
        (ALLOW, "C.c", None),
        (None, "a", "/"),
        (ALLOW, None, "/"),
        (ALLOW, "", ""),
    ]
    expected = [build_expected_row(*make_host_and_path(4, 6)) for _ in range(400)]
    urls_df = pages(spark, [row[0] for row in expected])
    classified_df = classify_urls(
        urls_df,
        create_rule_table(spark, rules + edge_case_rules),
        default=BLOCK,
        prefix_bytes=1,
    )
    assert to_multiset(classified_df.select(*RESULT_COLUMNS)) == to_multiset(expected)


def test_handles_empty_url_or_rule_table(spark):
    assert (
        collect_dicts(
            classify_urls(pages(spark, []), create_rule_table(spark, URL_RULES))
        )
        == []
    )
    classified_df = classify_urls(
        pages(spark, ["http://a/b"]), create_rule_table(spark, [])
    )
    assert to_multiset(classified_df.select(*RESULT_COLUMNS)) == to_multiset(
        [("http://a/b", "a", "/b", None, ALLOW)]
    )
