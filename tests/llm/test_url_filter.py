import random
import re
import string

import duckdb
import pytest

from recension.llm import queries, queries_sql
from recension.llm.url_filter import RULE_SCHEMA, apply_url_rules
from recension.plans.sizes import create_local_df
from tests.helpers import (
    LARGE_DATA_CONF,
    create_df,
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
    settings,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, add_conflicting_columns

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_df(
        spark, [{"url": url, "verdict": 5} for url in urls], "url string, verdict int"
    )
    return apply_url_rules(
        add_conflicting_columns(pages_df),
        create_local_df(spark, rules, RULE_SCHEMA),
        **options,
    )


def reference_url_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (match[1].translate(ASCII_LOWERCASE_MAP), match[2]) if match else ("", "")
    )
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_production_rules_on_edge_case_urls(spark):
    # Synthetic URLs.
    expected = [
        (
            "https://WWW.Example.ORG/es/1?x=/en/#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("http://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
        ("://com/fr/a://org/", "com", "/fr/a://org/", "com/fr/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(spark, [row[0] for row in expected], queries.URL_RULES)
    assert collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)
    assert result_df.columns == [
        "url",
        "verdict",
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule",
    ]
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_query_plan(result_df))


def test_deeply_nested_rules_across_range_partitions_match_brute_force(spark):
    rng = random.Random(3)

    def generate_host_and_path(max_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_length))
        )
        return host, "/" + "".join(rng.choices("xy/é", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(150)
    ] + [("block", "b", "")]
    urls = (
        ["s://" + "".join(generate_host_and_path(4)) for _ in range(600)]
        + ["s://a.b/xy"] * 300
        + ["s://" + "a." * 9000 + "b"]
    )
    with settings(
        spark,
        LARGE_DATA_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        actual = collect_sorted_rows(
            run_url_filter(spark, urls, rules), "url", "host", "path", "rule", "verdict"
        )
    assert actual == sort_rows(reference_url_verdict(url, rules) for url in urls)


def test_handles_empty_tables_and_incomplete_rules(spark):
    assert run_url_filter(spark, [], queries.URL_RULES).count() == 0
    assert collect_sorted_rows(
        run_url_filter(spark, ["s://a/"], [], default="block"), "rule", "verdict"
    ) == [(None, "block")]
    incomplete_rules = [("block", "A", None), ("block", None, "/"), ("block", "", "")]
    assert collect_sorted_rows(
        run_url_filter(spark, ["s://a", None], incomplete_rules), "rule", "verdict"
    ) == [(None, "allow"), ("a", "block")]
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], [("deny", "a", "/")])


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        expected = conn.sql(queries_sql.URL_VERDICTS).to_arrow_table()
    assert collect_sorted_rows(
        queries.url_verdicts(spark, str(data_dir))
    ) == collect_sorted_rows(expected)
