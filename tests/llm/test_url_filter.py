"""Tests for URL rule matching against a brute-force reference implementation."""

import random
import re
from pathlib import Path

from pyspark.sql import functions as F

from featureline import llm
from featureline.llm.queries import URL_RULES, url_verdicts
from featureline.llm.ranges import compute_balanced_ranges
from featureline.llm.url_filter import apply_url_rules, create_rule_table
from featureline.plans.sql import read_statements
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, make_df, settings

RULES_SCHEMA = "action string, host string, path string"


def pages(spark, rows):
    return make_df(spark, "page_id bigint, url string", rows)


def reference_rule_match(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(h + p), len(h), action, h + p)
        for action, h, p in rules
        if (not h or f".{host}".endswith(f".{h}")) and path.startswith(p)
    ]
    *_, action, rule = max(matches, default=("allow", None))
    return host, path, rule, action


def test_edge_case_urls_get_expected_verdicts(spark):
    long_path = "/en/" + "x" * 200_000
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "", "", "", None, "allow"),
        (3, "example.net/de/", "", "", None, "allow"),
        (4, "http://a.NET", "a.net", "", None, "allow"),
        (5, "http://net/?q=/en/", "net", "/", "net/", "block"),
        (5, "http://net/?q=/en/", "net", "/", "net/", "block"),
        (
            None,
            "x://Ä.Example.net/en/#://org/fr/",
            "Ä.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        (6, "http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (7, "http://example.net/EN/\n", "example.net", "/EN/\n", "net/", "block"),
        (8, "http://example.com/de", "example.com", "/de", None, "allow"),
        (
            9,
            "http://example.com/de/\U0010ffff!",
            "example.com",
            "/de/\U0010ffff!",
            "example.com/de/",
            "block",
        ),
        (10, "http://internet/", "internet", "/", None, "allow"),
        (11, "http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            12,
            f"://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages(spark, [c[:2] for c in cases])),
        create_rule_table(spark, URL_RULES),
    )
    assert_same_rows(verdicts_df, [(c[0], *c[2:]) for c in cases])


def test_nested_and_tied_rules_match_reference_with_skewed_urls(spark):
    rng = random.Random(0)

    def random_host(min_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(min_labels, 4))
        )

    def random_path():
        return "".join(["/", *rng.choices("xy/", k=rng.randint(0, 5))])[
            : rng.randint(0, 9)
        ]

    rules = [
        (rng.choice(["allow", "block"]), random_host(1), random_path())
        for _ in range(300)
    ] + [("block", "", "/xyx")]
    rows = [(n, f"http://{random_host(0)}{random_path()}") for n in range(2000)] + [
        (0, "http://a.a.b/xy")
    ] * 1000
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        verdicts_df = apply_url_rules(
            pages(spark, rows), make_df(spark, RULES_SCHEMA, rules)
        )
        assert_same_rows(
            verdicts_df,
            [(page_id, *reference_rule_match(url, rules)) for page_id, url in rows],
        )


def test_bare_hosts_null_rule_fields_and_custom_default_verdict(spark):
    rules_df = make_df(
        spark,
        RULES_SCHEMA,
        [("ALLOW", "Good.org", None), (None, None, "/advertising/")],
    )
    pages_df = pages(
        spark,
        [
            (1, "http://me:pw@good.org.:80"),
            (2, "http://good.org/advertising/"),
            (3, "http://x.org/"),
        ],
    )
    verdicts_df = apply_url_rules(pages_df, rules_df, "review", bare_hosts=True).select(
        "page_id", "host", "verdict"
    )
    assert_same_rows(
        verdicts_df,
        [(1, "good.org", "allow"), (2, "good.org", "block"), (3, "x.org", "review")],
    )


def test_empty_tables(spark):
    assert (
        apply_url_rules(pages(spark, []), create_rule_table(spark, [])).collect() == []
    )
    assert (
        apply_url_rules(
            pages(spark, [(1, "http://a.net/")]), create_rule_table(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )


def test_ranges_are_balanced_for_skewed_values(spark):
    df = spark.range(50_000).select((F.col("id") ** 4).alias("value"))
    ranges = compute_balanced_ranges(df, F.col("value"), 20)
    sizes = [
        row["count"]
        for row in ranges.number(df, "n", F.col("value")).groupBy("n").count().collect()
    ]
    assert len(sizes) == ranges.count and max(sizes) < 2 * 50_000 / 20


def test_url_verdicts_match_reference_sql(spark, medium_dir):
    statement = read_statements(Path(llm.__file__).parent)["url_verdicts"]
    assert_matches_sql(url_verdicts(spark, medium_dir), statement, medium_dir)
