import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import row_counts, frame_with_extra_columns, frame
from wickline.llm.prefix_sweep import with_prefix_stack
from wickline.llm.queries import URL_RULES
from wickline.llm.url_rules import apply_url_rules, create_rule_table

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"

# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "http:///en/",
    "http://com/",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/Page#top",
    "http://www.example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com.example.org/en/",
    "http://example.com:8080/en/",
    "http://user@example.com/en/",
    "http://example.com./en/",
    "http://a..example.com/en/",
    "http://ÉX.example.net/es/\U0010ffff\n",
    "x?to=http://example.net/fr/://",
    "http://example.net/es/" + "long/" * 20_000,
]


def assert_verdicts_match_reference(spark, pages, rules):
    verdicts_df = apply_url_rules(
        frame_with_extra_columns(spark, pages, PAGES_SCHEMA),
        frame(spark, rules, RULES_SCHEMA),
    )
    assert row_counts(verdicts_df) == Counter(
        (page_id, *brute_force.url_verdict(url, rules)) for page_id, url in pages
    )


def test_handles_edge_case_null_and_duplicate_pages(spark):
    assert_verdicts_match_reference(
        spark,
        [
            *enumerate(EDGE_CASE_URLS),
            *enumerate(EDGE_CASE_URLS),
            (None, EDGE_CASE_URLS[8]),
        ],
        URL_RULES,
    )


def test_nested_and_conflicting_rules_match_brute_force(session):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices("ab/é", k=rng.randint(0, 5)))

    rules = [
        (
            rng.choice(["allow", "block"]),
            random_host(),
            random_path()[: rng.randint(0, 5)],
        )
        for _ in range(500)
    ]
    assert_verdicts_match_reference(
        session,
        [(i, f"https://{random_host()}{random_path()}") for i in range(1500)],
        rules,
    )


def test_invalid_rules_are_ignored_and_null_path_matches_all_paths(spark):
    rules = [
        ("block", None, "/"),
        (None, "com", "/"),
        ("maybe", "com", "/"),
        ("block", "", ""),
        ("block", "ORG", None),
    ]
    pages_df = frame(
        spark, [(1, "http://example.com/"), (2, "http://example.org")], PAGES_SCHEMA
    )
    verdicts_df = apply_url_rules(pages_df, frame(spark, rules, RULES_SCHEMA))
    assert set(row_counts(verdicts_df, "page_id", "rule", "verdict")) == {
        (1, None, "allow"),
        (2, "org", "block"),
    }


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            frame(spark, [], PAGES_SCHEMA), create_rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
    verdicts_df = apply_url_rules(
        frame(spark, [(1, "http://example.com/")], PAGES_SCHEMA),
        create_rule_table(spark, []),
        default="block",
    )
    assert row_counts(verdicts_df, "rule", "verdict") == {(None, "block"): 1}


def test_hot_key_is_distributed_across_partitions(spark):
    rows = spark.range(8000).withColumn(
        "key", F.expr("if(id % 2 = 0, 'hot', string(id))")
    )
    prefixes_df = frame(
        spark, [("h", 1), ("hot", 2), ("hotter", 3)], "prefix string, value int"
    )
    result_df = with_prefix_stack(
        rows, F.col("key"), F.col("id"), prefixes_df
    ).withColumn("task", F.spark_partition_id())
    rows = result_df.collect()
    assert all(row.stack == ([1, 2] if row.key == "hot" else []) for row in rows)
    assert len(rows) == 8000
    assert max(Counter(row.task for row in rows).values()) < 2000
