import random
import re

import pytest
from pyspark.sql.functions import col

from tallywright.llm.cascade import MAX_CASCADE_BYTES, build_cascade, cascade_contains
from tallywright.llm.queries import URL_RULES
from tallywright.llm.url_filter import filter_urls
from tests.llm.corpus import count_rows, documents
from tests.running import get_physical_plan

PAGE = "page_id long, url string"
RULE = "verdict string, host string, path string"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        *URL_RULES,
        ("allow", "a.test", ""),
        ("block", "A.test", None),
        ("block", "test", "/x"),
    ]
    rules += [(None, "net", "/"), ("block", None, None)]
    cases = [
        (
            1,
            "https://WWW.Example.org/es/Page?x=/en/1#top",
            "www.example.org",
            "/es/Page",
            "example.org/es/",
            "block",
        ),
        (
            2,
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        (3, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (4, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (5, "http://example.org?/es/", "example.org", "", None, "allow"),
        (6, "http://shop.telecom/de/", "shop.telecom", "/de/", None, "allow"),
        (7, "x://COM/de/://org/", "com", "/de/://org/", "com/de/", "block"),
        (8, "http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        (9, "example.org/es/", "", "", None, "allow"),
        (10, "http://b.a.test/x", "b.a.test", "/x", "a.test", "block"),
        (
            11,
            "http://a.net/" + "long\n" * 20_000,
            "a.net",
            "/" + "long\n" * 20_000,
            None,
            "allow",
        ),
        *[(None, None, "", "", None, "allow"), (12, "", "", "", None, "allow")] * 2,
    ]
    result_df = filter_urls(
        documents(spark, [case[:2] for case in cases], PAGE),
        spark.createDataFrame(rules, RULE),
    )
    assert count_rows(result_df) == count_rows((case[0], *case[2:]) for case in cases)


@pytest.mark.parametrize("bits_per_key, max_bytes", [(5, MAX_CASCADE_BYTES), (16, 200)])
def test_undersized_filters_give_exact_verdicts_without_join(
    spark, bits_per_key, max_bytes
):
    rng = random.Random(1)

    def random_host_and_path(num_labels: int, path_length: int) -> tuple[str, str]:
        return ".".join(rng.choices("abcdef", k=num_labels)), "/" + "".join(
            rng.choices("xyz", k=path_length)
        )

    rules = {
        random_host_and_path(rng.randint(2, 3), rng.randint(0, 3)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(150)
    }
    pages = [
        random_host_and_path(rng.randint(1, 4), rng.randint(0, 4)) for _ in range(800)
    ]

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "block")
        )

    result_df = filter_urls(
        documents(
            spark,
            [(n, f"http://{host}{path}") for n, (host, path) in enumerate(pages)],
            PAGE,
        ),
        spark.createDataFrame(
            [(verdict, *rule) for rule, verdict in rules.items()], RULE
        ),
        default="block",
        bits_per_key=bits_per_key,
        max_cascade_bytes=max_bytes,
    )
    assert not re.search(
        "Join|Python|Pandas|Arrow|AS level_", get_physical_plan(result_df)
    )
    assert count_rows(result_df) == count_rows(
        (n, *page, *get_expected_verdict(*page)) for n, page in enumerate(pages)
    )


def test_cascade_levels_eliminate_false_positives(spark):
    all_keys_df = spark.range(20_000).select(col("id").alias("key"))
    levels = build_cascade(all_keys_df.where("key < 1000"), all_keys_df, bits_per_key=6)
    is_member = cascade_contains(
        levels, [level.column(spark) for level in levels], col("key")
    )
    assert (
        len(levels) > 2
        and all_keys_df.where(is_member != (col("key") < 1000)).isEmpty()
    )
    with pytest.raises(ValueError, match="bytes"):
        build_cascade(all_keys_df, all_keys_df, max_bytes=100)


def test_handles_empty_pages_or_rules(spark):
    assert filter_urls(
        documents(spark, [], PAGE), spark.createDataFrame(URL_RULES, RULE)
    ).isEmpty()
    result_df = filter_urls(
        documents(spark, [(1, "a://b/c")], PAGE), spark.createDataFrame([], RULE)
    )
    assert count_rows(result_df) == count_rows([(1, "b", "/c", None, "allow")])


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="malformed"):
        filter_urls(
            documents(spark, [], PAGE),
            spark.createDataFrame([("deny", "org", "/")], RULE),
        )
