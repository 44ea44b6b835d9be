"""URL filter tests. All hosts and paths are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from driftline.llm.prefix_sweep import with_prefix_stack
from driftline.llm.queries import URL_RULES
from driftline.llm.url_filter import apply_url_rules, create_rule_table
from driftline.session import temporary_conf
from tests.llm.corpus import row_multiset
from tests.plan_text import get_final_plan
from tests.rows import make_df


def make_pages_df(spark, rows):
    records = [
        {"page_id": page_id, "url": url, "host": "extra", "key": "extra"}
        for page_id, url in rows
    ]
    return make_df(spark, records, "page_id long, url string, host string, key string")


def make_rules_df(spark, rules):
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    return make_df(spark, records, "verdict string, host string, path string")


def reference_url_filter(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/1?x=/#y": ("www.example.com/en/", "allow"),
        "http://a.www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://awww.example.com/en/": ("example.com/en/", "block"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://example.com/EN/": ("com/", "allow"),
        "http://example.net/fr/x": ("net/fr/", "block"),
        "http://example.com?/en/": (None, "allow"),
        "example.net/fr/x": (None, "allow"),
        None: (None, "allow"),
    }
    result_df = apply_url_rules(
        make_pages_df(spark, enumerate(expected)), create_rule_table(spark, URL_RULES)
    )
    assert [
        (row.rule, row.verdict) for row in result_df.orderBy("page_id").collect()
    ] == list(expected.values())
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_final_plan(result_df)
    )


def test_nested_rules_and_edge_cases_match_brute_force(spark):
    rng = random.Random(4)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "É"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(
            ["/", *rng.choices("/x\0\né\U0010ffff", k=4)][: rng.randint(0, 5)]
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(300)
    ]
    rows = [(page_id, f"x://{random_host()}{random_path()}") for page_id in range(1500)]
    rows += [
        *rows[:9],
        (None, "x://a/"),
        (None, "x://b/"),
        (1, ""),
        (2, "://"),
        (3, "x://a./"),
    ]
    rows.append((4, "x://a/" + "x" * 99_999))
    result_df = apply_url_rules(
        make_pages_df(spark, rows),
        make_rules_df(spark, [*rules, ("block", None, "/"), (None, "a", "/x/x/x")]),
    )
    expected = Counter(
        (page_id, *reference_url_filter(url, rules)) for page_id, url in rows
    )
    assert (
        row_multiset(result_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_skewed_key_is_spread_across_partitions(spark):
    points_df = spark.range(20_000).selectExpr(
        "binary(IF(id % 2 = 0, 'hot', string(id))) AS key", "id AS point"
    )
    prefixes_df = spark.sql(
        "SELECT binary(entry) AS key, entry FROM VALUES ('hot'), ('h'), ('hotter') AS listed(entry)"
    )
    with temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        hot_key_df = with_prefix_stack(points_df, prefixes_df).where(
            F.col("stack") == F.lit(["h", "hot"])
        )
        partition_sizes = [
            size
            for _, size in hot_key_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 4_000


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    result_df = apply_url_rules(
        make_pages_df(spark, [(1, "x://a/b")]),
        make_rules_df(spark, []),
        default="block",
    )
    assert row_multiset(result_df, *result_df.columns) == {
        (1, "a", "/b", None, "block"): 1
    }
