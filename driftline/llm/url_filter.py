"""URL filtering against host and path allowlists and blocklists of any size, using only built-in Spark operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.documents import lower_ascii, null_to_empty
from driftline.llm.prefix_sweep import with_prefix_stack

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# This byte never occurs in valid UTF-8, so it separates the host from the path unambiguously.
_HOST_TERMINATOR = b"\xfe"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short, non-empty list of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("verdict", "host", "path")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each page (``page_id``, ``url``).

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix. Precedence goes to
    the longest rule, then the longer host, then ``block`` over ``allow``. Reversing a host's labels makes it a prefix
    of its subdomains, so one prefix sweep finds a page's matching hosts and a second finds their matching paths.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to a ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. Unmatched pages get a null rule and
    the ``default`` verdict. Rules without a host or verdict are ignored, and a null path is treated as empty. Rows
    with null or duplicate IDs are preserved, other columns are ignored, and empty input returns an empty result.
    """
    rules = rules.select(
        lower_ascii(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.select(
        F.struct("page_id", lower_ascii(host).alias("host"), path.alias("path")).alias(
            "point"
        )
    )

    rule_hosts = (
        rules.select(_host_key("host").alias("key"))
        .distinct()
        .withColumn("entry", F.col("key"))
    )
    host_matches = with_prefix_stack(
        pages.withColumn("key", _host_key("point.host")), rule_hosts
    )
    host_matches = host_matches.select(
        "point.*", F.posexplode_outer("stack").alias("level", "listed")
    )
    path_lookups = host_matches.select(
        _path_key(F.coalesce("listed", F.lit(b"")), "path").alias("key"),
        F.struct(
            "page_id",
            "host",
            "path",
            (F.coalesce("level", F.lit(0)) == 0).alias("is_first"),
        ).alias("point"),
    )

    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("reach"),
        "verdict",
        rule.alias("rule"),
    )
    rule_paths = rules.groupBy(_path_key(_host_key("host"), "path").alias("key")).agg(
        F.max(priority).alias("entry")
    )
    path_matches = with_prefix_stack(path_lookups, rule_paths).select(
        "point.*", F.array_max("stack").alias("best")
    )

    row_count = F.count_if("is_first").alias("copies")
    best_matches = path_matches.groupBy("page_id", "host", "path").agg(
        F.max("best").alias("best"), row_count
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    with_duplicates = best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return with_duplicates.select("page_id", "host", "path", "best.rule", verdict)


def _host_key(host: str) -> Column:
    """Reverse host labels: ``www.example.com`` -> ``com.example.www.``, prefixed by ``com.example.``, not ``com.ex.``."""
    labels = F.reverse(F.split(host, r"\."))
    return F.concat(F.array_join(labels, "."), F.lit(".")).cast("binary")


def _path_key(host_key: Column, path: str) -> Column:
    return F.concat(
        host_key, F.lit(_HOST_TERMINATOR), F.make_valid_utf8(path).cast("binary")
    )
