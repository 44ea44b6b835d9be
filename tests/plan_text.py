"""Helpers for inspecting a query's physical plan."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_final_plan(df: DataFrame) -> str:
    """Return the ``explain`` output, excluding initial plans replaced by adaptive query execution (AQE)."""
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().partition("\n+- == Initial Plan ==")[0]


def count_plan_operators(df: DataFrame, operator: str) -> int:
    return len(re.findall(rf"[-)] {operator}\b", get_final_plan(df)))


def get_keyed_shuffles(df: DataFrame) -> list[tuple[str, int]]:
    """Return the partitioning keys (as a string) and partition count of each hash-partitioned shuffle."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", get_final_plan(df)
    )
    return [(keys, int(num_partitions)) for keys, num_partitions in matches]
