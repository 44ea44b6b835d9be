"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.documents import select_texts
from driftline.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from driftline.llm.text_stats import (
    COUNT_COLUMNS,
    text_counts,
    text_statistics,
    with_text_counts,
)
from driftline.operators.salting import (
    join_broadcast_or_salted,
    salt_column,
    collect_salts,
)
from driftline.storage.scratch import materialize

# Minimum standard deviation for each statistic. Most prose has no symbols, digits or repetition, so without a floor a
# single phone number or refrain would make a document an outlier. Valid prose can reach about one eighth digits and
# one third repeated lines or words, which the last three floors must still allow.
_MIN_STDDEV = {
    "word_length": 0.05,
    "symbols": 0.04,
    "punctuation": 0.04,
    "capitals": 0.06,
    "digits": 0.08,
    "repeated_lines": 0.14,
    "repeated_words": 0.13,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them are
    in repeated windows. It is an outlier if its distance exceeds the radius containing the ``coverage`` fraction of a
    normal distribution. ``support`` is the fraction of a group assumed to be inliers. Sources with fewer than
    ``min_group`` distinct documents are too small for a covariance estimate and are pooled by language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    coverage: float = 0.999999
    support: float = 0.6
    min_group: int = 35


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, text counts, ``base_failed``, ``distance`` and ``kept`` for each document.

    ``distance`` is the Mahalanobis distance of the text's statistics from the minimum covariance determinant estimate
    for its ``lang`` and ``source``. The fit uses all documents that pass the base rules, with feature vectors
    deduplicated so that copies cannot bias the estimate.

    Documents that fail the base rules, including null and empty texts, have a null distance. A null language or source
    is treated as a distinct value. The only document in a language is scored against itself. Duplicate rows are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    doc_counts = _compute_text_counts(docs, rules)
    columns = ["doc_id", "text_hash", *COUNT_COLUMNS, "base_failed"]
    scored = (
        _fit_outlier_model(doc_counts, rules)
        .judge(doc_counts.filter("NOT base_failed"))
        .select(*columns, "distance", "kept")
    )
    failed = doc_counts.filter("base_failed").select(
        *columns, F.lit(False).alias("kept")
    )
    return scored.unionByName(failed, allowMissingColumns=True)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns.

    Text counts are recomputed because joining back to the first pass's results would shuffle all the texts.
    """
    model = _fit_outlier_model(_compute_text_counts(docs, rules), rules)
    doc_counts = docs.select(
        F.struct("*").alias("row"), _group_key(), text_counts().alias("counts")
    ).select("*", "counts.*")
    return (
        model.judge(doc_counts.filter(~_fails_base_rules(rules)))
        .filter("kept")
        .select("row.*")
    )


@dataclass(frozen=True)
class _OutlierModel:
    """Fitted estimates for each ``group``, and the distance threshold for outliers."""

    by_group: DataFrame
    n_groups: int
    max_distance: float

    def judge(self, doc_counts: DataFrame) -> DataFrame:
        joined = join_broadcast_or_salted(
            doc_counts.select("*", _feature_vector()),
            self.by_group,
            self.n_groups,
            "group",
            salt_column("x"),
        )
        distance = F.sqrt(squared_distance(len(_MIN_STDDEV)))
        return joined.withColumn("distance", distance).withColumn(
            "kept", F.col("distance") <= self.max_distance
        )


def _compute_text_counts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    doc_counts = with_text_counts(
        select_texts(docs, _group_key(), F.xxhash64("lang").alias("language"))
    )
    return materialize(doc_counts.withColumn("base_failed", _fails_base_rules(rules)))


def _fit_outlier_model(doc_counts: DataFrame, rules: QualityRules) -> _OutlierModel:
    dimensions = len(_MIN_STDDEV)
    salt = salt_column("x")
    vectors = (
        doc_counts.filter("NOT base_failed")
        .select("group", "language", _feature_vector())
        .distinct()
    )
    groups = vectors.groupBy("group", "language").agg(
        F.count("*").alias("size"), collect_salts(salt)
    )
    model_key = F.when(F.col("size") >= rules.min_group, F.col("group")).otherwise(
        F.col("language")
    )
    groups = materialize(groups.select("group", "salts", model_key.alias("model")))
    n_groups = groups.count()
    vectors = materialize(
        join_broadcast_or_salted(vectors, groups, n_groups, "group", salt).select(
            "model", "x"
        )
    )
    by_group = materialize(
        groups.join(fit_mcd(vectors, dimensions, rules.support), "model")
    )
    return _OutlierModel(
        by_group, n_groups, chi_square_quantile(rules.coverage, dimensions) ** 0.5
    )


def _group_key() -> Column:
    return F.xxhash64(
        F.to_json(F.array(F.col("lang").cast("string"), F.col("source").cast("string")))
    ).alias("group")


def _feature_vector() -> Column:
    return F.array(
        *(
            statistic / _MIN_STDDEV[name]
            for name, statistic in text_statistics().items()
        )
    ).alias("x")


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (F.col("n_words") < rules.min_words) | is_repetitive
