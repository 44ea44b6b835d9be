"""Test the models against brute-force references, injected anomalies and held-out data."""

import json
import math
import random
from pathlib import Path
from statistics import fmean, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from driftline.jobs import learn
from driftline.models import baselines, classifier, clipping, regimes, smoothing_weight
from driftline.operators.cleaning import deduplicate_ticks, final_bars
from driftline.plans import learning
from driftline.schemas import BAR_SCHEMA, TICK_SCHEMA, VERDICT_SCHEMA
from driftline.sources.tables import load_table, read_table, table_path
from driftline.storage.snapshots import current
from tests import plain
from tests.comparing import assert_same_rows
from tests.rows import (
    INF,
    NAN,
    at,
    make_bar,
    make_minute_bars,
    append_parquet_file,
    make_df,
    collect_dicts,
    make_tick,
    collect_tuples,
)

OHLV = ["open", "high", "low", "volume"]


@pytest.mark.parametrize("levels_per_task", [1_000_000, 1])
def test_sigma_clipping_matches_brute_force_in_single_task_and_distributed_modes(
    spark, levels_per_task
):
    rng = random.Random(4)
    prices_by_symbol = {
        "layers": [100 + rng.randrange(10) / 100 for _ in range(80)] + [101, 120, 1000],
        "calm": [10, 11, 12],
        "flat": [102.43] * 30,
        "flat but one": [102.43] * 30 + [50],
        "single": [7],
    }
    symbol_prices = [
        (symbol, price)
        for symbol, prices in prices_by_symbol.items()
        for price in prices
    ]
    rows = [
        make_tick(tick_id, tick_id / 10, price, symbol)
        for tick_id, (symbol, price) in enumerate(symbol_prices)
    ]
    dirty_rows = [
        rows[0],
        make_tick(-1, 0, NAN, "calm"),
        make_tick(-2, None, 5, "calm"),
        make_tick(-3, 0, 0, "single"),
        make_tick(-4, 0, 5, None),
    ]
    actual = collect_dicts(
        clipping.sigma_clipped_baseline(
            deduplicate_ticks(make_df(spark, rows + dirty_rows, TICK_SCHEMA)),
            3,
            levels_per_task,
        )
    )
    assert len(actual) == len(prices_by_symbol)
    for row in actual:
        iterations, inliers = plain.reference_sigma_clip(
            prices_by_symbol[row["symbol"]]
        )
        assert (row["rounds"], row["kept_count"]) == (iterations, len(inliers))
        assert row["removed_count"] == len(prices_by_symbol[row["symbol"]]) - len(
            inliers
        )
        assert row["mean_price"] == approx(fmean(inliers))
        assert row["stddev_price"] == (
            approx(stdev(inliers), abs=1e-9) if len(inliers) > 1 else None
        )


def test_fitted_ewma_alpha_matches_brute_force_across_days_and_chunks(spark):
    rng = random.Random(8)
    closes = [100 + math.sin(step / 40) + rng.gauss(0, 0.2) for step in range(2500)]

    def rmse(alpha):
        predictions = plain.reference_ewma(closes, alpha)
        return math.sqrt(
            fmean(
                (close - prediction) ** 2
                for close, prediction in zip(closes[1:], predictions)
            )
        )

    rows = (
        make_minute_bars(closes)
        + make_minute_bars([5] * 30, "FLAT")
        + make_minute_bars(closes[:29], "SHORT")
    )
    fitted = smoothing_weight.fit_ewma_alpha(
        final_bars(make_df(spark, rows, BAR_SCHEMA))
    )
    best_alpha = min(smoothing_weight.ALPHA_GRID, key=rmse)
    assert collect_tuples(fitted, *fitted.columns) == [
        (
            "AAA",
            2500,
            best_alpha,
            approx(rmse(best_alpha), rel=1e-9),
            approx(rmse(0.3), rel=1e-9),
        ),
        ("FLAT", 30, 0.05, 0, 0),
    ]


def test_outlier_scores_match_squared_mahalanobis_distance(spark):
    rng = random.Random(6)

    def make_random_bar(step, symbol, **overrides):
        values = {
            "open": rng.uniform(99, 101),
            "high": rng.uniform(101, 103),
            "volume": rng.uniform(0, 1e4),
        }
        return make_bar(step, step, 100, symbol, **{**values, "low": 99.0, **overrides})

    valid_rows = [make_random_bar(step, "AAA") for step in range(60)] + [
        make_random_bar(60, "AAA", open=80.0)
    ]
    invalid_rows = [
        make_random_bar(70, "AAA", low=None),
        make_random_bar(71, "AAA", volume=-1.0),
        make_random_bar(72, "AAA", high=INF),
    ]
    skipped_rows = [make_random_bar(step, "FEW") for step in range(29)] + [
        make_random_bar(step, "CONSTANT", volume=5.0) for step in range(40)
    ]
    skipped_rows += [
        make_bar(
            step, step, 101 + step, "COLLINEAR", open=100.0, low=100.0, volume=step % 7
        )
        for step in range(40)
    ]
    actual = collect_dicts(
        baselines.multivariate_outliers(
            final_bars(
                make_df(spark, valid_rows + invalid_rows + skipped_rows, BAR_SCHEMA),
                OHLV,
            )
        ),
        "ts",
    )

    features = np.log(
        [
            [row["close"] / row["open"], row["high"] / row["low"], 1 + row["volume"]]
            for row in valid_rows
        ]
    )
    deviations = features - features.mean(axis=0)
    expected = np.einsum(
        "ij,jk,ik->i", deviations, np.linalg.inv(np.cov(features.T)), deviations
    )
    assert [row["outlier_score"] for row in actual] == approx(expected)
    assert [row["ts"] for row in actual if row["is_outlier"]] == [at(60)]


def test_regime_clustering_converges_and_is_no_worse_than_terciles(spark, hostile_dir):
    actual = collect_dicts(
        learning.volatility_regimes(spark, hostile_dir), "volatility"
    )
    log_vols = [math.log(row["volatility"]) for row in actual]
    centroids = sorted({row["centre"] for row in actual})
    assert len(centroids) == 3
    assert [row["regime"] for row in actual] == [
        np.argmin(np.abs(np.subtract(centroids, log_vol))) for log_vol in log_vols
    ]
    for regime, centroid in enumerate(centroids):
        assert centroid == approx(
            fmean(
                log_vol
                for log_vol, row in zip(log_vols, actual)
                if row["regime"] == regime
            ),
            abs=0.01,
        )
    inertia = sum(
        (log_vol - row["centre"]) ** 2 for log_vol, row in zip(log_vols, actual)
    )
    assert inertia <= sum(
        plain.sum_squared_deviations(list(tercile))
        for tercile in np.array_split(log_vols, 3)
    )


def test_volatility_requires_five_returns_not_all_zero(spark):
    rows = (
        make_minute_bars([1, 2, 1, 2, 1, 2])
        + make_minute_bars([1, 2, 1, None, 1, 2, 1], "GAP")
        + make_minute_bars([3] * 9, "FLAT")
    )
    periods = regimes.period_volatility(final_bars(make_df(spark, rows, BAR_SCHEMA)))
    assert collect_tuples(periods, *periods.columns) == [
        ("AAA", at(0), approx(math.log(2)))
    ]


@pytest.mark.parametrize(
    "values", [[], [0.1], [0.1, 0.1, 0.4], [0.1] * 50 + [0.1001, 0.4]]
)
def test_low_cardinality_input_yields_one_regime_per_distinct_value(spark, values):
    periods = make_df(
        spark, [{"volatility": value} for value in values], "volatility double"
    )
    assert regimes.fit_regimes(periods) == approx(sorted(map(math.log, set(values))))


def test_injected_shape_anomalies_rank_first(spark, folder):
    rng, rows = random.Random(9), []
    for symbol_index in range(30):
        price = 10.0 * (symbol_index + 1)
        volatility = 0.0005 * (1 + symbol_index % 5)
        for minute in range(300):
            price *= math.exp(rng.gauss(0, volatility))
            spike = 1.05 if (symbol_index, minute // 5) == (0, 14) else 1
            volume = rng.uniform(50, 150) * (
                300 if (symbol_index, minute) == (7, 200) else 1
            )
            rows.append(
                make_bar(
                    len(rows), minute, price * spike, f"S{symbol_index}", volume=volume
                )
            )
    rows += [
        make_bar(-step, step, 5, "NO VOLUME", volume=rng.choice([None, NAN]))
        for step in range(1, 30)
    ]
    sparse_rows = [
        make_bar(-50, 0, 5, "THIN"),
        make_bar(-51, 17, 5.01, "THIN"),
        make_bar(-52, 40, 5, "THIN"),
    ]
    append_parquet_file(
        table_path(folder("data"), "bars"),
        [*rows, make_bar(-99, None, NAN, None), *sparse_rows],
        BAR_SCHEMA,
    )
    ranked = collect_dicts(
        learning.unusual_price_shapes(spark, folder("data")), "place"
    )
    assert {(row["symbol"], row["period_start"]) for row in ranked[:2]} == {
        ("S0", at(60)),
        ("S7", at(180)),
    }
    scores = [row["shape_score"] for row in ranked if row["status"] == "scored"]
    assert len(scores) == 302 and scores[:100] == sorted(scores, reverse=True)[:100]
    assert [row["status"] for row in ranked if row["shape_score"] is None] == [
        "single bar"
    ]


def test_classifier_meets_held_out_auc_threshold_and_can_be_reloaded(
    spark, data_dir, folder
):
    bars_path = table_path(data_dir, "bars")
    verdicts_path = table_path(data_dir, "anomaly_reviews")
    scores = learn.train_classifier(spark, bars_path, verdicts_path, folder("model"))
    scores_by_key = {
        (row["symbol"], row["ts"]): row["anomaly_score"]
        for row in collect_dicts(scores)
    }
    assert all(0 <= score <= 1 for score in scores_by_key.values())

    reviews = collect_dicts(
        load_table(spark, data_dir, "anomaly_reviews").dropna(), "review_id"
    )
    labels = {(row["symbol"], row["ts"]): row["is_anomaly"] for row in reviews}
    held_out_keys = labels.keys() & scores_by_key.keys()
    positive_scores, negative_scores = (
        [scores_by_key[key] for key in held_out_keys if labels[key] == label]
        for label in (True, False)
    )
    auc = fmean(
        (positive > negative) + (positive == negative) / 2
        for positive in positive_scores
        for negative in negative_scores
    )
    assert auc >= 0.8
    report = json.loads(
        Path(current(spark, folder("model")), "report.json").read_text()
    )
    assert report["held_out_area_under_roc"] == approx(auc, abs=0.01)
    reloaded_scores = learn.classify_bars(spark, bars_path, folder("model"))
    assert_same_rows(
        reloaded_scores.join(scores, ["symbol", "ts"], "left_semi"), scores
    )


def test_features_are_finite_and_have_no_lookahead_bias(spark, hostile_dir):
    bars = final_bars(load_table(spark, hostile_dir, "bars"), OHLV)
    before_cutoff = F.col("ts") < F.lit("2024-03-07 23:45:00Z").cast("timestamp")
    features = classifier.bar_features(bars).filter(before_cutoff).toArrow()
    assert all(
        np.isfinite(features[name].to_numpy()).all() for name in classifier.FEATURES
    )
    assert_same_rows(classifier.bar_features(bars.filter(before_cutoff)), features)


@pytest.mark.parametrize(
    "earlier_verdicts", [[], [False, False], [True, True], [True, False, None, False]]
)
def test_held_out_labels_do_not_leak_into_scores(spark, folder, earlier_verdicts):
    minutes = [day * 1440 + step for day in range(3) for step in range(4)]
    bars_path = append_parquet_file(
        folder("bars"),
        [make_bar(minute, minute, 100 + minute % 7, high=None) for minute in minutes],
        BAR_SCHEMA,
    )

    def train_and_score(held_out_label):
        verdicts = [
            *zip(minutes, earlier_verdicts),
            *((minute, held_out_label) for minute in minutes[4:]),
        ]
        rows = [
            {
                "review_id": minute,
                "symbol": "AAA",
                "ts": at(minute),
                "is_anomaly": label,
            }
            for minute, label in verdicts
        ]
        return learn.train_classifier(
            spark,
            bars_path,
            append_parquet_file(folder(str(held_out_label)), rows, VERDICT_SCHEMA),
            folder("model"),
        )

    scores = train_and_score(True)
    assert [
        0 <= score <= 1 for (score,) in collect_tuples(scores, "anomaly_score")
    ] == [True] * 8
    if None in earlier_verdicts:
        assert_same_rows(train_and_score(False), scores)


def test_calibrated_thresholds_are_stored(spark, hostile_dir, folder):
    calibration = learn.calibrate_thresholds(
        spark, table_path(hostile_dir, "ticks"), folder("thresholds")
    )
    stored = read_table(spark, folder("thresholds"))
    assert_same_rows(
        stored, calibration.filter("train_windows > 0").select(*stored.columns)
    )
