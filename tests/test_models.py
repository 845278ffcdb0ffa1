"""Test that models learn synthetic patterns, perform well on sample data and have no data leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringlake.models.anomalies import usage_anomaly_scores
from ringlake.models.churn import churn_features, churn_risk
from ringlake.models.forecast import forecast_week, tower_traffic_forecast
from ringlake.models.late_payment import FEATURES, bill_features, unpaid_bill_risk
from ringlake.models.logistic import cross_fitted_probability
from ringlake.models.segments import SHARES, subscriber_segments
from tests.support.frames import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_tuples,
    values,
)
from tests.support.rows import (
    NOON,
    bill,
    call,
    create_input_df,
    subscriber,
    tower,
    write_tables,
)

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_CUTOFF = datetime(2025, 3, 17)


def _compute_auc(df, label_column, score_column):
    scores_pdf = df.dropna(subset=label_column).toPandas()
    assert scores_pdf[score_column].between(0, 1).all()
    positive, negative = (
        scores_pdf[score_column][scores_pdf[label_column] == label].to_numpy()
        for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def _filter_before_cutoff(rows, column, cutoff):
    return [row for row in rows if row[column] < cutoff]


def _assert_tight_segments(segments_pdf):
    points = segments_pdf[list(SHARES)].to_numpy()
    centroids = segments_pdf.groupby("segment")[list(SHARES)].mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert sorted(set(segments_pdf.segment)) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        segments_pdf.centre_distance,
        distances[range(len(points)), segments_pdf.segment],
        atol=1e-9,
    )
    assert np.mean(segments_pdf.centre_distance <= distances.min(axis=1) + 1e-9) >= 0.98
    assert (segments_pdf.centre_distance**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_churn_model_meets_auc_threshold_on_sample_data(spark, sample_dir):
    assert _compute_auc(churn_risk(spark, sample_dir), "churned", "churn_score") >= 0.7


def test_subscribers_without_recent_calls_have_highest_churn_scores(spark, tmp_path):
    rng = random.Random(0)
    churned_ids = range(0, 120, 3)
    subscriber_log = [subscriber(key) for key in range(120)] + [
        subscriber(200, status="suspended"),
        subscriber(201, ts_ms=NOON),
    ]
    subscriber_log += [
        subscriber(key, status="inactive", ts_ms=_CUTOFF) for key in churned_ids
    ]
    calls = [
        call(
            _CUTOFF - rng.uniform(8 if key in churned_ids else 0.1, 14) * _DAY,
            subscribers_id=key,
        )
        for key in range(1, 120)
        for _ in range(2000 if key == 7 else 10)
    ]
    scores_df = churn_risk(
        spark,
        write_tables(
            tmp_path, subscriber_log=subscriber_log * 2, hot_calls=[*calls, call(None)]
        ),
    )
    assert collect_sorted_tuples(scores_df, "subscriber_id", "churned") == [
        (key, key in churned_ids) for key in range(120)
    ]
    assert _compute_auc(scores_df, "churned", "churn_score") > 0.95


def test_churn_features_ignore_data_after_cutoff(spark, awkward):
    def build_features(cutoff):
        timestamp_columns = {
            "subscriber_log": "ts_ms",
            "hot_calls": "received_at",
            "billing_log": "ts_ms",
        }
        input_dfs = (
            create_input_df(
                spark, name, _filter_before_cutoff(awkward[name], column, cutoff)
            )
            for name, column in timestamp_columns.items()
        )
        return churn_features(*input_dfs, _CUTOFF).toArrow()

    assert_same_rows(build_features(datetime.max), build_features(_CUTOFF))


def test_cross_fitting_prevents_label_leakage(spark):
    def compute_scores(flipped_id):
        examples_df = spark.range(60).selectExpr(
            "id", "double(id % 7) AS x", f"(id % 7 > 3) != (id = {flipped_id}) AS y"
        )
        return collect_sorted_tuples(
            examples_df.select(
                "id", cross_fitted_probability(examples_df, "id", "y", ["x"])
            )
        )

    baseline_scores = compute_scores(flipped_id=-1)
    perturbed_scores = compute_scores(flipped_id=5)
    assert baseline_scores[5] == pytest.approx(perturbed_scores[5])
    assert np.abs(np.array(baseline_scores) - np.array(perturbed_scores)).max() > 0.01


def test_late_payment_model_meets_auc_threshold_on_sample_data(spark, sample_dir):
    assert (
        _compute_auc(unpaid_bill_risk(spark, sample_dir), "overdue", "risk_score")
        >= 0.65
    )


def test_habitual_late_payers_have_highest_risk_scores(spark, tmp_path):
    end_time = datetime(2025, 3, 30)
    billing_log = []
    expected = []
    for key in range(40):
        for month in range(6):
            bill_id = 10 * key + month
            raised_at = datetime(2024, 10, 15) + 30 * month * _DAY
            paid_at = raised_at + 30 * _DAY + timedelta(milliseconds=key % 2)
            billing_log += [
                bill(bill_id, f"{month - 1}.00", subscriber_id=key, ts_ms=raised_at)
            ] * 2
            billing_log += [
                bill(bill_id, subscriber_id=0, status="paid", ts_ms=paid_at)
            ] * (paid_at < end_time)
            expected += [(bill_id, key, key % 2 == 1 if month == 4 else None)] * (
                month >= 4
            )
    scores_df = unpaid_bill_risk(
        spark,
        write_tables(
            tmp_path,
            billing_log=[*billing_log, bill(-1, status="paid", ts_ms=end_time)],
        ),
    )
    assert (
        collect_sorted_tuples(scores_df, "bill_id", "subscriber_id", "overdue")
        == expected
    )
    assert _compute_auc(scores_df, "overdue", "risk_score") > 0.95


def test_bill_features_ignore_data_after_bill_is_raised(spark, as_if_large, awkward):
    def build_features(session, rows):
        features_df = bill_features(create_input_df(session, "billing_log", rows))
        return (
            features_df.where(f"raised_at < TIMESTAMP_NTZ '{_CUTOFF}'")
            .select("bill_id", *FEATURES)
            .toArrow()
        )

    billing_log = awkward["billing_log"]
    assert_same_rows(
        build_features(as_if_large, billing_log),
        build_features(spark, _filter_before_cutoff(billing_log, "ts_ms", _CUTOFF)),
    )


def test_forecast_outperforms_seasonal_naive_baseline_on_sample_data(spark, sample_dir):
    forecast_pdf = tower_traffic_forecast(spark, sample_dir).toPandas()
    mse = (
        forecast_pdf[["forecast_calls", "naive_calls"]]
        .sub(forecast_pdf.actual_calls, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.forecast_calls < mse.naive_calls
    assert forecast_pdf.forecast_calls.sum() == pytest.approx(
        forecast_pdf.actual_calls.sum(), rel=0.25
    )


def test_forecast_captures_daily_seasonality_and_predicts_zero_for_idle_tower(
    spark, tmp_path
):
    calls = [
        call(_CUTOFF + day * _DAY + 9 * _HOUR)
        for day in range(-14, 7)
        for _ in range(10)
    ]
    calls += [call(None), call(datetime(2000, 1, 1), received_at=_CUTOFF - 14 * _DAY)]
    data_dir = write_tables(
        tmp_path,
        hot_calls=calls,
        tower_log=[tower(1), tower(2), tower(3, ts_ms=_CUTOFF)],
    )
    forecast_pdf = tower_traffic_forecast(spark, data_dir, _CUTOFF).toPandas()
    assert forecast_pdf.groupby("tower_id").call_hour.nunique().to_dict() == {
        1: 168,
        2: 168,
    }
    assert list(forecast_pdf.actual_calls) == list(
        10 * ((forecast_pdf.tower_id == 1) & (forecast_pdf.call_hour.dt.hour == 9))
    )
    assert list(forecast_pdf.naive_calls) == list(forecast_pdf.actual_calls)
    np.testing.assert_allclose(
        forecast_pdf.forecast_calls, forecast_pdf.actual_calls, atol=0.01
    )


def test_forecast_extrapolates_weekly_growth(spark):
    calls = [call(_CUTOFF - 14 * _DAY)] * 40_000 + [call(_CUTOFF - 7 * _DAY)] * 42_000
    forecast_df = forecast_week(
        create_input_df(spark, "hot_calls", calls),
        create_input_df(spark, "tower_log", [tower()]),
        _CUTOFF,
    )
    assert 43_000 < sum(values(forecast_df, "forecast_calls")) <= 44_100


def test_forecast_ignores_calls_received_after_cutoff(spark, awkward):
    def build_forecast(calls):
        towers_df = create_input_df(spark, "tower_log", awkward["tower_log"])
        return forecast_week(
            create_input_df(spark, "hot_calls", calls), towers_df, _CUTOFF
        ).toArrow()

    calls = awkward["hot_calls"]
    assert_same_rows(
        build_forecast(calls),
        build_forecast(_filter_before_cutoff(calls, "received_at", _CUTOFF)),
    )


def test_segments_have_low_within_cluster_variance_on_sample_data(spark, sample_dir):
    _assert_tight_segments(subscriber_segments(spark, sample_dir).toPandas())


def test_segments_recover_synthetic_usage_profiles(spark, tmp_path):
    rng = random.Random(0)
    primary_types = ["voice", "sms", "data", "video"]
    calls = [
        call(
            rng.choice([NOON] * 8 + [NOON - 7 * _HOUR, None]),
            subscribers_id=key,
            call_type=call_type,
        )
        for key in range(81)
        for call_type in rng.choices(
            [primary_types[key % 4], "voice", "SMS", None], [17, 1, 1, 1], k=30
        )
    ]
    data_dir = write_tables(
        tmp_path,
        hot_calls=calls,
        subscriber_log=[subscriber(key) for key in range(80)] * 2,
    )
    segments_df = subscriber_segments(spark, data_dir)
    _assert_tight_segments(segments_df.toPandas())
    assert (
        segments_df.select("segment", F.col("subscriber_id") % 4).distinct().count()
        == 4
    )
    shares_sql = ", ".join(
        f"avg(coalesce(call_type = '{call_type}', false)::INT) AS {call_type}_share"
        for call_type in primary_types
    )
    expected_sql = f"""
        SELECT subscribers_id AS subscriber_id, {shares_sql}, avg((hour(call_start) < 6)::INT) AS night_share
        FROM hot_calls WHERE call_start IS NOT NULL AND subscribers_id < 80 GROUP BY ALL
    """
    assert_matches_sql(
        segments_df.drop("segment", "centre_distance"), data_dir, expected_sql
    )


@pytest.mark.parametrize(
    "kinds", [["voice"], ["voice", "sms"], ["voice", "sms", "data", None]]
)
def test_few_distinct_usage_profiles_get_one_segment_each(spark, tmp_path, kinds):
    calls = [
        call(subscribers_id=key, call_type=call_type)
        for key, call_type in enumerate(kinds + ["voice"] * 100)
    ]
    data_dir = write_tables(
        tmp_path, hot_calls=calls, subscriber_log=map(subscriber, range(len(calls)))
    )
    segments_df = (
        subscriber_segments(spark, data_dir)
        .select("segment", "centre_distance")
        .distinct()
    )
    assert collect_sorted_tuples(segments_df) == [
        (segment_id, 0) for segment_id in range(len(kinds))
    ]


def test_anomaly_model_flags_sms_spike_and_outlier_bill_but_not_steady_high_usage(
    spark, tmp_path
):
    rng = random.Random(0)
    calls = [
        call(NOON + day * _DAY, subscribers_id=key)
        for key in range(1, 30)
        for day in range(20)
        for _ in range(rng.randint(3, 5) * (50 if key == 7 else 1))
    ]
    calls += (
        [call(NOON, 0, subscribers_id=2, call_type="sms") for _ in range(80)]
        + [calls[0]] * 80
        + [call(None)]
    )
    bills = [
        bill(
            10 * key + month,
            f"{rng.randint(90, 110)}",
            subscriber_id=key,
            bill_date=NOON - 30 * month * _DAY,
        )
        for key in range(1, 30)
        for month in range(1, 6)
    ]
    bills += [bill(1, "2000.00", subscriber_id=3), bill(2, "-50.00", subscriber_id=4)]
    data_dir = write_tables(
        tmp_path,
        hot_calls=calls,
        billing_log=bills,
        subscriber_log=map(subscriber, range(25)),
    )
    flagged_df = usage_anomaly_scores(spark, data_dir).where("needs_review")
    assert collect_sorted_tuples(
        flagged_df, "subscriber_id", "activity_date", "main_signal"
    ) == [
        (2, NOON.date(), "calls"),
        (3, NOON.date(), "billed_amount"),
    ]


@pytest.mark.parametrize(
    ("job", "score"),
    [
        (churn_risk, "churn_score"),
        (unpaid_bill_risk, "risk_score"),
        (tower_traffic_forecast, "forecast_calls"),
        (subscriber_segments, "centre_distance"),
        (usage_anomaly_scores, "anomaly_score"),
    ],
)
def test_scores_are_finite_on_edge_cases_and_empty_on_empty_input(
    as_if_large, awkward_dir, empty_dir, job, score
):
    scores = values(job(as_if_large, awkward_dir), score)
    assert scores and all(0 <= value < np.inf for value in scores)
    assert job(as_if_large, empty_dir).isEmpty()
