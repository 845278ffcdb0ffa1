"""Test boundary conditions of report rules on inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from ringlake.analytics.alerts import (
    detect_billing_spikes,
    detect_cloned_lines,
    detect_double_charges,
    detect_traffic_spikes,
)
from ringlake.analytics.billing import compute_receivables_aging, compute_usage_per_bill
from ringlake.analytics.capacity import (
    find_busy_hours,
    compute_carried_load,
    compute_peak_concurrency,
)
from tests.support.frames import create_df_from_tuples, collect_sorted_tuples, values
from tests.support.rows import NOON, bill, call, create_input_df, tower

_SECOND = timedelta(seconds=1)
_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)


def test_traffic_exactly_three_stddevs_above_mean_is_not_a_spike(spark):
    # The baseline has a mean of 10 and a standard deviation of 1.
    baseline = [9, 11, 9, 11, 9, 11, 10]
    counts = {1: [*baseline, 13], 2: [*baseline, 14], 3: [1] * 5 + [99]}
    hourly_rows = [
        (tower_id, NOON + n * _HOUR, call_count)
        for tower_id in counts
        for n, call_count in enumerate(counts[tower_id])
    ]
    spikes_df = detect_traffic_spikes(
        create_df_from_tuples(
            spark, hourly_rows, "tower_id long, call_hour timestamp_ntz, calls long"
        )
    )
    assert collect_sorted_tuples(spikes_df) == [(2, NOON + 7 * _HOUR, 14, 7, 10.0, 1.0)]


def test_bill_exactly_three_times_mean_is_not_a_spike(spark):
    changelog = [bill(1, "0.10"), bill(2, "0.30"), bill(3, "0.61")]
    assert collect_sorted_tuples(
        detect_billing_spikes(create_input_df(spark, "billing_log", changelog)),
        "bill_id",
        "earlier_mean",
    ) == [(3, 0.2)]


def test_double_charge_window_includes_one_day_boundary(spark):
    changelog = [
        bill(1),
        bill(1),
        bill(2, bill_date=NOON + _DAY),
        bill(3, bill_date=NOON + 2 * _DAY + _SECOND),
    ]
    assert collect_sorted_tuples(
        detect_double_charges(create_input_df(spark, "billing_log", changelog)),
        "bill_id",
        "previous_bill_id",
    ) == [(2, 1)]


def test_cloned_line_detection_ignores_back_to_back_calls(spark):
    calls = [
        call(),
        call(NOON + 59 * _SECOND, tower_id=2),
        call(NOON + 60 * _SECOND, tower_id=2),
    ]
    towers_df = create_input_df(
        spark, "tower_log", [tower(1), tower(2, region="South")]
    )
    pairs_df = detect_cloned_lines(
        create_input_df(spark, "hot_calls", calls * 2), towers_df
    )
    assert collect_sorted_tuples(pairs_df, "overlap_start", "overlap_end") == [
        (NOON + 59 * _SECOND, NOON + 60 * _SECOND)
    ]


def test_peak_concurrency_spans_midnight_and_excludes_just_ended_calls(spark):
    midnight = NOON + 12 * _HOUR
    calls = [
        call(NOON, 86_400),
        call(midnight - 60 * _SECOND),
        call(midnight),
        call(midnight + _SECOND),
    ]
    peaks_df = compute_peak_concurrency(
        create_input_df(spark, "hot_calls", calls),
        create_input_df(spark, "tower_log", [tower()]),
    )
    assert collect_sorted_tuples(peaks_df) == [(1, 3, midnight + _SECOND, 10, 0.3)]


def test_busy_hour_window_end_is_exclusive(spark):
    calls = [
        call(),
        call(NOON + _HOUR),
        call(NOON + 2 * _HOUR - _SECOND),
        call(NOON + 2 * _HOUR),
    ]
    assert collect_sorted_tuples(
        find_busy_hours(create_input_df(spark, "hot_calls", calls)),
        "busy_start",
        "busy_calls",
    ) == [(NOON + _HOUR, 2)]


def test_call_ending_on_hour_boundary_adds_no_load_to_next_hour(spark):
    load_df = compute_carried_load(
        create_input_df(spark, "hot_calls", [call(NOON - 10 * _SECOND, 3610)])
    )
    assert collect_sorted_tuples(load_df, "load_hour", "busy_seconds") == [
        (NOON - _HOUR, 10),
        (NOON, 3600),
    ]


def test_call_at_billing_time_is_attributed_to_first_bill_with_that_timestamp(spark):
    changelog_df = create_input_df(
        spark, "billing_log", [bill(1), bill(2), bill(3, bill_date=NOON + _DAY)]
    )
    calls = [
        call(NOON - 900 * _DAY),
        call(),
        call(NOON + _SECOND),
        call(NOON + _DAY + _SECOND),
        call(None),
    ]
    usage_df = compute_usage_per_bill(
        changelog_df, create_input_df(spark, "hot_calls", calls)
    )
    assert collect_sorted_tuples(usage_df, "bill_id", "calls") == [
        (1, 2),
        (2, 0),
        (3, 1),
    ]


def test_later_payment_does_not_change_prior_month_end_receivables(spark):
    issued_at = datetime(2025, 1, 1)
    changelog = [
        bill(bill_date=issued_at, ts_ms=issued_at),
        bill(bill_date=issued_at, status="paid", ts_ms=datetime(2025, 3, 1)),
    ]
    aging_df = compute_receivables_aging(
        create_input_df(spark, "billing_log", changelog)
    )
    assert collect_sorted_tuples(aging_df, "month_end", "age_band") == [
        (date(2025, 1, 31), "0-30"),
        (date(2025, 2, 28), "31-60"),
    ]
    assert values(aging_df, "open_amount") == [Decimal(100)] * 2
