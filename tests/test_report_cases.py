"""End-to-end report tests on small inputs, with expected results calculated by hand rather than with SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ringlake.analytics import (
    billing,
    capacity,
    mobility,
    network,
    quality,
    subscribers,
)
from ringlake.changelog import reconcile
from ringlake.functions.times import DAY, HOUR, MILLISECOND, SECOND, TICK, WEEK
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import NOON, bill, call, subscriber, tower, write_tables

_TODAY, _MARCH = NOON.date(), date(2025, 3, 1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, **tables: collect_sorted_tuples(
        job(spark, write_tables(tmp_path, **tables))
    )


def test_rollup_counts_distinct_subscribers_per_subtotal(report):
    calls = [
        call(seconds=10),
        call(seconds=-4, tower_id=2),
        call(seconds=0, tower_id=3, subscribers_id=0),
    ]
    towers = [tower(1), tower(2), tower(3), tower(3, region="")]
    assert report(
        network.net_perf_rollup,
        hot_calls=[*calls, call(None), call(tower_id=9)],
        tower_log=towers,
    ) == [
        ("network", None, None, 3, 6, 2.0, 2),
        ("region", "", None, 1, 0, 0.0, 1),
        ("region", "North", None, 2, 6, 3.0, 1),
        ("tower", "", 3, 1, 0, 0.0, 1),
        ("tower", "North", 1, 1, 10, 10.0, 1),
        ("tower", "North", 2, 1, -4, -4.0, 1),
    ]


def test_plan_usage_uses_current_plan_and_reports_zeros_for_plans_without_calls(report):
    changelog = [
        subscriber(1),
        subscriber(1, plan_type="NULL"),
        subscriber(2, plan_type="NULL"),
        subscriber(3),
    ]
    calls = [call(None, tower_id=0)] * 2 + [call(seconds=-1), call(subscribers_id=9)]
    assert report(
        subscribers.plan_usage, hot_calls=calls, subscriber_log=changelog
    ) == [
        ("NULL", 2, 1, 3, 119, 2, 1.5),
        ("Prepaid", 1, 0, 0, 0, 0, 0.0),
    ]


def test_unpaid_share_is_null_when_bills_sum_to_zero(report):
    changelog = [bill(1), bill(2, "-100.00", status="Unpaid", bill_date=NOON + DAY)]
    changelog += [bill(3), bill(3, "0.01", subscriber_id=0)]
    assert report(billing.billing_summary, billing_log=changelog) == [
        (0, 1, Decimal("0.01"), 1, Decimal("0.01"), 1.0, NOON),
        (1, 2, 0, 1, 100, None, NOON + DAY),
    ]


def test_tower_utilization_uses_earliest_tied_peak_and_is_null_for_zero_capacity(
    report,
):
    start_times = [NOON, NOON + HOUR - SECOND, NOON + HOUR, NOON + HOUR, None]
    calls = [*map(call, start_times), call(tower_id=2)]
    towers = [tower(1, capacity=1), tower(2, capacity=0), tower(3)]
    assert report(capacity.tower_utilization, hot_calls=calls, tower_log=towers) == [
        (1, "North", 1, NOON, 2, 2.0),
        (2, "North", 0, NOON, 1, None),
        (3, "North", 10, None, 0, 0.0),
    ]


def test_revenue_is_attributed_to_plan_as_of_billing_time(report):
    changelog = [
        subscriber(ts_ms=NOON),
        subscriber(plan_type="Postpaid", ts_ms=NOON + MILLISECOND),
    ]
    bills = [
        bill(1, status="paid"),
        bill(2, "-30.00"),
        bill(3, "5.00", bill_date=NOON - MILLISECOND),
    ]
    assert report(
        billing.monthly_revenue, billing_log=bills, subscriber_log=changelog
    ) == [
        (_MARCH, "North", "Prepaid", 2, 1, 70, 100, 70.0),
        (_MARCH, None, None, 1, 1, 5, 0, 5.0),
    ]


def test_payment_delay_counts_calendar_days_to_first_payment(report):
    payments = [(1, NOON + 12 * HOUR), (1, NOON + WEEK), (2, NOON - 2 * DAY)]
    changelog = [
        bill(bill_id, status="paid", ts_ms=paid_at) for bill_id, paid_at in payments
    ]
    changelog += [bill(2, ts_ms=NOON), bill(3, bill_date=datetime(2025, 4, 1))]
    assert report(billing.bill_payment_delay, billing_log=changelog) == [
        (_MARCH, 2, 2, 1, -0.5, -0.5, 1),
        (date(2025, 4, 1), 1, 0, 0, None, None, None),
    ]


def test_subscriber_stays_active_for_exactly_seven_days(report):
    calls = [
        call(),
        call(subscribers_id=0),
        *(call(NOON + days * DAY, subscribers_id=2) for days in (6, 7)),
    ]
    assert report(
        subscribers.rolling_active_subscribers, hot_calls=calls, tower_log=[tower()]
    ) == [
        ("North", _TODAY, 1, 1, 1),
        ("North", _TODAY + 6 * DAY, 1, 2, 1),
        ("North", _TODAY + 7 * DAY, 1, 1, 0),
    ]


def test_plan_change_windows_include_start_and_exclude_end(report):
    change = subscriber(plan_type="Postpaid", ts_ms=NOON)
    start_times = [
        NOON - WEEK - SECOND,
        NOON - WEEK,
        NOON - SECOND,
        NOON,
        NOON + WEEK - SECOND,
        NOON + WEEK,
    ]
    calls = [call(start, 2**exponent) for exponent, start in enumerate(start_times)]
    shifts = report(
        subscribers.plan_change_usage_shift,
        hot_calls=calls,
        subscriber_log=[subscriber(), change, change],
    )
    assert shifts == [
        (1, change["msg_offset"], NOON, "Prepaid", "Postpaid", 2, 2, 2 + 4, 8 + 16)
    ]


def test_call_quality_violations_are_counted_independently(report):
    invalid_call = call(
        None, 0, call_id="NULL", subscribers_id=0, tower_id=0, call_type=None
    )
    calls = [
        call(),
        invalid_call,
        invalid_call,
        call(duration_sec=61, call_type="Voice"),
    ]
    assert report(quality.call_quality_daily, hot_calls=calls) == [
        (_TODAY, 4, 1, 2, 2, 2, 2, 2, 1, 3)
    ]


def test_tower_transition_gap_is_at_most_thirty_minutes(report):
    visits = [(0, 1), (900, 0), (1800, 2), (3601, 3)]
    calls = [
        call(NOON + seconds * SECOND, tower_id=tower_id) for seconds, tower_id in visits
    ]
    assert report(mobility.tower_transitions, hot_calls=calls * 2) == [
        (1, 2, 1, 1, 1800.0)
    ]


def test_subscriber_reconciliation_uses_changelog_as_of_latest_dump(report):
    changelog = [subscriber(1, name="NULL"), subscriber(2, ts_ms=NOON)]
    changelog += [subscriber(3, ts_ms=NOON + MILLISECOND), subscriber(4)]
    dump = [
        subscriber(1, name=""),
        subscriber(2, region="north", join_date=None),
        subscriber(3),
    ]
    dumps = [
        *(row | {"dumped_at": NOON} for row in dump),
        subscriber(4, dumped_at=NOON - DAY),
    ]
    assert report(
        reconcile.reconcile_subscribers_with_source,
        subscriber_log=changelog,
        subscriber_dump=dumps,
    ) == [
        (2, "differs", "join_date,region"),
        (3, "missing_in_log", None),
        (4, "missing_in_source", None),
    ]


def test_bill_reconciliation_ignores_microseconds_and_blank_status(report):
    dump = [
        bill(1, bill_date=NOON + 999 * TICK, status="", dumped_at=NOON),
        bill(2, "100.01", dumped_at=NOON),
    ]
    mismatches = report(
        reconcile.reconcile_bills_with_source,
        billing_log=[bill(1), bill(2)],
        billing_dump=dump,
    )
    assert mismatches == [(2, "differs", "amount")]


def test_tower_reconciliation_distinguishes_null_from_empty_location(report):
    changelog = [tower(location="")]
    dump = [tower(location=None, dumped_at=NOON)]
    mismatches = report(
        reconcile.reconcile_towers_with_source, tower_log=changelog, tower_dump=dump
    )
    assert mismatches == [(1, "differs", "location")]


def test_control_totals_use_changelog_as_of_each_dump(report):
    changelog = [bill(1), bill(1, "150.00", ts_ms=NOON + DAY)]
    dumps = [
        bill(1, dumped_at=NOON),
        bill(1, bill_date=None, dumped_at=NOON + DAY) | {"amount": None},
    ]
    assert report(
        reconcile.reconcile_billing_totals, billing_log=changelog, billing_dump=dumps
    ) == [
        (NOON, _MARCH, 1, 1, 100, 100, 0),
        (NOON + DAY, _MARCH, 0, 1, 0, 150, 150),
        (NOON + DAY, None, 1, 0, 0, 0, 0),
    ]
