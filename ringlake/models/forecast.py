"""Week-ahead forecast of hourly call volume per tower.

Hourly counts for a single tower are low with occasional spikes, so its own history is mostly noise. The
forecast multiplies three more stable factors: network volume in that hour of the week, the tower's share of
all calls, and the tower's hour-of-day adjustment relative to the network. Older weeks are exponentially
down-weighted, and the network total is adjusted for week-over-week growth.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions.measures import coalesce_to_zero
from ringlake.functions.times import (
    DAY,
    HOUR,
    HOURS_PER_WEEK,
    SECOND,
    WEEK,
    second_number,
    time_literal,
)
from ringlake.sources.datasets import read_tables
from ringlake.workspace import materialize

# Weight of each week relative to the following week.
WEEKLY_DECAY = 0.7
# Shrinkage prior: a tower's own daily profile gets 50% weight at this many expected calls in an hour of the day.
SHAPE_PRIOR_CALLS = 200
# Week-over-week growth is damped by 50% at this weekly call volume, and clipped to +/- MAX_WEEKLY_GROWTH.
GROWTH_PRIOR_CALLS = 10_000
MAX_WEEKLY_GROWTH = 0.1

_HOURS_PER_DAY = DAY // HOUR


def forecast_week(
    calls: DataFrame, tower_log: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute `forecast_calls` for each tower known before `cutoff` and each `slot` (0-167 hours after it)."""
    cutoff_ts = time_literal(cutoff)
    past_calls = calls.where(
        (F.col("call_start") < cutoff_ts) & (F.col("received_at") < cutoff_ts)
    )
    history = materialize(
        _with_week_and_slot(past_calls, cutoff)
        .groupBy("tower_id", "slot")
        .agg(
            F.expr(f"sum(pow({WEEKLY_DECAY}D, -week - 1)) AS weight"),
            F.expr("count_if(week = -1) AS last_week"),
            F.expr("count_if(week = -2) AS week_before"),
            (-_hours_after(cutoff, F.min("received_at"))).alias("hours_seen"),
        )
    )
    network = _network_history(history)
    network_by_hour = network.weight.to_numpy().reshape(-1, _HOURS_PER_DAY).sum(axis=0)

    hour_of_day = F.col("slot") % _HOURS_PER_DAY
    tower_profiles = (
        history.groupBy("tower_id", hour_of_day.alias("hour_of_day"))
        .agg(F.sum("weight").alias("weight"))
        .groupBy("tower_id")
        .agg(
            F.try_divide(F.sum("weight"), F.lit(float(network_by_hour.sum()))).alias(
                "share"
            ),
            F.expr(
                "map_from_entries(collect_list(struct(hour_of_day, weight))) AS by_hour"
            ),
        )
    )
    observed = F.coalesce(F.try_element_at("by_hour", hour_of_day), F.lit(0.0))
    expected = F.col("share") * F.get(_array_literal(network_by_hour), hour_of_day)
    hourly_adjustment = (observed + SHAPE_PRIOR_CALLS) / (expected + SHAPE_PRIOR_CALLS)
    forecast = (
        F.get(_array_literal(_network_forecast(network)), "slot")
        * F.col("share")
        * hourly_adjustment
    )
    return (
        tower_log.where(F.col("ts_ms") < cutoff_ts)
        .select("tower_id")
        .distinct()
        .join(tower_profiles, "tower_id", "left")
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot")
        .select(
            "tower_id", "slot", F.coalesce(forecast, F.lit(0.0)).alias("forecast_calls")
        )
    )


def backtest_week(
    calls: DataFrame, tower_log: DataFrame, cutoff: datetime
) -> DataFrame:
    """Join the hourly forecast with `actual_calls` and the `naive_calls` baseline from seven days earlier."""
    start = F.col("call_start")
    backtest_calls = calls.where(
        (start >= time_literal(cutoff - WEEK)) & (start < time_literal(cutoff + WEEK))
    )
    actuals = (
        _with_week_and_slot(backtest_calls, cutoff)
        .groupBy("tower_id", "slot")
        .agg(
            F.expr("count_if(week = 0) AS actual_calls"),
            F.expr("count_if(week = -1) AS naive_calls"),
        )
    )
    call_hour = F.timestamp_add("HOUR", F.col("slot"), time_literal(cutoff)).alias(
        "call_hour"
    )
    return (
        forecast_week(calls, tower_log, cutoff)
        .join(actuals, ["tower_id", "slot"], "left")
        .withColumns(coalesce_to_zero("actual_calls", "naive_calls"))
        .select("tower_id", call_hour, "actual_calls", "naive_calls", "forecast_calls")
    )


def tower_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 24)
) -> DataFrame:
    """Return forecast and actual hourly calls per tower for the week starting at `cutoff`.

    The forecast uses only calls received before `cutoff`. `naive_calls` is the seasonal naive baseline, which
    repeats the previous week.
    """
    return backtest_week(
        *read_tables(spark, data_dir, "hot_calls", "tower_log"), cutoff
    )


def _hours_after(cutoff: datetime, timestamp: Column | str) -> Column:
    return F.floor(
        (second_number(timestamp) - second_number(time_literal(cutoff)))
        / (HOUR // SECOND)
    )


def _with_week_and_slot(calls: DataFrame, cutoff: datetime) -> DataFrame:
    """Add each call's `week` (week 0 starts at `cutoff`) and `slot` (its hour within that week)."""
    hour = _hours_after(cutoff, "call_start")
    return calls.withColumns(
        {
            "week": F.floor(hour / HOURS_PER_WEEK),
            "slot": F.pmod(hour, HOURS_PER_WEEK).cast("int"),
        }
    )


def _network_history(history: DataFrame) -> pd.DataFrame:
    """Aggregate the history across all towers, returning exactly one row per slot."""
    totals = history.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in ("weight", "last_week", "week_before")),
        F.max("hours_seen").alias("hours_seen"),
    )
    return (
        totals.toArrow()
        .to_pandas()
        .set_index("slot")
        .reindex(range(HOURS_PER_WEEK), fill_value=0)
    )


def _network_forecast(network: pd.DataFrame) -> np.ndarray:
    """Forecast network calls per slot by scaling the weekly seasonality to last week's growth-adjusted total.

    With less than a week of history, unobserved slots are imputed with the mean of the observed slots.
    """
    weeks_observed = (
        network.hours_seen.max() + network.index.to_numpy()
    ) // HOURS_PER_WEEK
    last_week = network.last_week.sum()
    week_before = network.week_before.sum()
    if not last_week:
        return np.zeros(HOURS_PER_WEEK)
    growth = (
        (last_week - week_before) / (week_before + GROWTH_PRIOR_CALLS)
        if weeks_observed.min() >= 2
        else 0
    )
    weekly_total = last_week * (
        1 + np.clip(growth, -MAX_WEEKLY_GROWTH, MAX_WEEKLY_GROWTH)
    )
    seasonality = network.weight.to_numpy() / (
        1 - WEEKLY_DECAY ** np.maximum(weeks_observed, 1)
    )
    forecast = weekly_total * seasonality / seasonality.sum()
    return np.where(weeks_observed > 0, forecast, forecast[weeks_observed > 0].mean())


def _array_literal(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")
