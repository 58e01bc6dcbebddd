"""Incremental surge detection without look-ahead, for alerting during a match.

The moving average is trailing rather than centred, which shifts the window later, and each slot is
normalised by the running minimum and maximum. The ``track`` column holds the state for each IP and
day: the latest ``slot``, the ``recent`` rates up to it, the ``low`` and ``high`` before it, and the
rising slot count for each kick-off's window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flowsurge.functions.clock import slot_of, slot_start
from flowsurge.functions.vectors import trailing_sum
from flowsurge.functions.volumes import null_to_zero
from flowsurge.operators.detection import is_flagged
from flowsurge.operators.fixtures import with_kickoff_date
from flowsurge.operators.series import IP_DAY_KEY
from flowsurge.schemas import DATE, DOUBLE, INTEGER, STRING, TIMESTAMP, schema
from flowsurge.session import create_control_df
from flowsurge.settings import DEFAULT_RULE, SLOTS_PER_DAY, SurgeRule

# ``slot`` is the last rising slot counted, and ``high`` is the peak rate up to that slot.
WINDOW_STATE = schema(ko_timestamp=TIMESTAMP, rising=INTEGER, slot=INTEGER, high=DOUBLE)
SURGE_STATE = schema(
    slot=INTEGER,
    recent=ArrayType(DOUBLE),
    low=DOUBLE,
    high=DOUBLE,
    windows=ArrayType(WINDOW_STATE),
)
IP_STATES = schema(bf_date=DATE, ip=STRING, track=SURGE_STATE)


def live_surge_alerts(
    series: DataFrame, kickoffs: DataFrame, rule: SurgeRule = DEFAULT_RULE
) -> DataFrame:
    """Return when each IP crosses the surge threshold for a kick-off, and its peak rate so far.

    ``series`` is the output of :func:`flowsurge.operators.series.ip_series` for whole days. An
    alert depends only on the traffic before ``alert_at``.
    """
    states = update_states(
        create_control_df(series.sparkSession, [], IP_STATES), series, kickoffs, rule
    )
    return alerts_before(states, F.lit(SLOTS_PER_DAY), rule)


def update_states(
    states: DataFrame,
    series: DataFrame,
    kickoffs: DataFrame,
    rule: SurgeRule = DEFAULT_RULE,
) -> DataFrame:
    """Update ``states`` with a new batch of match-day ``series`` rows.

    Late-arriving rates, for slots before an IP's latest, are not applied and are returned in
    the ``late`` column.
    """
    initial_window = _struct(
        WINDOW_STATE, F.col("ko_timestamp"), F.lit(0), F.lit(None), F.lit(None)
    )
    by_date = with_kickoff_date(kickoffs).groupBy("bf_date")
    windows = by_date.agg(F.collect_set(initial_window).alias("new"))
    null_rates = F.array_repeat(F.lit(None), _lookback_slots(rule))
    initial_state = _struct(
        SURGE_STATE, F.lit(-1), null_rates, F.lit(None), F.lit(None), F.col("new")
    )
    rates_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "gbps"))).alias(
        "points"
    )
    batch = series.groupBy(*IP_DAY_KEY).agg(
        rates_by_slot, F.max("slot").alias("newest")
    )

    def get_rate(slot: Column) -> Column:
        return null_to_zero(F.try_element_at("points", slot))

    state = F.col("so_far")
    latest_rate = F.element_at(state.recent, -1) + get_rate(state.slot)
    merged_rates = F.array_append(
        F.slice(state.recent, 1, _lookback_slots(rule) - 1), latest_rate
    )
    updated_state = F.aggregate(
        _slots_after(state, F.col("newest")),
        state.withField("recent", merged_rates).cast(SURGE_STATE),
        lambda acc, slot: _advance_slot(acc, get_rate(slot), rule),
    )
    late_rates = F.map_filter("points", lambda slot, _: slot < state.slot)
    return (
        states.join(batch, IP_DAY_KEY, "full")
        .join(windows, "bf_date")
        .withColumn("so_far", F.coalesce("track", initial_state))
        .select(*IP_DAY_KEY, updated_state.alias("track"), late_rates.alias("late"))
    )


def alerts_before(
    states: DataFrame, slot: Column, rule: SurgeRule = DEFAULT_RULE
) -> DataFrame:
    """Return the alerts triggered before ``slot``, treating missing rates as zero."""
    state, window = F.col("track"), F.col("window")
    # Once the lookback buffer is all zeros, further empty slots cannot trigger an alert.
    empty_slots = _slots_after(state, F.least(slot, state.slot + _lookback_slots(rule)))
    final_state = F.aggregate(
        empty_slots, state, lambda acc, _: _advance_slot(acc, F.lit(0.0), rule)
    )
    return (
        states.select(*IP_DAY_KEY, F.explode(final_state.windows).alias("window"))
        .filter(is_flagged(window.rising, rule))
        .select(
            "window.ko_timestamp",
            "ip",
            slot_start("bf_date", window.slot + 1).alias("alert_at"),
            window.high.alias("peak_gbps"),
        )
    )


def _advance_slot(state: Column, next_rate: Column, rule: SurgeRule) -> Column:
    """Evaluate the latest slot and advance the state to the next one."""
    last_index = F.lit(_lookback_slots(rule) - 1)
    rate = F.get(state.recent, last_index)
    high = F.greatest(state.high, rate)
    low = F.least(state.low, rate)
    entering_sum = trailing_sum(state.recent, last_index, rule.lag_slots)
    leaving_sum = trailing_sum(
        state.recent, last_index - rule.smoothing_slots, rule.lag_slots
    )
    rise = F.try_divide((entering_sum - leaving_sum) / rule.smoothing_slots, high - low)

    def update_window(window: Column) -> Column:
        start_slot = slot_of(window.ko_timestamp) - rule.slots_before + rule.look_ahead
        in_window = state.slot.between(start_slot, start_slot + rule.window_slots - 1)
        incremented = _struct(
            WINDOW_STATE, window.ko_timestamp, window.rising + 1, state.slot, high
        )
        return F.when(
            in_window & ~is_flagged(window.rising, rule), incremented
        ).otherwise(window)

    is_rising = (high > rule.min_peak_gbps) & (rise > rule.min_rise)
    windows = F.when(is_rising, F.transform(state.windows, update_window)).otherwise(
        state.windows
    )
    recent = F.array_append(F.slice(state.recent, 2, last_index), next_rate)
    return _struct(SURGE_STATE, state.slot + 1, recent, low, high, windows)


def _slots_after(state: Column, last_slot: Column) -> Column:
    slots = F.when(last_slot > state.slot, F.sequence(state.slot + 1, last_slot))
    return slots.otherwise(F.array().cast("array<int>"))


def _lookback_slots(rule: SurgeRule) -> int:
    """Return the number of slots needed to compute the latest slot's rise."""
    return rule.smoothing_slots + rule.lag_slots


def _struct(struct_type: StructType, *values: Column) -> Column:
    return F.struct(*values).cast(struct_type)
