"""Regression models for the effect of matches on traffic."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.clock import (
    slot_of,
    time_string_to_slot,
    slot_to_time_string,
    utc_date,
)
from flowsurge.functions.kickoffs import match_buckets
from flowsurge.functions.vectors import to_dense_vector
from flowsurge.functions.volumes import null_to_zero
from flowsurge.operators.series import IP_DAY_KEY, RATE_DECIMALS, ip_series
from flowsurge.session import materialise
from flowsurge.settings import DEFAULT_WINDOW, SLOTS_PER_DAY, MatchWindow

# A standard deviation up to this fraction of the mean is treated as rounding error.
ZERO_SPREAD_TOLERANCE = 1e-12


def matches_in_play(
    kickoffs: DataFrame, window: MatchWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count the kick-offs ``in_play`` per ``bf_date`` and ``slot`` that starts during a match."""
    return (
        kickoffs.select(
            F.explode(match_buckets(F.col("ko_timestamp"), window)).alias("bucket")
        )
        .groupBy(utc_date("bucket").alias("bf_date"), slot_of("bucket").alias("slot"))
        .agg(F.count("*").alias("in_play"))
    )


def match_uplift_fit(
    traffic: DataFrame, kickoffs: DataFrame, window: MatchWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Fit each address's rate to ``base_gbps + uplift_gbps * match_is_on`` by least squares.

    Includes every slot of the dates on which the address has rows, treating missing slots as 0.
    With a binary predictor the fit reduces to the two group means, so it can be computed from sums
    without densifying the series.
    """
    in_play = matches_in_play(kickoffs, window)
    gbps, observed_slots = F.col("gbps"), F.count("*")
    missing_fraction = 1 - observed_slots / SLOTS_PER_DAY
    daily_stats = (
        ip_series(traffic)
        .join(in_play, ["bf_date", "slot"], "left")
        .groupBy(*IP_DAY_KEY)
        .agg(
            null_to_zero(F.sum(F.when(F.col("in_play").isNotNull(), gbps))).alias(
                "on_total"
            ),
            null_to_zero(F.sum(F.when(F.col("in_play").isNull(), gbps))).alias(
                "off_total"
            ),
            (
                observed_slots * (F.var_pop(gbps) + F.avg(gbps) ** 2 * missing_fraction)
            ).alias("squares"),
        )
        .join(
            in_play.groupBy("bf_date").agg(F.count("*").alias("on_slots")),
            "bf_date",
            "left",
        )
    )
    day_mean = (F.col("on_total") + F.col("off_total")) / SLOTS_PER_DAY
    total_slots = F.count("*") * SLOTS_PER_DAY
    match_slots = F.sum("on_slots")
    address_stats = daily_stats.groupBy("ip").agg(
        F.count("*").alias("days"),
        F.try_divide(F.sum("off_total"), total_slots - match_slots).alias("off_mean"),
        F.try_divide(F.sum("on_total"), match_slots).alias("on_mean"),
        (match_slots / total_slots).alias("on_share"),
        (F.sum("squares") / total_slots + F.var_pop(day_mean)).alias("variance"),
    )
    uplift = F.col("on_mean") - F.col("off_mean")
    on_share = F.col("on_share")
    variance = F.col("variance")
    has_variance = variance > (F.col("off_mean") * ZERO_SPREAD_TOLERANCE) ** 2
    r_squared = F.when(
        has_variance, on_share * (1 - on_share) * uplift**2 / variance
    ).otherwise(0.0)
    return address_stats.dropna(subset=["off_mean", "on_mean"]).select(
        "ip",
        "days",
        F.round("off_mean", RATE_DECIMALS).alias("base_gbps"),
        F.round(uplift, RATE_DECIMALS).alias("uplift_gbps"),
        F.round(r_squared, RATE_DECIMALS).alias("r_squared"),
    )


def bucket_totals(traffic: DataFrame) -> DataFrame:
    """Sum all sources into ``actual_gbps`` per slot, zero-filling gaps on each date with rows."""
    points = F.collect_list(F.struct("slot", "value"))
    return (
        traffic.groupBy("bf_date", time_string_to_slot("bf_time").alias("slot"))
        .agg(null_to_zero(F.sum("gbps")).alias("value"))
        .groupBy("bf_date")
        .agg(points.alias("points"))
        .select(
            "bf_date",
            F.posexplode(to_dense_vector(F.col("points"))).alias("slot", "actual_gbps"),
        )
    )


def match_traffic_forecast(
    traffic: DataFrame,
    kickoffs: DataFrame,
    forecast_start: date,
    num_harmonics: int = 2,
    window: MatchWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Return actual and forecast total traffic from ``forecast_start``, trained on earlier dates.

    The linear model uses Fourier terms for daily seasonality, the number of matches in play, and
    an indicator for whether any match is in play.
    """
    angle = F.col("slot") * (2 * math.pi / SLOTS_PER_DAY)
    fourier_terms = [
        trig_fn(angle * n)
        for n in range(1, num_harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    ]
    in_play = null_to_zero("in_play")
    features = array_to_vector(F.array(*fourier_terms, in_play, F.signum(in_play)))
    buckets = materialise(
        bucket_totals(traffic).join(
            matches_in_play(kickoffs, window), ["bf_date", "slot"], "left"
        )
    ).withColumn("features", features)
    training = buckets.filter(F.col("bf_date") < forecast_start)
    forecast = buckets.filter(F.col("bf_date") >= forecast_start)

    min_gbps, max_gbps = training.agg(
        F.min("actual_gbps"), F.max("actual_gbps")
    ).first()
    if min_gbps == max_gbps:
        forecast = forecast.withColumn("prediction", F.lit(min_gbps or 0.0))
    else:
        regression = LinearRegression(
            labelCol="actual_gbps", solver="normal", regParam=1e-3
        )
        forecast = regression.fit(training).transform(forecast)
    return forecast.select(
        "bf_date",
        slot_to_time_string(F.col("slot")).alias("bf_time"),
        "actual_gbps",
        F.greatest("prediction", F.lit(0.0)).alias("forecast_gbps"),
    )
