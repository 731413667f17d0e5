"""Forecast one week of hourly play counts for each location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import day_of, add_hours
from playmart.models.evaluation import ModelOutput, get_holdout_start
from playmart.operators.filters import filter_not_null
from playmart.schemas import SESSION_KEY
from playmart.storage.scratch import materialize

HOLDOUT_DAYS = 7


def hourly_forecast(songplays: DataFrame, half_life_days: float = 56) -> ModelOutput:
    """Forecast the last seven days from earlier plays, and return forecasts alongside actuals.

    Most locations have too few plays to estimate their own weekly seasonality. The forecast is
    therefore the overall mean play count for that weekday, multiplied by the hour's share of daily
    plays and the location's share of all plays. Weights decay exponentially with age. The metrics
    are the mean squared errors of the forecast, a seasonal naive baseline (the previous week) and
    an all-zero baseline.
    """
    hourly_counts = materialize(
        filter_not_null(songplays, "start_time", "location")
        .select(*SESSION_KEY, "start_time", "location")
        .distinct()
        .groupBy(
            "location",
            day_of("start_time").alias("day"),
            F.hour("start_time").alias("hour"),
        )
        .agg(F.count("*").alias("plays"))
    )
    cutoff = F.lit(get_holdout_start(hourly_counts, "day", HOLDOUT_DAYS))
    train_df = hourly_counts.filter(F.col("day") < cutoff)
    age_days = F.datediff(F.lit(get_holdout_start(train_df, "day", 1)), "day")
    train_df = train_df.withColumns(
        {
            "weight": F.pow(F.lit(0.5), age_days / half_life_days),
            "day_no": F.pmod(F.datediff("day", cutoff), F.lit(7)),
        }
    )
    weighted_sum = F.expr("sum(plays * weight)")
    daily_counts = train_df.groupBy("day", "day_no", "weight").agg(
        F.sum("plays").alias("plays")
    )
    weighted_mean = F.try_divide(weighted_sum, F.sum("weight"))
    total, daily_mean = daily_counts.agg(weighted_sum, weighted_mean).first()
    by_weekday = daily_counts.groupBy("day_no").agg(weighted_mean.alias("daily_plays"))
    by_hour = train_df.groupBy("hour").agg((weighted_sum / total).alias("hour_share"))
    by_location = train_df.groupBy("location").agg(
        (weighted_sum / total).alias("location_share")
    )

    daily_plays = F.coalesce("daily_plays", F.lit(daily_mean))
    forecast = (
        by_location.selectExpr(
            "*", f"explode(sequence(0, {HOLDOUT_DAYS * 24 - 1})) AS ahead"
        )
        .selectExpr("*", "ahead DIV 24 AS day_no", "ahead % 24 AS hour")
        # Safe to broadcast: these have at most 7 and 24 rows, respectively.
        .join(F.broadcast(by_weekday), "day_no", "left")
        .join(F.broadcast(by_hour), "hour", "left")
        .select(
            "location",
            add_hours(cutoff, "ahead").alias("hour_start"),
            (daily_plays * F.expr("coalesce(hour_share, 0) * location_share")).alias(
                "forecast"
            ),
        )
    )

    def compute_metrics(df: DataFrame) -> DataFrame:
        return _with_lagged_plays(
            df, hourly_counts, "week_before", days_back=7
        ).selectExpr(
            "avg(pow(actual - forecast, 2)) AS forecast_error",
            "avg(pow(actual - week_before, 2)) AS week_before_error",
            "avg(pow(actual, 2)) AS zero_error",
        )

    with_actuals = _with_lagged_plays(forecast, hourly_counts, "actual", days_back=0)
    return ModelOutput(
        with_actuals.select("location", "hour_start", "actual", "forecast"),
        compute_metrics,
    )


def _with_lagged_plays(
    df: DataFrame, hourly_counts: DataFrame, output_col: str, days_back: int
) -> DataFrame:
    hour_start = add_hours(F.date_add("day", days_back), "hour").alias("hour_start")
    lagged_plays = hourly_counts.select(
        "location", hour_start, F.col("plays").alias(output_col)
    )
    return df.join(lagged_plays, ["location", "hour_start"], "left").fillna(
        {output_col: 0}
    )
