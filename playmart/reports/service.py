"""Service load and client health metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import hour_start, time_bucket_index
from playmart.functions.events import is_failure, is_play
from playmart.functions.text import parse_user_agent
from playmart.operators.filters import filter_not_null
from playmart.schemas import SESSION_KEY

# Longer plays are treated as logging errors.
MAX_PLAY_SECONDS = 86_400


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return the peak concurrency and its timestamp for each hour in which a play starts.

    The running sum is partitioned by minute, starting from zero, to spread a busy hour over many
    tasks. Each minute's peak is then offset by the load carried over from earlier in the hour.
    """
    minute_keys = ("hour_start", "minute")
    minute_window = Window.partitionBy(*minute_keys).orderBy("at")
    minute_peaks = (
        _compute_concurrency_deltas(events)
        .withColumns({"hour_start": hour_start("at"), "minute": F.minute("at")})
        .withColumn("load", F.sum("change").over(minute_window))
        .groupBy(*minute_keys)
        .agg(F.sum("change").alias("change"), *_peak_aggregates())
    )
    cumulative_change = F.sum("change").over(
        Window.partitionBy("hour_start").orderBy("minute")
    )
    return (
        minute_peaks.withColumn(
            "load", F.col("load") + cumulative_change - F.col("change")
        )
        .groupBy("hour_start")
        .agg(*_peak_aggregates())
        .filter("started > 0")
        .withColumnsRenamed({"load": "peak", "at": "peak_at"})
    )


def _peak_aggregates() -> list[Column]:
    return [
        F.sum("started").alias("started"),
        F.max("load").alias("load"),
        F.expr("min(struct(-load, at)).at AS at"),
    ]


def _compute_concurrency_deltas(events: DataFrame) -> DataFrame:
    """Return the net ``change`` in concurrency and the number of plays ``started`` per timestamp.

    A play emits +1 at its start and -1 at its end. It also emits +1 at the start of every later
    hour that it reaches, so each hour can be computed independently.
    """
    plays = (
        filter_not_null(events.filter(is_play()), "ts")
        .filter(F.col("length").between(1, MAX_PLAY_SECONDS))
        .select(*SESSION_KEY, "ts", "length")
        .distinct()
        .withColumn("until", F.timestamp_add("SECOND", "length", "ts"))
        .withColumn("later_hours", time_bucket_index("until") - time_bucket_index("ts"))
    )
    # Step 0 is the start of the play, step n the nth hour boundary it crosses, and -1 its end.
    step = F.col("step")
    delta_ts = (
        F.when(step == 0, F.col("ts"))
        .when(step < 0, F.col("until"))
        .otherwise(F.timestamp_add("HOUR", step, hour_start("ts")))
    )
    return (
        plays.selectExpr("ts", "until", "explode(sequence(-1, later_hours)) AS step")
        .groupBy(delta_ts.alias("at"))
        .agg(
            F.expr("sum(if(step < 0, -1, 1)) AS change"),
            F.expr("count_if(step = 0) AS started"),
        )
    )


def summarize_client_usage(events: DataFrame) -> DataFrame:
    """Count requests, users, plays and failures per client product, version and device."""
    client_cols = parse_user_agent(F.col("user_agent"))
    return (
        events.withColumns(client_cols)
        .groupBy(*client_cols)
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_failure()).alias("failures"),
        )
        .withColumn("failure_rate", F.expr("failures / requests"))
    )
