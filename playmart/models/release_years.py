"""Imputation of release years that are missing from the song catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.models.evaluation import ModelOutput
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup
from playmart.storage.scratch import materialize

# Pseudo-count, in songs, for smoothing an artist's mean year towards the catalog mean.
_CATALOG_WEIGHT = 0.1


def build_year_estimates(catalog_df: DataFrame) -> ModelOutput:
    """Return each song's known year and an estimate based on the artist's other songs.

    Both the artist mean and the catalog mean are leave-one-out, so songs with a known year can be
    used for evaluation without leakage. The metrics are the mean absolute errors of the estimate
    and of a baseline that always predicts the median year.
    """
    songs_df = materialize(
        filter_not_null(catalog_df, "song_id")
        .groupBy("song_id")
        .agg(
            F.expr("max(if(year > 0, year, NULL)) AS known_year"),
            F.expr("coalesce(min(artist_id), min(artist_name)) AS artist"),
        )
    )
    year_aggs = [
        F.sum("known_year").alias("years"),
        F.count("known_year").alias("dated"),
    ]
    catalog_sum, catalog_count = songs_df.agg(*year_aggs).first()
    own_year = F.expr("coalesce(known_year, 0)")
    own_count = F.expr("int(known_year IS NOT NULL)")
    catalog_mean = F.try_divide(
        F.lit(catalog_sum or 0) - own_year, F.lit(catalog_count) - own_count
    )
    estimated_year = (F.col("years") - own_year + catalog_mean * _CATALOG_WEIGHT) / (
        F.col("dated") - own_count + _CATALOG_WEIGHT
    )
    estimates = (
        join_lookup(
            songs_df, songs_df.groupBy("artist").agg(*year_aggs), ["artist"], "left"
        )
        .fillna(0, ["years", "dated"])
        .select(
            "song_id", "known_year", F.round(estimated_year, 3).alias("estimated_year")
        )
    )
    return ModelOutput(estimates, _compute_error_metrics)


def _compute_error_metrics(estimates: DataFrame) -> DataFrame:
    median_year = estimates.agg(F.median("known_year")).scalar()
    return estimates.withColumn("median_year", median_year).selectExpr(
        "count(known_year) AS dated_songs",
        "avg(abs(estimated_year - known_year)) AS estimate_error",
        "avg(abs(median_year - known_year)) AS median_error",
    )
