"""Entry points for model runs. ``folder`` is the path to a warehouse or a warehouse export.

Each run publishes its output, along with evaluation metrics for the model and its baseline, to the
warehouse at ``target`` (a temporary warehouse by default). The metrics are also logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.models.forecasts import hourly_forecast
from playmart.models.propensity import lapse_scores, upgrade_scores
from playmart.models.radio import radio_neighbours, song_vectors
from playmart.models.recommendations import build_artist_recommendations
from playmart.models.release_years import build_year_estimates
from playmart.models.segments import segment_listeners
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.sources.snapshot import read_table
from playmart.storage.warehouse import Warehouse


def recommend_artists(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Recommend ten artists that each listener has not played yet."""
    recommendations = build_artist_recommendations(read_table(spark, folder, SONGPLAYS))
    return recommendations.publish(Warehouse(spark, target), "recommendations")


def predict_lapsing_users(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Predict each user's probability of being inactive for the next two weeks."""
    scores = lapse_scores(read_table(spark, folder, STAGING_EVENTS))
    return scores.publish(Warehouse(spark, target), "lapse_scores")


def predict_upgrades(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Predict each free user's probability of subscribing in the next two weeks."""
    scores = upgrade_scores(read_table(spark, folder, STAGING_EVENTS))
    return scores.publish(Warehouse(spark, target), "upgrade_scores")


def listener_segments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster listeners into four segments by their hourly listening profiles."""
    segmentation = segment_listeners(read_table(spark, folder, SONGPLAYS))
    warehouse = Warehouse(spark, target)
    warehouse.publish("segment_profiles", segmentation.segments)
    return warehouse.publish("listener_segments", segmentation.members)


def forecast_hourly_plays(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Forecast one week of hourly plays per location and return it with the actuals."""
    forecast = hourly_forecast(read_table(spark, folder, SONGPLAYS))
    return forecast.publish(Warehouse(spark, target), "hourly_forecast")


def estimate_release_years(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate every song's release year and evaluate on the songs with a known year."""
    estimates = build_year_estimates(read_table(spark, folder, STAGING_SONGS))
    return estimates.publish(Warehouse(spark, target), "release_years")


def song_radio_neighbours(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Find each song's ten nearest neighbours using embeddings learned from play sequences."""
    warehouse = Warehouse(spark, target)
    vectors_df = warehouse.publish(
        "song_vectors", song_vectors(read_table(spark, folder, SONGPLAYS))
    )
    return warehouse.publish("radio_neighbours", radio_neighbours(vectors_df))
