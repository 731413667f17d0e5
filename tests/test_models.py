"""Test that each model beats its baseline on holdout data, with no leakage into training."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playmart.models import queries
from playmart.models.forecasts import hourly_forecast
from playmart.models.propensity import lapse_scores, upgrade_scores
from playmart.models.recommendations import build_artist_recommendations
from playmart.models.release_years import build_year_estimates
from playmart.models.segments import segment_listeners
from playmart.schemas import SONGPLAYS, STAGING_EVENTS
from playmart.sources.snapshot import read_table
from tests.builders import (
    at,
    make_catalog_df,
    make_songplays_df,
    fact_rows,
    song,
    write_export,
)
from tests.comparison import assert_same_rows


def dated_plays(export_dir):
    return pd.read_parquet(f"{export_dir}/stored_songplays.parquet").dropna(
        subset="start_time"
    )


def get_holdout_cutoff(timestamps, holdout_days):
    return timestamps.max().normalize() - timedelta(days=holdout_days - 1)


def drop_holdout_rows(df, time_col, holdout_days):
    """Drop holdout rows, except those at the latest timestamp, which determines the cutoff."""
    max_ts = df.agg(F.max(time_col)).scalar()
    age_days = F.datediff(max_ts.cast("date"), F.col(time_col).cast("date"))
    return df.where((age_days >= holdout_days) | (F.col(time_col) == max_ts))


def auc(labels, scores):
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(differences).mean() + 1) / 2


def test_recommendations_exclude_played_artists_and_beat_popularity_baseline(
    spark, sample, warehouse
):
    recommendations = queries.recommend_artists(
        spark, sample, warehouse.location.uri
    ).toPandas()
    plays = dated_plays(sample)
    is_train = plays.start_time < get_holdout_cutoff(plays.start_time, 14)
    artists_by_user = plays[is_train].groupby("user_id").artist_id.agg(set)
    holdout_pairs = set(zip(plays.user_id[~is_train], plays.artist_id[~is_train]))
    listener_counts = Counter(
        artist for artists in artists_by_user for artist in artists
    )
    popular_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline = {
        (user, artist)
        for user, played_artists in artists_by_user.items()
        for artist in [
            artist for artist in popular_artists if artist not in played_artists
        ][:10]
    }

    assert set(recommendations.user_id) == set(artists_by_user.index)
    for user, rows in recommendations.sort_values("pick_no").groupby("user_id"):
        assert (
            list(rows.pick_no) == list(range(1, 11))
            and rows.score.is_monotonic_decreasing
        )
        assert (
            len(set(rows.artist_id) & set(popular_artists) - artists_by_user[user])
            == 10
        )
    hits = len(
        set(zip(recommendations.user_id, recommendations.artist_id)) & holdout_pairs
    )
    assert hits > 1.5 * len(baseline & holdout_pairs)
    metrics = warehouse.named("recommendations_quality").read()
    assert metrics.where("method = 'scenes'").first().hits == hits
    assert metrics.where("method = 'popularity'").first().hits == len(
        baseline & holdout_pairs
    )


def test_recommendations_ignore_holdout_plays(spark):
    train_rows = fact_rows([(1, "abc"), (2, "ab"), (3, "a")])
    holdout_rows = fact_rows([(3, "cz"), (4, "cz"), (5, "c")], start="2024-02-01")
    recommendations = build_artist_recommendations(
        make_songplays_df(spark, train_rows + holdout_rows)
    ).rows
    assert_same_rows(
        recommendations.drop("score"), [(2, 1, "c"), (3, 1, "b"), (3, 2, "c")]
    )


@pytest.mark.parametrize(
    "model, label, baseline",
    [
        (lapse_scores, "lapsed", "idle_days"),
        (upgrade_scores, "subscribed", "plan_views"),
    ],
)
def test_propensity_models_beat_baseline(spark, data_dir, model, label, baseline):
    export_dir = str(data_dir / "sf0.1")
    events = read_table(spark, export_dir, STAGING_EVENTS)
    output = model(events)
    scores = output.rows.toPandas().set_index("user_id").sort_index()

    events_pdf = pd.read_parquet(
        f"{export_dir}/staging_events.parquet", dtype_backend="numpy_nullable"
    )
    events_pdf = events_pdf.dropna(subset=["user_id", "ts"])
    cutoff = get_holdout_cutoff(events_pdf.ts, 14)
    train = events_pdf[events_pdf.ts < cutoff]
    holdout = events_pdf[events_pdf.ts >= cutoff]
    last_active_dates = train.groupby("user_id").ts.max().dt.normalize()
    expected = (cutoff - last_active_dates).dt.days.to_frame("idle_days")
    expected["plan_views"] = (
        train[train.page == "Plans"].groupby("user_id").ts.nunique()
    )
    expected["lapsed"] = ~expected.index.isin(holdout.user_id)
    expected["subscribed"] = expected.index.isin(
        holdout.user_id[holdout.page == "Subscribe"]
    )
    if model is upgrade_scores:
        latest_levels = (
            train.sort_values(["ts", "level"]).groupby("user_id")["level"].last()
        )
        expected = expected[latest_levels == "free"]
    assert (
        scores[[baseline, label]].to_dict()
        == expected[[baseline, label]].fillna(0).to_dict()
    )

    expected_auc = {
        name: auc(scores[label], scores[name]) for name in ("probability", baseline)
    }
    assert expected_auc["probability"] > expected_auc[baseline]
    assert scores.probability.mean() == pytest.approx(scores[label].mean(), abs=0.1)
    assert dict(output.evaluate(output.rows).collect()) == pytest.approx(
        expected_auc, abs=1e-3
    )
    scores_without_holdout = model(drop_holdout_rows(events, "ts", 14)).rows.select(
        "user_id", "probability"
    )
    assert dict(scores_without_holdout.collect()) == pytest.approx(
        scores.probability.to_dict(), abs=1e-9
    )


def test_lapse_model_trains_on_four_weeks_of_events(spark, data_dir):
    events = read_table(spark, str(data_dir / "sf0.1"), STAGING_EVENTS)
    max_date = events.agg(F.max("ts")).first()[0].date()
    scores = lapse_scores(
        events.where(F.col("ts").cast("date") > max_date - timedelta(28))
    ).rows
    scores_pdf = scores.toPandas()
    assert (
        auc(scores_pdf.lapsed, scores_pdf.probability)
        >= auc(scores_pdf.lapsed, scores_pdf.idle_days) - 0.02
    )


def test_segments_converge_and_improve_on_daypart_baseline(spark, sample):
    members = (
        queries.listener_segments(spark, sample)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    plays = dated_plays(sample)
    counts = pd.crosstab(plays.user_id, plays.start_time.dt.hour)
    counts = counts.reindex(columns=range(24)).fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(members.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)

    assert set(members.segment) == {0, 1, 2, 3} and list(members.plays) == list(
        counts.sum(axis=1)
    )
    assert list(members.distance) == pytest.approx(
        distances[range(len(members)), members.segment]
    )
    assert (distances.argmin(axis=1) == members.segment).mean() >= 0.99
    peak_daypart = counts.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    baseline_sse = (
        ((profiles - profiles.groupby(peak_daypart).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (members.distance**2).sum() <= baseline_sse


@pytest.mark.parametrize(
    "hours, segments", [([1, 1, 2, 3, 4, 5], 4), ([20, 20, 21], 2), ([9], 1)]
)
def test_no_empty_segments_given_enough_distinct_profiles(spark, hours, segments):
    rows = [
        {"user_id": user, "start_time": at("2024-03-10") + timedelta(hours=hour)}
        for user, hour in enumerate(hours)
    ]
    members = segment_listeners(make_songplays_df(spark, rows)).members.collect()
    assert {row.segment for row in members} == set(range(segments))
    assert len({(hours[row.user_id], row.segment) for row in members}) == len(
        set(hours)
    )


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, data_dir):
    export_dir = str(data_dir / "sf0.1")
    songplays = read_table(spark, export_dir, SONGPLAYS)
    output = hourly_forecast(songplays)
    forecasts = output.rows.toPandas()
    plays = dated_plays(export_dir)[["user_id", "session_id", "start_time", "location"]]
    plays = plays.dropna().drop_duplicates()
    counts = Counter(zip(plays.location, plays.start_time.dt.floor("h")))
    cutoff = get_holdout_cutoff(plays.start_time, 7)

    assert len(forecasts) == 168 * plays.location[plays.start_time < cutoff].nunique()
    assert set(forecasts.hour_start) == set(
        pd.date_range(cutoff, periods=168, freq="h")
    )
    assert list(forecasts.actual) == [
        counts[key] for key in zip(forecasts.location, forecasts.hour_start)
    ]
    last_week = [
        counts[key]
        for key in zip(forecasts.location, forecasts.hour_start - timedelta(days=7))
    ]
    mse_values = [
        ((forecasts.actual - prediction) ** 2).mean()
        for prediction in (forecasts.forecast, last_week, 0)
    ]
    assert mse_values[0] < min(mse_values[1:]) and forecasts.forecast.min() >= 0
    assert list(output.evaluate(output.rows).first()) == pytest.approx(mse_values)
    output_without_holdout = hourly_forecast(
        drop_holdout_rows(songplays.dropna(subset="location"), "start_time", 7)
    )
    assert_same_rows(
        output_without_holdout.rows.drop("actual"), output.rows.drop("actual")
    )


def test_year_estimates_beat_median_baseline(spark, sample):
    estimates = queries.estimate_release_years(spark, sample).toPandas()
    known_years = estimates.known_year
    assert (
        estimates.song_id.is_unique
        and estimates.estimated_year.between(known_years.min(), known_years.max()).all()
    )
    assert (estimates.estimated_year - known_years).abs().mean() < 0.5 * (
        known_years - known_years.median()
    ).abs().mean()


def test_year_estimate_excludes_songs_own_year(spark):
    def estimate_years(*records):
        rows = build_year_estimates(make_catalog_df(spark, records)).rows.collect()
        return {row[0]: row[1:] for row in rows}

    song_without_artist = song("SO3", artist_id=None, artist_name=None, year=0)
    assert estimate_years(song(year=1950), song_without_artist) == {
        "SO1": (1950, None),
        "SO3": (None, 1950),
    }
    estimates = estimate_years(song(year=1950), song(year=1960), song("SO2", year=2000))
    assert estimates == {"SO1": (1960, 2000), "SO2": (2000, 1960)}


def test_radio_neighbours_belong_to_same_synthetic_genre(spark, tmp_path):
    rng = random.Random(0)
    genres = [[f"{genre}{n}" for n in range(40)] for genre in "abcdefgh"]
    sessions = [rng.sample(genres[n % 8], 10) for n in range(320)]
    export_dir = write_export(tmp_path, stored_songplays=fact_rows(enumerate(sessions)))
    result = queries.song_radio_neighbours(spark, export_dir).toPandas()
    assert len(result) == 3200 and (result.song_id != result.neighbour_song_id).all()
    assert (result.song_id.str[0] == result.neighbour_song_id.str[0]).mean() > 0.95


def test_song_without_cooccurrences_falls_back_to_listener_history(spark, tmp_path):
    rng = random.Random(0)
    genres = [[f"{genre}{n}" for n in range(20)] for genre in "ab"]
    sessions = [(user, rng.sample(genres[user % 2], 10)) for user in range(40)]
    songplay_rows = fact_rows([*sessions, (1, ["lonely"]), (99, ["unknown"])])
    export_dir = write_export(tmp_path, stored_songplays=songplay_rows)
    result = queries.song_radio_neighbours(spark, export_dir).toPandas()
    assert result.song_id.value_counts().tolist() == [10] * 42
    neighbours = result.neighbour_song_id[result.song_id == "lonely"]
    assert set(neighbours) <= {*genres[1], "unknown"}
