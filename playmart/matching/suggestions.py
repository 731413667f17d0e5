"""Fuzzy matching for plays left unmatched by case, whitespace, Unicode form or typos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalize
from playmart.matching.exact import JOIN_KEY, with_catalog_join_key, get_keyed_plays
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_many_to_many
from playmart.storage.scratch import materialize


def suggest_matches(
    events: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest title by the same artist for each unmatched artist and song.

    Names and titles are normalized before comparison, and titles may have a Levenshtein distance of
    up to ``max_distance``. ``candidates`` counts the song ids within that distance.

    To avoid comparing a song with all of its artist's titles, each title is split into
    ``max_distance + 1`` segments. In any match, at least one segment is unedited and near its
    original position, so the distance is computed only for titles with such a segment (Li, Deng,
    Wang and Feng, "Pass-Join", 2011). This filter has no false negatives.
    """
    played_keys = (
        filter_not_null(get_keyed_plays(events), *JOIN_KEY).select(*JOIN_KEY).distinct()
    )
    catalog_keys = with_catalog_join_key(catalog).select(*JOIN_KEY).distinct()
    unmatched = materialize(
        played_keys.join(catalog_keys, list(JOIN_KEY), "left_anti").withColumns(
            {"name": normalize(F.col("artist")), "wanted": normalize(F.col("song"))}
        )
    )
    titles = materialize(
        filter_not_null(catalog, "song_id", "artist_name", "title")
        .select(
            "song_id",
            normalize(F.col("artist_name")).alias("name"),
            normalize(F.col("title")).alias("title"),
        )
        .distinct()
    )
    candidate_pairs = join_many_to_many(
        _generate_probes(unmatched, max_distance),
        _explode_segments(titles, max_distance),
        ["name", "title_length", "segment_no", "segment"],
    )
    return (
        candidate_pairs.withColumn(
            "distance", F.levenshtein("wanted", "title", max_distance)
        )
        .filter("distance >= 0")
        .groupBy(*JOIN_KEY)
        .agg(
            F.min(F.struct("distance", "song_id")).alias("nearest"),
            F.count_distinct("song_id").alias("candidates"),
        )
        .select(*JOIN_KEY, "nearest.song_id", "nearest.distance", "candidates")
    )


def _explode_segments(titles: DataFrame, max_distance: int) -> DataFrame:
    return (
        titles.withColumn("title_length", F.length("title"))
        .withColumn("segment_no", _explode_range(F.lit(0), F.lit(max_distance)))
        .withColumn("segment", _extract_segment("title", max_distance, shift=F.lit(0)))
    )


def _generate_probes(unmatched: DataFrame, max_distance: int) -> DataFrame:
    """Generate the substrings of each unmatched title that could be a segment of a similar one."""
    # Every match has an unedited segment with no more edits on either side than segments there.
    is_valid_shift = F.expr(f"abs(shift - growth) <= {max_distance} - segment_no")
    return (
        unmatched.withColumn(
            "growth", _explode_range(F.lit(-max_distance), F.lit(max_distance))
        )
        .withColumn("title_length", F.length("wanted") - F.col("growth"))
        .withColumn("segment_no", _explode_range(F.lit(0), F.lit(max_distance)))
        .withColumn("shift", _explode_range(-F.col("segment_no"), F.col("segment_no")))
        .filter(is_valid_shift & (F.col("title_length") >= 0))
        .withColumn(
            "segment", _extract_segment("wanted", max_distance, shift=F.col("shift"))
        )
        .drop("growth", "shift")
    )


def _extract_segment(text_col: str, max_distance: int, shift: Column) -> Column:
    start = F.expr(f"int(title_length * segment_no DIV {max_distance + 1})")
    end = F.expr(f"int(title_length * (segment_no + 1) DIV {max_distance + 1})")
    return F.substr(text_col, start + shift + 1, end - start)


def _explode_range(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last))
