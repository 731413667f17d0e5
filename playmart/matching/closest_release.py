"""Build fact rows that count each play once, even if its title has multiple releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.matching.exact import (
    CATALOG_COLUMNS,
    PLAY_COLUMNS,
    JOIN_KEY,
    select_fact_columns,
    with_catalog_join_key,
    get_keyed_plays,
)
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup
from playmart.operators.merging import union_by_name
from playmart.schemas import SESSION_KEY


def match_closest_release(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return fact rows matching each play to the release whose duration is closest to its length.

    Unknown differences rank last, and ties are broken by the smallest song and artist id.
    """
    plays = filter_not_null(get_keyed_plays(events), *JOIN_KEY, *SESSION_KEY)
    releases = filter_not_null(
        with_catalog_join_key(catalog), *JOIN_KEY, *CATALOG_COLUMNS
    )
    closest_releases = _find_closest_releases(
        plays.select(*JOIN_KEY, "length"), releases
    )
    # Wrap the length in a struct to make the join null-safe.
    length_key = F.struct("length").alias("played")
    matches = join_lookup(
        plays.select(*JOIN_KEY, length_key, *PLAY_COLUMNS),
        closest_releases.select(*JOIN_KEY, length_key, *CATALOG_COLUMNS),
        [*JOIN_KEY, "played"],
    )
    return select_fact_columns(matches).distinct()


def _find_closest_releases(play_lengths: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the closest release for each played title and length.

    To avoid comparing each length with every release, both are unioned and ordered by whole seconds
    within each title. A length is then compared only with the nearest release on either side.
    """
    duration = F.when(~F.isnan("duration"), F.col("duration"))
    release_lengths = releases.select(
        *JOIN_KEY,
        F.floor(duration).alias("length"),
        F.struct(*CATALOG_COLUMNS).alias("first"),
        _rank_sort_key(duration, F.struct(*CATALOG_COLUMNS)).alias("shortest"),
        _rank_sort_key(-duration, F.struct(*CATALOG_COLUMNS)).alias("longest"),
    )
    length_buckets = (
        union_by_name(
            [release_lengths, play_lengths.withColumn("is_played", F.lit(True))]
        )
        .groupBy(*JOIN_KEY, "length")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("first", "shortest", "longest", "is_played")
            ]
        )
    )
    title_window = Window.partitionBy(*JOIN_KEY)
    asc_window = title_window.orderBy("length").rowsBetween(
        Window.unboundedPreceding, -1
    )
    desc_window = title_window.orderBy(F.desc("length")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    neighbours = length_buckets.withColumns(
        {
            "shorter": F.last("longest", ignorenulls=True).over(asc_window),
            "longer": F.last("shortest", ignorenulls=True).over(desc_window),
            "fallback": F.min("first").over(title_window),
        }
    )
    closest = F.least(
        _rank_sort_key(F.expr("length + shorter.rank"), F.col("shorter.ids")),
        _rank_sort_key(F.expr("longer.rank - length"), F.col("longer.ids")),
    )
    return (
        neighbours.filter("is_played AND fallback IS NOT NULL")
        .withColumn("chosen", F.coalesce(closest["ids"], "fallback"))
        .select(*JOIN_KEY, "length", "chosen.*")
    )


def _rank_sort_key(rank: Column, ids: Column) -> Column:
    """Return a struct that sorts by ``rank`` and then ``ids``, or null if ``rank`` is null."""
    return F.when(rank.isNotNull(), F.struct(rank.alias("rank"), ids.alias("ids")))
