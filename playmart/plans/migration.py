"""Migrate a star schema to one with unique primary keys and referential integrity."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.dates import calendar_parts
from playmart.operators.constraints import flag_missing_values, flag_rejects
from playmart.operators.joins import join_lookup
from playmart.operators.merging import union_by_name
from playmart.operators.ranking import first_per_key, desc_nulls_last, asc_nulls_last
from playmart.plans.merges import PLAY_RECENCY_COLUMNS, song_dedup_order
from playmart.quality.keys import find_orphan_rows
from playmart.schemas import (
    ARTISTS,
    INT,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    TableSpec,
    build_schema,
)
from playmart.storage.warehouse import Warehouse

KEYED_TIME = replace(TIME, schema=build_schema(TIME.schema[:-1], weekday=INT))
KEYED_DIMENSIONS = (USERS, SONGS, ARTISTS, KEYED_TIME)


def migrate_star(read: Callable[[TableSpec], DataFrame], target: Warehouse) -> None:
    """Copy the star schema returned by ``read`` into a warehouse that does not have one yet.

    The source is not modified. Dimensions are deduplicated with the same ordering as an upsert,
    and duplicate fact rows keep their smallest id. Fact rows with a null timestamp or an unmatched
    foreign key are quarantined. No table is committed until all five have been written and
    validated, and the fact table is committed last.
    """
    if target[SONGPLAYS].exists() and target[SONGPLAYS].data_folders():
        raise FileExistsError(f"{target.location.uri} already holds a star")

    def recreate_and_write(spec: TableSpec, df: DataFrame):
        target[spec].drop()
        return target[spec].create().draft(df)

    writes = [
        partial(recreate_and_write, *pair)
        for pair in zip(KEYED_DIMENSIONS, _deduplicate_dimensions(read))
    ]
    pending_batches = dict(
        zip(KEYED_DIMENSIONS, run_concurrently(target.spark, *writes))
    )
    fact = read(SONGPLAYS).groupBy(SONGPLAYS.value_columns)
    fact = flag_missing_values(
        fact.agg(F.min("songplay_id").alias("songplay_id")), ["start_time"]
    )
    for spec in (USERS, SONGS, ARTISTS):
        keys = (
            pending_batches[spec]
            .batch.rows()
            .select(spec.key, F.lit(True).alias("is_known"))
        )
        fact = join_lookup(fact, keys, [spec.key], "left", skew_of=read(SONGPLAYS))
        fact = flag_rejects(fact, "broken_reference", {spec.key: F.isnull("is_known")})
        fact = fact.drop("is_known")
    pending_batches[SONGPLAYS] = recreate_and_write(SONGPLAYS, fact)

    _validate_keys(
        {spec: pending.batch.rows() for spec, pending in pending_batches.items()}
    )
    for pending in pending_batches.values():
        pending.commit({})


def _deduplicate_dimensions(read: Callable[[TableSpec], DataFrame]) -> list[DataFrame]:
    times = union_by_name(read(spec).select("start_time") for spec in (TIME, SONGPLAYS))
    user_order = desc_nulls_last(
        *[name for name in PLAY_RECENCY_COLUMNS if name in USERS.columns]
    )
    return [
        first_per_key(read(USERS), [USERS.key], user_order),
        first_per_key(read(SONGS), [SONGS.key], song_dedup_order()),
        first_per_key(
            read(ARTISTS), [ARTISTS.key], asc_nulls_last(*ARTISTS.columns[1:])
        ),
        times.dropna().distinct().withColumns(calendar_parts("start_time")),
    ]


def _validate_keys(tables: dict[TableSpec, DataFrame]) -> None:
    violations = {
        f"key of {spec.name}": df.groupBy(spec.key).count().filter("count > 1")
        for spec, df in tables.items()
    }
    for spec in KEYED_DIMENSIONS:
        violations[f"reference to {spec.name}"] = find_orphan_rows(
            tables[SONGPLAYS], tables[spec], spec.key
        )
    rule_names = union_by_name(
        df.select(F.lit(name).alias("rule")) for name, df in violations.items()
    )
    if violated_rules := sorted(row.rule for row in rule_names.distinct().collect()):
        raise ValueError(f"the new star would break these rules: {violated_rules}")
