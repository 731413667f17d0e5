"""Load reports based on row counts from the written tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.merging import union_by_name
from playmart.plans.loading import InsertResult, Load
from playmart.storage.batch import ACCEPTED, REJECTED, SKIPPED


def build_growth_report(
    inserts: Iterable[InsertResult], *, with_keys: bool = False
) -> DataFrame:
    """Report each table's row count before and after the load, and the number of rows added.

    ``with_keys`` adds ``keys_after``, the number of distinct primary keys.
    """
    return _count_rows_by_table(
        {
            insert.table.spec.name: {
                "rows_before": insert.before,
                "rows_added": _get_written_rows(insert, ACCEPTED),
                "rows_after": insert.after,
                **({"keys_after": _keys(insert)} if with_keys else {}),
            }
            for insert in inserts
        }
    )


def build_staging_report(inserts: Iterable[InsertResult]) -> DataFrame:
    """Report how many input records were skipped, rejected and loaded for each staging table."""
    inserts_by_table = {insert.table.spec.name: insert for insert in inserts}
    counts = _count_rows_by_table(
        {
            name: {
                "rows_before": insert.before,
                "blank": _get_written_rows(insert, SKIPPED),
                "rejected": _get_written_rows(insert, REJECTED),
                "loaded": _get_written_rows(insert, ACCEPTED),
                "rows_after": insert.after,
            }
            for name, insert in inserts_by_table.items()
        }
    )
    return counts.selectExpr(
        "table_name",
        "rows_before",
        "blank + rejected + loaded AS records",
        "blank AS skipped",
        "rejected",
        "loaded",
        "rows_after",
    )


def build_attempts_report(load: Load, inserts: Iterable[InsertResult]) -> DataFrame:
    """Report which attempt of a named load committed each table, and the total rows added."""
    inserts_by_table = {insert.table.spec.name: insert for insert in inserts}
    attempts = {name: insert.attempt for name, insert in inserts_by_table.items()}
    rows_added = {
        name: load.rows_added(insert.table.spec)
        for name, insert in inserts_by_table.items()
    }
    counts = _count_rows_by_table(
        {
            name: {"rows_after": insert.after, "keys_after": _keys(insert)}
            for name, insert in inserts_by_table.items()
        }
    )
    return counts.select(
        "table_name",
        _lookup_by_table_name(attempts).cast("int").alias("attempt"),
        _lookup_by_table_name(rows_added).alias("rows_added"),
        "rows_after",
        "keys_after",
    )


def _get_written_rows(insert: InsertResult, status: str) -> DataFrame:
    return insert.batch.rows(status) if insert.batch else insert.after.limit(0)


def _keys(insert: InsertResult) -> DataFrame:
    return insert.after.select(insert.table.spec.key).distinct()


def _lookup_by_table_name(values_by_table: Mapping[str, int | None]) -> Column:
    values = F.lit(list(values_by_table.values())).cast("array<bigint>")
    return F.map_from_arrays(F.lit(list(values_by_table)), values)[F.col("table_name")]


def _count_rows_by_table(
    dfs_by_table: Mapping[str, Mapping[str, DataFrame]],
) -> DataFrame:
    """Return one row per table, with a row count column for each of its DataFrames.

    The DataFrames are tagged with an index and unioned, so a single stage counts them all.
    """
    tagged_dfs, table_structs = [], []
    for name, dfs_by_metric in dfs_by_table.items():
        fields = [f"'{name}' AS table_name"]
        for metric, df in dfs_by_metric.items():
            fields.append(f"count_if(frame = {len(tagged_dfs)}) AS {metric}")
            tagged_dfs.append(df.selectExpr(f"{len(tagged_dfs)} AS frame"))
        table_structs.append(f"struct({', '.join(fields)})")
    counts = union_by_name(tagged_dfs).selectExpr(
        f"array({', '.join(table_structs)}) AS tables"
    )
    return counts.select(F.inline("tables"))
