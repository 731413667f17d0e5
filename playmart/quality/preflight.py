"""Validation rules for strict loads, and preflight counts of staged rows that violate them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.matching.exact import get_match_keys
from playmart.operators.constraints import flag_rejects
from playmart.operators.merging import union_by_name
from playmart.plans.star import build_candidate_rows
from playmart.schemas import DIMENSION_TABLES, SONGPLAYS, STAGING_TABLES, TableSpec

# These IDs are 64-bit here, but must fit in 32 bits for downstream schemas that declare them INT.
_INT32_COLUMNS = ("user_id", "session_id")


def build_violation_conditions(spec: TableSpec) -> dict[str, dict[str, Column]]:
    """Return a table's violation conditions, keyed by rule and then by column name."""
    int32_cols = [name for name in _INT32_COLUMNS if name in spec.columns]
    return {
        "not_null": {name: F.isnull(name) for name in spec.required},
        "int32": {
            name: ~F.col(name).between(-(2**31), 2**31 - 1) for name in int32_cols
        },
    }


def flag_rule_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Flag each row that violates a rule, using the rule name as the reject reason."""
    for rule, conditions in build_violation_conditions(spec).items():
        df = flag_rejects(df, rule, conditions)
    return df


def run_preflight_checks(read_staged: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Count staged candidate rows and violations per table, column and rule.

    ``insert_ok`` indicates whether a strict insert into the empty table would succeed.
    """
    fact_violations = _count_violations(
        SONGPLAYS, get_match_keys(*map(read_staged, STAGING_TABLES))
    )
    return union_by_name(
        [
            fact_violations,
            *[
                _count_violations(spec, build_candidate_rows(spec, read_staged))
                for spec in DIMENSION_TABLES
            ],
        ]
    )


def _count_violations(spec: TableSpec, candidates: DataFrame) -> DataFrame:
    violation_counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count_if(is_violation).alias("bad_rows"),
        )
        for rule, conditions in build_violation_conditions(spec).items()
        for column, is_violation in conditions.items()
    ]
    return (
        candidates.agg(
            F.count("*").alias("candidates"),
            F.array(*violation_counts).alias("results"),
        )
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "candidates",
            "forall(results, result -> result.bad_rows = 0) AS insert_ok",
            "inline(results)",
        )
        .select(
            "table_name", "column_name", "rule", "candidates", "bad_rows", "insert_ok"
        )
    )
