"""Column profiling: summary statistics and distribution key skew."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import as_text

# The widths of a default VARCHAR and of the one-letter gender column in SQL warehouses. Strings
# are unbounded here, but longer values would not fit when exported to such a schema.
DEFAULT_TEXT_BYTE_LIMIT = 256
COLUMN_BYTE_LIMITS = {"gender": 1}


def profile_columns(
    df: DataFrame, table_name: str, byte_limits: Mapping[str, int] = COLUMN_BYTE_LIMITS
) -> DataFrame:
    """Return null and exact distinct counts per column, plus length stats for string columns."""
    limits = F.lit(
        [byte_limits.get(name, DEFAULT_TEXT_BYTE_LIMIT) for name in df.columns]
    )
    column_stats = (
        _value_counts(df)
        .withColumns(
            {"bytes": F.octet_length("value"), "most": limits[F.col("column_no")]}
        )
        .groupBy("column_no")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS nulls"),
            F.expr("count(value) AS distinct_values"),
            F.expr("sum(if(bytes = 0, count, 0)) AS empty_strings"),
            F.expr("bigint(max(bytes)) AS max_bytes"),
            F.expr("sum(if(bytes > most, count, 0)) AS over_limit"),
        )
    )
    is_string = F.lit([data_type == "string" for _, data_type in df.dtypes])[
        F.col("column_no")
    ]
    string_stat_cols = ("empty_strings", "max_bytes", "over_limit")
    return (
        df.sparkSession.tvf.posexplode(F.lit(df.columns))
        .toDF("column_no", "column_name")
        .join(column_stats, "column_no", "left")
        .fillna(
            0, ["row_count", "nulls", "distinct_values", "empty_strings", "over_limit"]
        )
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "nulls",
            "distinct_values",
            *[F.when(is_string, F.col(name)).alias(name) for name in string_stat_cols],
        )
    )


def profile_skew(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's most frequent value (including null) and its share of rows.

    ``even_buckets`` is the maximum number of buckets the column could fill evenly. With more
    buckets, the most frequent value alone exceeds the average bucket size.
    """
    column_name = F.lit(df.columns)[F.col("column_no")]
    return (
        _value_counts(df)
        .groupBy(
            F.lit(table_name).alias("table_name"), column_name.alias("column_name")
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("keys"),
            F.expr("min(struct(-count, value)).value AS top_key"),
            F.max("count").alias("top_rows"),
        )
        .selectExpr(
            "*",
            "top_rows / row_count AS top_share",
            "row_count DIV top_rows AS even_buckets",
        )
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count rows per ``column_no`` and ``value`` using a single scan and shuffle."""
    exploded_values = F.posexplode(F.array(*map(as_text, df.schema))).alias(
        "column_no", "value"
    )
    return df.select(exploded_values).groupBy("column_no", "value").count()
