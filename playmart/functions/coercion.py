"""Type coercion for JSON values extracted as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from playmart.functions.dates import from_epoch_millis
from playmart.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP

# The number grammar of RFC 8259.
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Near-zero values in scientific notation are detected via a double cast and mapped to 0, because
# casting a value such as 1e-999999999 to decimal is too expensive.
_TO_BIGINT_SQL = """
    CASE WHEN NOT {is_number} THEN NULL
         WHEN (contains({text}, 'e') OR contains({text}, 'E'))
              AND abs(try_cast({text} AS DOUBLE)) < 0.1 THEN 0
         ELSE bigint(try_cast({text} AS DECIMAL(18, 0)))
    END
"""
_TO_DOUBLE_SQL = """
    CASE WHEN {is_number} AND abs(try_cast({text} AS DOUBLE)) < double('infinity')
         THEN try_cast({text} AS DOUBLE)
    END
"""


def coerce(column: str, data_type: DataType) -> Column:
    """Cast a string column to a staging type, returning null for values that cannot be cast.

    Numeric types accept finite JSON numbers. Integers are rounded half away from zero and limited
    to 18 digits, and timestamps are parsed from epoch milliseconds. Invalid values never raise,
    even in ANSI mode.
    """
    if data_type == STRING:
        return F.col(column)
    if data_type == DOUBLE:
        return _render_cast_expr(_TO_DOUBLE_SQL, column)
    bigint_value = _render_cast_expr(_TO_BIGINT_SQL, column)
    if data_type == BIGINT:
        return bigint_value
    if data_type == INT:
        return bigint_value.try_cast("int")
    if data_type == TIMESTAMP:
        return from_epoch_millis(bigint_value)
    raise TypeError(f"JSON values cannot be loaded as {data_type.simpleString()}")


def _render_cast_expr(template: str, column: str) -> Column:
    is_number = rf"`{column}` RLIKE r'\A{JSON_NUMBER_PATTERN}\z'"
    return F.expr(template.format(text=f"`{column}`", is_number=is_number))
