"""Parse raw records into typed staging rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.coercion import coerce
from playmart.operators.filters import with_pushdown_barrier
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STRING
from playmart.sources.json_values import JsonPath, with_json_values
from playmart.storage.batch import BLANK


class RecordFormat:
    """A mapping from the values in a JSON record to the columns of a table.

    Path ``i`` maps to column ``i``. Without paths, each column reads the top-level key of the same
    name. Keys are case-sensitive; missing keys yield null and extra keys are ignored.
    """

    def __init__(self, schema: StructType, paths: Sequence[str] | None = None):
        names = schema.fieldNames()
        if paths is not None and len(paths) != len(names):
            raise ValueError(
                f"expected {len(names)} JSON paths, one per column, got {len(paths)}"
            )
        parsed_paths = (
            map(JsonPath, names) if paths is None else map(JsonPath.parse, paths)
        )
        self._schema = schema
        self._paths = {
            _text_column_name(name): path for name, path in zip(names, parsed_paths)
        }

    def parse(self, records: DataFrame) -> DataFrame:
        """Parse each record into the table's columns, plus ``reason`` and ``column_name``.

        ``reason`` is null for a valid record. Otherwise it is ``blank``, ``malformed`` (not exactly
        one JSON object) or ``bad_value``, in which case ``column_name`` is the first column that
        failed type coercion. Only rejected records keep their ``raw_text``.
        """
        numeric_columns = [
            field.name for field in self._schema if field.dataType != STRING
        ]
        extracted = with_json_values(
            records, self._paths, [_text_column_name(name) for name in numeric_columns]
        )
        typed = extracted.withColumns(
            {
                field.name: coerce(_text_column_name(field.name), field.dataType)
                for field in self._schema
            }
        )
        coercion_checks = [
            f"if(`{name}` IS NULL AND `{_text_column_name(name)}` <> '', '{name}', NULL)"
            for name in numeric_columns
        ]
        first_invalid_column = F.coalesce(
            *map(F.expr, [*coercion_checks, "string(NULL)"])
        )
        reason = (
            F.when(F.col("is_object"), F.when(F.isnotnull("column_name"), "bad_value"))
            .when(F.col("raw_text").rlike(r"\S"), "malformed")
            .otherwise(BLANK)
        )
        return with_pushdown_barrier(
            typed.withColumn("column_name", first_invalid_column)
            .withColumn("reason", reason)
            .withColumn("raw_text", F.when(F.isnotnull("reason"), F.col("raw_text")))
            .select(
                *self._schema.fieldNames(), "reason", "column_name", *records.columns
            )
        )

    def accepted(self, records: DataFrame) -> DataFrame:
        """Return only the valid records, as rows in the table's schema."""
        return (
            self.parse(records)
            .filter(F.isnull("reason"))
            .select(*self._schema.fieldNames())
        )

    def keys(self) -> list[str]:
        """Return the top-level keys that this format reads."""
        return [path.key for path in self._paths.values()]


def _text_column_name(column: str) -> str:
    return f"_text_{column}"


def build_event_format(paths: Sequence[str]) -> RecordFormat:
    """Build the activity log's record format from a list of 18 JSON paths, one per column."""
    return RecordFormat(STAGING_EVENTS.schema, paths)


CATALOG_FORMAT = RecordFormat(STAGING_SONGS.schema)
