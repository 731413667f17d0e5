"""Extract values from the ``raw_text`` of records, using Spark's JSON parser in strict mode."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from playmart.functions.coercion import JSON_NUMBER_PATTERN
from playmart.functions.text import to_sql_literal
from playmart.operators.filters import with_pushdown_barrier
from playmart.schemas import STRING

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel key and corrupt-record column name. Random, so they cannot collide with input keys.
_SEAL, _DAMAGE = uuid4().hex, uuid4().hex
_STRING_BODY_REGEX = r'(?:[^"\\]++|\\.)*+'
# Captures everything up to the next number outside a string literal, and then that number.
_NEXT_NUMBER_REGEX = rf'\G((?:[^"0-9-]++|"{_STRING_BODY_REGEX}")*+)({JSON_NUMBER_PATTERN})(?=\s*+[,\]}}])'
# Outside string literals, an opening brace right after a closing one always starts a new record.
_RECORD_SPLIT_REGEX = (
    rf'(?s)\G(?=.)(?:[^"}}]++|"{_STRING_BODY_REGEX}"?|\}}(?!\s*+\{{))*+\}}?'
)

# Numeric text sorts between '-' and ':'. A number that overflows a double becomes a quoted Infinity.
_MAY_BE_REFORMATTED_SQL = """(
    {text} < ':' AND contains({text}, '.') OR {text} = '0' OR endswith({text}, 'Infinity"')
)"""
_MAY_MISROUND_SQL = """(
    contains({text}, '.') AND abs(try_cast({text} AS DOUBLE)) % 1 = 0.5
    OR contains({text}, 'E') AND abs(try_cast({text} AS DOUBLE)) >= pow(2, 52)
)"""
_RESTORE_NUMBERS_SQL = """if(
    _object IS NULL,
    _texts,
    zip_with(_texts, {reread}, (text, exact) ->
        if(text >= '-' AND text < ':' OR endswith(text, 'Infinity"'), exact, text))
)"""

_KEY_STEP_REGEX = r"""\.([^.\[\]'"*]+)|\['([^']*)'\]|\["([^"]*)"\]"""
_JSON_PATH_PATTERN = re.compile(
    rf"\$(?:{_KEY_STEP_REGEX})(?P<rest>(?:{_KEY_STEP_REGEX}|\[[0-9]+\])*)"
)


@dataclass(frozen=True)
class JsonPath:
    """A JSON path, split into its top-level key and any remaining segments."""

    key: str
    rest: str = ""

    @classmethod
    def parse(cls, text: str) -> JsonPath:
        """Parse dot or bracket notation, such as ``$.client.app`` or ``$['experiments'][0]``."""
        match = _JSON_PATH_PATTERN.fullmatch(text.strip())
        if not match:
            raise ValueError(f"not a path to a single JSON value: {text!r}")
        return cls(
            next(key for key in match.group(1, 2, 3) if key is not None), match["rest"]
        )


def with_json_values(
    records: DataFrame,
    paths: Mapping[str, JsonPath],
    numeric_columns: Collection[str] = (),
) -> DataFrame:
    """Add ``is_object`` and, for each ``name: path``, a string column with the value at that path.

    Strings are decoded, and other values are returned as JSON text. The result is null for a JSON
    null, for a missing path, and for every path of a record that is not exactly one object.

    Args:
        numeric_columns: Columns used only as numbers, where ``1.50`` may be normalized to ``1.5``.
    """
    keys = list(dict.fromkeys(path.key for path in paths.values()))
    types = [STRING] * (len(keys) + 1)
    keyed_schema = _build_struct_type([*keys, _SEAL], types)
    # JSON keys can differ only by case but column names cannot, so name the fields by position.
    positional_schema = _build_struct_type(
        [*(f"key{i}" for i in range(len(keys))), _SEAL], types
    )

    def build_values_sql(json_column: str) -> str:
        def build_path_sql(path: JsonPath) -> str:
            top_level_field = f"_object.key{keys.index(path.key)}"
            return (
                f"if({top_level_field} IS NULL, NULL, {_nested_value_sql(json_column, path)})"
                if path.rest
                else top_level_field
            )

        return f"array({', '.join(map(build_path_sql, paths.values()))})"

    first_pass = _with_parsed_object(
        records, F.col("raw_text"), keyed_schema, positional_schema
    ).withColumn(
        "_texts", F.expr(f"if(_object IS NULL, NULL, {build_values_sql('raw_text')})")
    )

    # Spark re-serializes unquoted numbers and converts fractional ones through a double. The few
    # records that this may have affected are parsed again with their numbers quoted.
    reparse_conditions = [
        (
            _MAY_MISROUND_SQL if name in numeric_columns else _MAY_BE_REFORMATTED_SQL
        ).format(text=f"_texts[{i}]")
        for i, name in enumerate(paths)
    ]
    quoted_json = F.regexp_replace("raw_text", _NEXT_NUMBER_REGEX, '$1"$2"')
    return with_pushdown_barrier(
        first_pass.withColumn(
            "_quoted", F.when(F.expr(" OR ".join(reparse_conditions)), quoted_json)
        )
        .withColumn(
            "_object",
            F.from_json("_quoted", keyed_schema, _STRICT_JSON_OPTIONS).cast(
                positional_schema
            ),
        )
        .withColumn(
            "_texts",
            F.expr(_RESTORE_NUMBERS_SQL.format(reread=build_values_sql("_quoted"))),
        )
        .selectExpr(
            *[f"`{name}`" for name in records.columns],
            "_texts IS NOT NULL AS is_object",
            *[f"_texts[{i}] AS `{name}`" for i, name in enumerate(paths)],
        )
    )


def _nested_value_sql(json_column: str, path: JsonPath) -> str:
    """Build SQL to read a nested value from JSON text, tolerating duplicate keys and any number."""

    def format_key_segment(key: str) -> str:
        return f".{key}" if "'" in key else f"['{key}']"

    segments = ["$", format_key_segment(path.key)]
    for match in re.finditer(rf"{_KEY_STEP_REGEX}|\[([0-9]+)\]", path.rest):
        segments.append(
            match[0] if match[4] else format_key_segment(match[match.lastindex])
        )
    value_sql, parent_sql = (
        f"get_json_object({json_column}, {to_sql_literal(''.join(parts))})"
        for parts in (segments, segments[:-1])
    )
    if not match[4]:
        return value_sql
    # For array elements, get_json_object does not distinguish JSON null from the string "null".
    element_sql = f"get(from_json({parent_sql}, 'array<string>'), {match[4]})"
    return f"if({value_sql} = 'null', {element_sql}, {value_sql})"


def extract_paths(records: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Return the records that are a single JSON object, with a string column per ``name: path``."""
    parsed_paths = {name: JsonPath.parse(path) for name, path in paths.items()}
    return (
        with_json_values(records, parsed_paths)
        .filter("is_object")
        .drop("is_object", "raw_text")
    )


def split_concatenated_json(records: DataFrame) -> DataFrame:
    """Split records that contain concatenated JSON objects into one record per object.

    No text is lost, and other records pass through unchanged. ``was_glued`` flags the split ones.
    """
    fragments = F.regexp_extract_all("raw_text", F.lit(_RECORD_SPLIT_REGEX), 0)
    may_be_concatenated = F.col("raw_text").rlike(r"\}\s*\{")
    return (
        records.withColumn(
            "raw_text",
            F.when(may_be_concatenated, fragments).otherwise(F.array("raw_text")),
        )
        .withColumn("was_glued", F.size("raw_text") > 1)
        .withColumn("raw_text", F.explode("raw_text"))
    )


def count_top_level_keys(records: DataFrame) -> DataFrame:
    """Count ``records`` per file, ``json_key`` and ``json_type``.

    Only records that are a single JSON object are counted. Most share the same keys and types, so
    records are pre-aggregated by schema and only the distinct schemas are exploded.
    """
    # Prefix every string with a letter to distinguish "1" from 1 once both are parsed as text.
    tagged_json = F.regexp_replace("raw_text", f'"({_STRING_BODY_REGEX}")', '"s$1')
    map_type = MapType(STRING, STRING)
    # A value's first character identifies its type. For numbers, it sorts before ':'.
    first_chars_sql = (
        "transform(map_values(_object), text -> if(text < ':', '0', left(text, 1)))"
    )
    schema_counts = (
        _with_parsed_object(records, tagged_json, map_type, map_type)
        .selectExpr(
            "file_path", "map_keys(_object) AS keys", f"{first_chars_sql} AS initials"
        )
        .groupBy("file_path", "keys", "initials")
        .count()
    )
    key_types = F.zip_with(
        "keys",
        "initials",
        lambda key, first_char: F.struct(
            F.substr(key, F.lit(2)).alias("json_key"),
            _infer_json_type(first_char).alias("json_type"),
        ),
    )
    return (
        schema_counts.select(
            "file_path", "count", F.inline(F.array_distinct(key_types))
        )
        .groupBy("file_path", "json_key", "json_type")
        .agg(F.sum("count").alias("records"))
    )


def _infer_json_type(first_char: Column) -> Column:
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _with_parsed_object(
    records: DataFrame, json_text: Column, parse_type: DataType, output_type: DataType
) -> DataFrame:
    """Add ``_object``: the parsed text if it is exactly one JSON object, otherwise null.

    ``from_json`` ignores anything after the first value, so the text is parsed as the first of two
    array elements, followed by a sentinel. The sentinel ends up in second position only if the text
    is one complete value. The array is wrapped in an object because Spark otherwise does not report
    errors that it recovers from inside a value.
    """
    wrapper_schema = _build_struct_type(
        [_SEAL, _DAMAGE], [ArrayType(parse_type), STRING]
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_SEAL}":['), json_text, F.lit(f',{{"{_SEAL}":""}}]}}')
    )
    parsed = F.from_json(
        wrapped_json,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _DAMAGE},
    )
    renamed = parsed.cast(
        _build_struct_type(["items", "damage"], [ArrayType(output_type), STRING])
    )
    valid_object_sql = f"""if(
        _parsed.damage IS NULL AND size(_parsed.items) = 2 AND _parsed.items[1]['{_SEAL}'] = '',
        _parsed.items[0],
        NULL
    ) AS _object"""
    return records.withColumn("_parsed", renamed).select(
        *records.columns, F.expr(valid_object_sql)
    )


def _build_struct_type(names: list[str], types: list[DataType]) -> StructType:
    return StructType([StructField(*field) for field in zip(names, types)])
