"""Fuzz the record parser, comparing its values and rejection reasons with Python's JSON parser."""

import json
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from playmart.functions.coercion import JSON_NUMBER_PATTERN
from playmart.schemas import BIGINT, DOUBLE, STRING, build_schema
from playmart.sources.records import RecordFormat
from tests.builders import make_df
from tests.comparison import assert_same_rows

SCHEMA = build_schema(title=STRING, count=BIGINT, length=DOUBLE)
VALID_RECORDS = [
    r'{"title": "a \"1.50\"\n\u00e9 }{", "count": 246.5,"length": "1.25e2", "x": [1, {"y":null}]}',
    '{"x":{"count":true},"length":-0.10,"count":"-1234567890123456.5","title":10.50}',
    '{"count":1.5E3,"title":false,"length":""} ',
    '{"title":-20,"count":12345678901234567.5,"length":7}',
]


def damaged(rng, text):
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(text))
        inserted = rng.choice(["", "", *'{}[]",:.\\ \te-+0159'])
        text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
    return text


def convert_value(value, data_type):
    if value is None or data_type == STRING:
        return json.dumps(value) if isinstance(value, bool) else value
    if value == "":
        return None
    if not (isinstance(value, str) and re.fullmatch(JSON_NUMBER_PATTERN, value)):
        raise ValueError
    if data_type == DOUBLE and math.isfinite(float(value)):
        return float(value)
    rounded = Decimal(value).to_integral_value(ROUND_HALF_UP)
    if not -(10**18) < rounded < 10**18:
        raise ValueError
    return int(rounded)


def loaded(text):
    try:
        record = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return ("malformed",)
    try:
        return tuple(
            convert_value(record.get(field.name), field.dataType) for field in SCHEMA
        )
    except ValueError:
        return ("bad_value",)


def test_parsing_corrupted_records_matches_python_json(spark):
    rng = random.Random(0)
    texts = {damaged(rng, text) for text in VALID_RECORDS for _ in range(10_000)}
    records_df = make_df(
        spark, "text string, raw_text string", [(text, text) for text in texts]
    )
    rows = RecordFormat(SCHEMA).parse(records_df).collect()
    assert_same_rows(
        [
            (row.text, *([row.reason] if row.reason else row[: len(SCHEMA)]))
            for row in rows
        ],
        [(text, *loaded(text)) for text in texts],
    )
