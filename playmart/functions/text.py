"""String expressions for text normalization, user agent parsing and value formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from playmart.functions.dates import format_timestamp
from playmart.schemas import DOUBLE, TIMESTAMP


def normalize(text: Column) -> Column:
    """Apply Unicode NFC normalization, lowercase, collapse whitespace and trim.

    Spark has no built-in NFC function, so this calls its bundled ICU library. The call is skipped
    for text with only code points below U+0300, which is already in NFC.
    """
    icu_nfc = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    nfc_text = F.when(text.rlike(r"[^\x00-\x{2FF}]"), icu_nfc).otherwise(text)
    return F.trim(F.regexp_replace(F.lower(nfc_text), r"[ \t\r\n]+", " "))


def parse_user_agent(user_agent: Column) -> dict[str, Column]:
    """Parse ``product/version (system; device) ...`` into columns, with null for missing parts."""
    product_token = F.substring_index(user_agent, " ", 1)
    comment = F.regexp_extract(user_agent, r"\A[^(]*+\(([^)]*+)\)", 1)
    parts = {
        "product": F.substring_index(product_token, "/", 1),
        "version": F.get(F.split(product_token, "/", 2), 1),
        "device": F.when(
            comment.contains(";"), F.trim(F.substring_index(comment, ";", -1))
        ),
    }
    return {name: F.nullif(part, F.lit("")) for name, part in parts.items()}


def as_text(field: StructField) -> Column:
    """Cast a column of any type to string, so that one report can combine several columns.

    Two values produce the same string if and only if ``GROUP BY`` treats them as equal.
    """
    if field.dataType == TIMESTAMP:
        return format_timestamp(field.name)
    # Adding zero normalizes -0.0 to 0.0.
    return F.expr(f"string(`{field.name}`{' + 0' if field.dataType == DOUBLE else ''})")


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
