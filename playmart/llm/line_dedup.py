"""Remove boilerplate lines, i.e. lines that appear on a large share of a host's pages.

Uses only built-in Spark SQL. Line fingerprints are counted by (host, line), so a dominant host
does not cause skew and very common lines are partially aggregated before the shuffle. Texts are
shuffled only if the per-host boilerplate lists are too large to broadcast.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.hashing import row_fingerprint
from playmart.llm.columns import bind, nest_row, indexes, text_or_empty, unnest_row
from playmart.operators.joins import join_lookup
from playmart.storage.scratch import materialize

_TRIM_CHARS = " \t\v\f\r"


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    *,
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the host's pages.

    Adds ``n_lines`` (counted before removal) and ``n_dropped_lines``, overwriting existing columns
    with those names. Lines are split on line feeds and compared after trimming whitespace. Blank
    lines and lines exactly at the ratio are kept.

    A page is a distinct text within a host. Duplicate pages and rows are counted once and cleaned
    identically, so a widely copied article is not mistaken for boilerplate. Every row is kept, even
    if all its lines are removed, and ids are ignored. Null and empty texts are left unchanged and
    count as one page. Rows with a null host are grouped as a single host.

    Args:
        host: A column or expression, such as ``F.try_parse_url("url", F.lit("HOST"))``.
        min_pages: Lines on fewer pages are kept, so that small hosts do not lose every line.
    """
    line_hashes = F.array_distinct(
        F.array_compact(F.transform(_split_lines("text"), _line_fingerprint))
    )
    host_key = row_fingerprint([host])
    page_key = row_fingerprint([text_or_empty()])
    fingerprints = docs.select(
        host_key.alias("host"), page_key.alias("page"), line_hashes.alias("lines")
    )
    pages = materialize(fingerprints.distinct().drop("page"))
    host_boilerplate = materialize(
        _find_boilerplate_by_host(pages, max_ratio, min_pages)
    )
    joined = join_lookup(
        nest_row(docs, host=host_key), host_boilerplate, ["host"], "left"
    )

    text = F.col("row.text")
    lines = F.col("lines")
    kept_lines = F.col("kept")
    n_lines = F.when(text != "", F.size(lines)).otherwise(0).cast("bigint")
    needs_cleaning = F.isnotnull("boilerplate") & (text != "")
    cleaned_lines = F.when(needs_cleaning, _remove_lines(lines, F.col("boilerplate")))
    return unnest_row(
        joined.withColumn("lines", _split_lines(text)).withColumn(
            "kept", cleaned_lines
        ),
        text=F.coalesce(F.array_join(kept_lines, "\n"), text),
        n_lines=n_lines,
        n_dropped_lines=F.coalesce(n_lines - F.array_size(kept_lines), F.lit(0)),
    )


def _find_boilerplate_by_host(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``boilerplate`` line fingerprints for each host that has any.

    List size does not grow with the host's page count: it is bounded by the average number of lines
    per page divided by ``max_ratio``.
    """
    page_counts = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent_lines = materialize(
        pages.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    return (
        join_lookup(frequent_lines, page_counts, ["host"])
        .filter(F.col("pages") / F.col("host_pages") > max_ratio)
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _line_fingerprint(line: Column) -> Column:
    """Return a 128-bit hash of the trimmed line, or null if the line is blank.

    The hash is encoded as a string because Spark's set functions are slow on pairs of numbers.
    """

    def hash_to_base64(trimmed: Column) -> Column:
        hex_hashes = [
            F.lpad(F.hex(F.xxhash64(F.lit(seed), trimmed)), 16, "0") for seed in (1, 2)
        ]
        return F.when(trimmed != "", F.base64(F.unhex(F.concat(*hex_hashes))))

    return bind(_trim_line(line), hash_to_base64)


def _trim_line(line: Column) -> Column:
    """Trim whitespace. ``btrim`` scans the whole line, so it runs only on lines that need it."""
    padding_checks = [
        check(char)
        for char in _TRIM_CHARS
        for check in (line.startswith, line.endswith)
    ]
    return F.when(
        reduce(or_, padding_checks), F.btrim(line, F.lit(_TRIM_CHARS))
    ).otherwise(line)


def _remove_lines(lines: Column, boilerplate: Column) -> Column:
    """Return the lines whose fingerprint is not in ``boilerplate``.

    Spark searches arrays linearly, so the page's n boilerplate fingerprints are hashed into about
    sqrt(n) buckets. This avoids quadratic time on very large pages of boilerplate.
    """

    def build_buckets(matches: Column) -> Column:
        n_buckets = F.sqrt(F.size(matches)).cast("int") + 1
        return F.transform(
            indexes(n_buckets),
            lambda i: F.filter(
                matches, lambda id_: F.pmod(F.hash(id_), n_buckets) == i
            ),
        )

    def filter_lines(page: Column) -> Column:
        def should_keep(line: Column, buckets: Column) -> Column:
            bucket = buckets[F.pmod(F.hash(line["id"]), F.size(buckets))]
            return line["id"].isNull() | ~F.array_contains(bucket, line["id"])

        buckets = bind(F.array_intersect(boilerplate, page["id"]), build_buckets)
        return bind(
            buckets, lambda b: F.filter(page, lambda line: should_keep(line, b))["text"]
        )

    def with_fingerprint(line: Column) -> Column:
        return F.struct(line.alias("text"), _line_fingerprint(line).alias("id"))

    return bind(F.transform(lines, with_fingerprint), filter_lines)
