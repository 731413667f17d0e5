"""Rule-based quality filtering for documents and their hosts.

If most of a host's documents fail a rule, the rest are probably low quality and are dropped too.
A raw failure rate would reject a small host for one bad page, so each rate is shrunk towards the
corpus rate using a beta prior, fitted to all hosts by the method of moments.

Uses only built-in Spark SQL. Metrics are computed once and aggregated without shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import bind, indexes, text_or_empty, unnest_row
from playmart.operators.joins import join_lookup
from playmart.storage.scratch import materialize

TOO_SHORT, REPETITIVE = "too_short", "repetitive"
SYMBOL_HEAVY = "symbol_heavy"
REPEATED_LINES = "repeated_lines"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. A value exactly at a threshold passes.

    Attributes:
        max_repeat_percent: Percentage of words inside a repeated n-gram of ``repeat_window`` words.
        max_symbol_percent: Symbols per hundred words.
        max_dup_line_percent: Percentage of non-blank lines that duplicate an earlier line.
        max_host_failure_rate: Fraction of a host's documents that fail any rule.
        prior_weight: Minimum and maximum weight of the prior, as a number of documents.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_symbol_percent: int = 30
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.6
    prior_weight: tuple[float, float] = (4, 1000)


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    *,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the selected ``columns`` of every row with its quality metrics and filter result.

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.
    * ``failed_rules``: the names of the rules that the document fails.
    * ``host_failure_rate`` and ``host_rejected``: see ``evaluate_hosts``.
    * ``kept``: true if the document passes every rule and its host is not rejected.

    These overwrite existing columns with the same names. Texts are never truncated; a null or empty
    text has no words and is too short. A row with a null host is evaluated on its text alone.
    Duplicate rows are each counted, ids are ignored, and empty input gives no rows.
    """
    doc_metrics = _compute_metrics(docs, host, rules, columns)
    host_stats = materialize(
        _aggregate_host_quality(doc_metrics, rules).select(
            "host", "failure_rate", "rejected"
        )
    )
    is_rejected = F.coalesce("rejected", F.lit(False))
    return unnest_row(
        join_lookup(doc_metrics, host_stats, ["host"], "left"),
        **{name: F.col("measures")[name] for name in METRIC_COLUMNS},
        failed_rules=_failed_rules(rules),
        host_failure_rate=F.col("failure_rate"),
        host_rejected=is_rejected,
        kept=(F.size(_failed_rules(rules)) == 0) & ~is_rejected,
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, unchanged."""
    doc_metrics = _compute_metrics(docs, host, rules, ["*"])
    rejected_hosts = materialize(
        _aggregate_host_quality(doc_metrics, rules).filter("rejected").select("host")
    )
    passing_docs = doc_metrics.filter(F.size(_failed_rules(rules)) == 0)
    return unnest_row(join_lookup(passing_docs, rejected_hosts, ["host"], "left_anti"))


def evaluate_hosts(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failed`` and per-rule failure counts for each non-null ``host``.

    ``failure_rate`` is the smoothed rate. A host is ``rejected`` only if both its smoothed and raw
    rates exceed the threshold, so a low-quality corpus cannot cause a clean host to be rejected.
    """
    return _aggregate_host_quality(
        _compute_metrics(docs, host, rules, ["doc_id"]), rules
    )


def _aggregate_host_quality(doc_metrics: DataFrame, rules: QualityRules) -> DataFrame:
    host_stats = materialize(
        doc_metrics.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size(_failed_rules(rules)) > 0).alias("failed"),
            *[
                F.count_if(violated).alias(name)
                for name, violated in _rule_violations(rules).items()
            ],
        )
    )
    prior_mean, prior_weight = _estimate_beta_prior(host_stats, rules)
    failed = F.col("failed")
    documents = F.col("documents")
    smoothed_rate = (failed + prior_mean * prior_weight) / (documents + prior_weight)
    is_rejected = (
        F.least(smoothed_rate, failed / documents) > rules.max_host_failure_rate
    )
    return host_stats.withColumns(
        {"failure_rate": smoothed_rate, "rejected": is_rejected}
    )


def _estimate_beta_prior(
    host_stats: DataFrame, rules: QualityRules
) -> tuple[float, float]:
    """Return the prior's mean and weight (alpha + beta) using Kleinman's moment estimator (1973).

    The more overdispersed the hosts' failure rates are, the lower the prior's weight.
    """
    failed = F.col("failed").cast("double")
    documents = F.col("documents").cast("double")
    n_hosts, n_docs, n_failed, sum_squared_sizes, weighted_squared_rates = (
        host_stats.agg(
            F.count("*"),
            F.sum(documents),
            F.sum(failed),
            F.sum(documents * documents),
            F.sum(failed * failed / documents),
        ).first()
    )
    min_weight, max_weight = rules.prior_weight
    if not n_hosts:
        return 0.0, max_weight
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    excess = weighted_squared_rates - n_docs * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_docs - sum_squared_sizes / n_docs - (n_hosts - 1))
    weight = max_excess / excess - 1 if excess > 0 and max_excess > 0 else max_weight
    return mean, min(max(weight, min_weight), max_weight)


def _rule_violations(rules: QualityRules) -> dict[str, Column]:
    metrics = F.col("measures")
    return {
        TOO_SHORT: metrics["n_words"] < rules.min_words,
        REPETITIVE: 100 * metrics["n_repeat_words"]
        > rules.max_repeat_percent * metrics["n_words"],
        SYMBOL_HEAVY: 100 * metrics["n_symbols"]
        > rules.max_symbol_percent * metrics["n_words"],
        REPEATED_LINES: 100 * metrics["n_dup_lines"]
        > rules.max_dup_line_percent * metrics["n_lines"],
    }


def _failed_rules(rules: QualityRules) -> Column:
    names = [
        F.when(violated, name) for name, violated in _rule_violations(rules).items()
    ]
    return F.array_compact(F.array(*names))


def _compute_metrics(
    docs: DataFrame, host: Column | str, rules: QualityRules, columns: Sequence[str]
) -> DataFrame:
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_metrics(parsed: Column) -> Column:
        counts = {
            "n_words": F.size(parsed["words"]),
            "word_chars": F.length(F.array_join(parsed["words"], "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(parsed["lines"]),
            "n_dup_lines": F.size(parsed["lines"])
            - F.size(F.array_distinct(parsed["lines"])),
            "n_repeat_words": _count_repeated_words(
                parsed["words"], rules.repeat_window
            ),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return materialize(
        docs.select(
            F.struct(*columns).alias("row"),
            (F.col(host) if isinstance(host, str) else host).alias("host"),
            bind(
                F.struct(words.alias("words"), lines.alias("lines")), build_metrics
            ).alias("measures"),
        )
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by a repeated n-gram of ``width`` words, in O(n log n).

    A text whose n-gram hashes are all distinct has no repeats, so it skips the sort.
    """
    n_ngrams = F.size(words) - width + 1
    hashes = F.transform(
        indexes(n_ngrams), lambda pos: F.xxhash64(F.slice(words, pos + 1, width))
    )

    def build_ngram(pos: Column) -> Column:
        text = F.array_join(F.slice(words, pos + 1, width), " ")
        return F.struct(text.alias("text"), pos.alias("at"))

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(ngrams, i - 1)
            next_ngram = F.get(ngrams, i + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.sort_array(F.transform(indexes(n_ngrams), build_ngram))
    exact_count = bind(bind(ngrams, find_repeated_starts), count_covered_words)
    return F.when(F.size(F.array_distinct(hashes)) < n_ngrams, exact_count).otherwise(0)
