"""Per-operator reports over all documents in a corpus folder.

The folder contains ``documents.parquet`` (``doc_id``, ``text``, ``source`` and any other columns)
and ``benchmark.parquet`` (``item_id``, ``text``). Long outputs are reported as SHA-256 digests, so
two runs can be compared without storing their texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import tokens
from playmart.llm.bpe import Tokenizer
from playmart.llm.columns import total_span_length, spans_or_empty, text_or_empty
from playmart.llm.decontamination import compute_benchmark_overlap
from playmart.llm.license_scan import scan_licenses
from playmart.llm.line_dedup import drop_boilerplate
from playmart.llm.packing import write_packed
from playmart.llm.quality import (
    METRIC_COLUMNS,
    REPETITIVE,
    TOO_SHORT,
    evaluate_documents,
)
from playmart.llm.resharding import ShardedCorpus, reshard, row_size
from playmart.llm.shared_passages import find_shared_passages
from playmart.llm.simhash import find_near_duplicate_groups
from playmart.llm.substring_dedup import deduplicate_substrings
from playmart.llm.suffix_index import text_id
from playmart.operators.joins import join_lookup
from playmart.storage.scratch import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 8
# License notices whose counts and positions are reported separately.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def read_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from a local folder, defaulting to ``TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = read_tokenizer()
    encoded = tokens.encode(read_documents(spark, folder), tokenizer)
    return tokens.decode(encoded, tokenizer).select("doc_id", *token_digests(spark))


def token_digests(spark: SparkSession) -> list[Column]:
    return [
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(tokens.as_uint32(spark, "token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def reshard_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Reshard the corpus into eight shards of equal byte size and return each document's position."""
    corpus = ShardedCorpus.of_files(spark, f"{folder}/documents.parquet")
    resharded = reshard(
        corpus, create_scratch_folder(spark, "shards"), NUM_SHARDS
    ).rows()
    return resharded.select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into 2,048-token training sequences and read back the written files."""
    path = f"{create_scratch_folder(spark, 'packed')}/sequences"
    return write_packed(read_documents(spark, folder), read_tokenizer(), path)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses and a ``score`` for how permissive they are."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        _array_size(base_notices).alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("freedom").alias("score"),
        "terms",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    cleaned = drop_boilerplate(
        read_documents(spark, folder).select("doc_id", "source", "text")
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped_lines", "text")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document and source filters."""
    return evaluate_documents(read_documents(spark, folder), columns=["doc_id"]).select(
        "doc_id",
        *METRIC_COLUMNS,
        F.arrays_overlap("failed_rules", F.lit([TOO_SHORT, REPETITIVE])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matched item ids."""
    overlap = compute_benchmark_overlap(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes.

    ``n_shared_words`` counts the words in passages of at least 50 words that also appear in another
    document, whether or not those passages have enough bytes to be removed.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    join_key = text_id().alias("text_id")
    dedup_stats = deduplicate_substrings(docs).select(
        join_key,
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    report = join_lookup(
        dedup_stats,
        find_shared_passages(docs),
        ["text_id"],
        "left",
        skew_of=docs.select(join_key),
    )
    n_shared = total_span_length(spans_or_empty("spans"))
    return report.withColumn("n_shared_words", n_shared).drop("text_id", "spans")


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("bigint")
