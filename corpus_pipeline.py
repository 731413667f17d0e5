"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a session, the previous stage's output and the corpus folder. All but the last
preserve the input columns, including any extra ones. Null and duplicate ids, duplicate rows, null
sources and empty tables are handled as documented by each operator. The first stage filters out
null and empty text, but no later stage relies on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import tokens
from playmart.llm.columns import nest_row, unnest_row
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.line_dedup import drop_boilerplate
from playmart.llm.quality import drop_low_quality
from playmart.llm.queries import (
    read_benchmark,
    read_documents,
    read_tokenizer,
    token_digests,
)
from playmart.llm.simhash import drop_near_duplicates
from playmart.storage.scratch import IterationCheckpointer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars`` for modified documents."""
    cleaned = drop_boilerplate(
        nest_row(docs, text=F.col("text"), source=F.col("source"))
    )
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_modified = F.col("n_dropped_lines") > 0
        updates["n_chars"] = F.when(is_modified, length).otherwise(F.col("row.n_chars"))
    return unnest_row(cleaned, **updates)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def bpe_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, with digests of the ids and the decoded bytes."""
    tokenizer = read_tokenizer()
    decoded = tokens.decode(
        tokens.encode(docs.select("doc_id", "text"), tokenizer), tokenizer
    )
    return decoded.select("doc_id", *token_digests(spark), "token_ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("bpe_tokens", bpe_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
