"""Encode documents as byte-level BPE tokens and decode them.

Both operations are a single pass with no shuffle. Only the fixed-size vocabulary is broadcast. Rows
are processed independently, so duplicate rows and null ids are preserved and an empty DataFrame
stays empty. Existing columns with the same names as the output columns are overwritten.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.bpe import Tokenizer
from playmart.llm.columns import text_or_empty, with_struct_fields
from playmart.llm.tasks import (
    make_arrow_udf,
    binary_array,
    map_text_chunks,
    struct_array,
    flatten_list_array,
)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the UTF-8 byte offset at which each token starts.

    Texts are never truncated. Null or empty texts produce no tokens. There are no special tokens:
    ``<|endoftext|>`` is encoded as ordinary text. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        return struct_array(
            token_ids=ids, token_offsets=broadcast_tokenizer.value.offsets(ids)
        )

    return_type = "struct<token_ids: array<int>, token_offsets: array<int>>"
    text = F.make_valid_utf8(text_or_empty())
    return with_struct_fields(
        docs, map_text_chunks(docs.sparkSession, encode_chunk, return_type, text)
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``token_ids``. A null list decodes to empty bytes.

    The output is binary because a slice of a document's ids may start or end mid-character. Such a
    slice decodes to the bytes between its ``token_offsets``. An unknown id fails the job.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(id_lists)

    decode_udf = make_arrow_udf(encoded_df.sparkSession, decode_batch, "binary")
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def as_uint32(spark: SparkSession, ids: Column | str) -> Column:
    """Pack an array of ids into a binary column of little-endian unsigned 32-bit integers."""

    def to_bytes(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_list_array(id_lists)
        return binary_array(values.astype("<u4"), offsets)

    return make_arrow_udf(spark, to_bytes, "binary")(ids)
