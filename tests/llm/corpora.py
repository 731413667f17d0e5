"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row key page host shard slot size kept n_words n_lines secrets token_ids fingerprint spans "
    "text_id count _salt _metadata odd.name"
).split()

_SYLLABLES = "ka lo mi ne pu ra si to vu ze é ñu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text. Different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=4)) for _ in range(num_words))


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = zip(range(len(texts)), texts, sources or ["site"] * len(texts))
    return spark.createDataFrame(_make_arrow_table(rows))


def write_corpus(
    corpus_dir: Path, rows: Iterable[tuple] = (), items: Iterable[tuple] = ()
) -> str:
    """Write ``(doc_id, text, source)`` rows and ``(item_id, text)`` benchmark items to Parquet."""
    table = _make_arrow_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    pq.write_table(table, corpus_dir / "documents.parquet", row_group_size=16)
    benchmark = _make_arrow_table((*item, None) for item in items).select(
        ["doc_id", "text"]
    )
    pq.write_table(
        benchmark.rename_columns(["item_id", "text"]), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def read_texts(
    corpus_dir: str, table_name: str = "documents"
) -> list[tuple[int | None, str]]:
    """Read a table's ``(id, text)`` pairs, replacing null text with an empty string."""
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    return list(
        zip(table.column(0).to_pylist(), table["text"].fill_null("").to_pylist())
    )


def write_edge_case_corpus(corpus_dir: Path) -> str:
    article = generate_text(1, 300)
    quote = generate_text(2, 40)
    passage = generate_text(3, 90)
    texts = [
        None,
        "",
        " \t\r\n\n",
        "one",
        "Two WORDS",
        "two\vwords\f",
        article,
        article,
        article.upper(),
        f"{article} more",
        f"{generate_text(4, 60)} {passage} {generate_text(5, 60)}",
        f"{passage}\n{generate_text(6, 80)}",
        f"{generate_text(7, 100)} {quote.title()}!",
        f"{generate_text(8, 2000)} {' - '.join(quote.split()[3:17])} {generate_text(9, 20)} brief item",
        generate_text(10, 60_000),
        "a" * 50_000,
        "ab " * 3_000,
        "\n".join([generate_text(11, 12)] * 9),
        " ".join(f"{word} ###" for word in generate_text(12, 30).split()),
        "İstanbul ſecret=abcdefghijklmnop \0 😀 日本語 x y\x85z ²½ it's I'LL 'r 'll\n",
        # These are fake credentials used only for testing.
        f"😀 Token = \"{'0f3a' * 10}\" AKIA{'X7' * 8} AKIAX7 token: secret: abcdefghijklm",
        "Under the MIT\n# License, CC BY-NC 4.0; cc by ncx; Apache License, Version 2.0 cc by nc",
        *(
            f"Home | About\r\n{generate_text(20 + n, 30)}\n\n  Home | About"
            for n in range(5)
        ),
    ]
    rows = [(doc_id, text, "big") for doc_id, text in enumerate(texts)]
    rows += [
        (None, generate_text(30, 50), None),
        (None, article, "small"),
        (-5, generate_text(31, 50), None),
    ]
    rows += [(100, generate_text(32, 70), "small")] * 2 + [
        (100, f"{generate_text(33, 30)} {quote}", "small")
    ]
    items = [
        (10, quote),
        (9, quote[:200]),
        (9, "Brief, item"),
        (3, "one"),
        (4, None),
        (5, "?!"),
    ]
    return write_corpus(
        corpus_dir, rows, [*items, (None, generate_text(31, 13)), (6, "ab " * 14)]
    )


def _make_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
