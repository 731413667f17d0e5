from pyspark.sql import functions as F

from playmart.definitions import read_sql_definition
from playmart.llm import queries
from playmart.llm.line_dedup import drop_boilerplate
from tests.comparison import assert_matches_sql
from tests.llm.corpora import documents


def get_cleaned_texts(docs_df, **options) -> list[str]:
    return [
        row.text
        for row in drop_boilerplate(docs_df, **options).orderBy("doc_id").collect()
    ]


def test_matches_sql_definition(spark, corpus):
    assert_matches_sql(
        queries.line_dedup(spark, corpus), read_sql_definition("line_dedup"), corpus
    )


def test_drops_only_lines_exceeding_max_ratio_per_host(spark):
    pages = {
        "http://a.example/1": ("menu\none\n\nhalf\n menu\r", "one\n\nhalf"),
        "http://a.example/2": ("two\n\nhalf\nhalf\nmenu", "two\n\nhalf\nhalf"),
        "http://a.example/3": ("menu", ""),
        "http://a.example/4": ("\nMenu", "\nMenu"),
        "http://b.example/1": ("menu\nfive", "menu\nfive"),
        "http://c.example/1": (None, None),
    }
    docs_df = documents(spark, [text for text, _ in pages.values()], list(pages))
    host = F.try_parse_url("source", F.lit("HOST"))
    expected = [text for _, text in pages.values()]
    assert get_cleaned_texts(docs_df, host=host, max_ratio=0.5, min_pages=2) == expected


def test_cleans_large_pages_that_are_mostly_boilerplate(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(30_000))
    assert get_cleaned_texts(
        documents(spark, [f"{boilerplate}\n{body}" for body in "abc"])
    ) == list("abc")


def test_duplicated_article_is_not_treated_as_boilerplate(spark):
    texts = ["article\nfooter"] * 50 + [f"page {n}\nfooter" for n in range(3)]
    assert get_cleaned_texts(documents(spark, texts)) == ["article"] * 50 + [
        "page 0",
        "page 1",
        "page 2",
    ]


def test_ignores_leading_and_trailing_ascii_whitespace(spark):
    padded_lines = [
        line for char in " \t\v\f\r" for line in (f"{char}menu", f"menu{char}")
    ]
    texts = [
        f"{line}\n\t\npage {n}"
        for n, line in enumerate([*padded_lines, "me nu", "menu\xa0"])
    ]
    expected = [text.partition("\n")[2] for text in texts[:-2]] + texts[-2:]
    assert get_cleaned_texts(documents(spark, texts)) == expected
