from playmart.definitions import read_sql_definition
from playmart.llm import queries
from playmart.llm.quality import (
    METRIC_COLUMNS,
    drop_low_quality,
    evaluate_documents,
    evaluate_hosts,
)
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpora import documents, generate_text


def make_corpus_df(spark, counts_by_host: dict[str | None, tuple[int, int]]):
    """Create documents from a mapping of host to ``(passing, failing)`` document counts."""
    rows = [
        (generate_text(n, 20) if n < n_passing else "junk", host)
        for host, (n_passing, n_failing) in counts_by_host.items()
        for n in range(n_passing + n_failing)
    ]
    return documents(spark, *zip(*rows))


def test_matches_sql_definition(spark, corpus):
    assert_matches_sql(
        queries.quality_rules(spark, corpus),
        read_sql_definition("quality_rules"),
        corpus,
    )


def test_metrics_and_failed_rules_match_hand_computed_values(spark):
    repeated_template = "a b c d e {} a b c d e"
    cases = {
        None: (0, 0, 0, 0, 0, ["too_short"]),
        "😀é <b>\n \n \n😀é <b>\n😀é <b>\r": (
            6,
            15,
            6,
            1,
            0,
            ["too_short", "symbol_heavy"],
        ),
        "x x x x x": (5, 5, 0, 0, 0, ["too_short"]),
        "x x x x x x": (6, 6, 0, 0, 6, ["too_short", "repetitive"]),
        repeated_template.format(" ".join(map(str, range(10, 50)))): (
            50,
            90,
            0,
            0,
            10,
            [],
        ),
        repeated_template.format(" ".join(map(str, range(10, 49)))): (
            49,
            88,
            0,
            0,
            10,
            ["repetitive"],
        ),
    }
    evaluated_df = evaluate_documents(documents(spark, list(cases))).orderBy("doc_id")
    assert collect_rows(evaluated_df.select(*METRIC_COLUMNS, "failed_rules")) == list(
        cases.values()
    )


def test_high_failure_rate_rejects_large_host_but_not_small_host(spark):
    hosts = {f"fair{n}": (19, 1) for n in range(12)}
    docs_df = make_corpus_df(
        spark, hosts | {"farm": (8, 32), "unlucky": (1, 2), None: (1, 30)}
    )
    host_stats = {row.host: row for row in evaluate_hosts(docs_df).collect()}
    assert {host for host, row in host_stats.items() if row.rejected} == {"farm"}
    assert (
        0.05
        < host_stats["fair0"].failure_rate
        < host_stats["unlucky"].failure_rate
        < 0.5
    )
    assert host_stats["farm"].too_short == 32

    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = dict.fromkeys(hosts, 19) | {"unlucky": 1, None: 1}
    assert dict(filtered_df.groupBy("source").count().collect()) == expected


def test_keeps_clean_host_in_low_quality_corpus(spark):
    docs_df = make_corpus_df(
        spark, {"clean": (1, 0), **{f"farm{n}": (2, 18) for n in range(9)}}
    )
    assert [row.source for row in drop_low_quality(docs_df).collect()] == ["clean"]
