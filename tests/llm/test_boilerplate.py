"""Tests for removing boilerplate lines repeated across a site's pages."""

from pyspark.sql import functions as F

from matchlytics.llm.boilerplate import drop_boilerplate
from matchlytics.llm.definitions import WITHOUT_BOILERPLATE_SQL
from matchlytics.llm.queries import without_boilerplate
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_texts,
    sample_rows,
    query_duckdb,
    stored,
    table,
)


def test_result_matches_reference_sql(spark, data_root, tmp_path):
    rows = sample_rows(
        data_root, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    rows += make_edge_case_texts(5000) + [
        (n, f"menu\r\n\n{n}\n\t menu") for n in range(6000, 6003)
    ]
    rows += [(7000, "\n".join(["menu", *map(str, range(50_000))]))]
    result_df = without_boilerplate(
        spark, stored(tmp_path, documents=table(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert result_df.filter("lines_dropped > 0").count() > 100
    assert_same_rows(result_df, query_duckdb(WITHOUT_BOILERPLATE_SQL, tmp_path))


def test_line_frequency_threshold_applies_per_site(spark):
    rows = [(n, f"Home\npage {n}", "en", "small") for n in range(3)]
    rows += [
        (n, f"Home\npage {n}" if n < 13 else None, "en", "even") for n in range(10, 16)
    ]
    rows += [(20, "Home\nHome\nHome", "en", "single")] + [(30, "Home", "en", None)] * 3
    docs_df = documents(spark, rows).withColumn("lines_dropped", F.lit("mine"))
    cleaned_df = drop_boilerplate(docs_df, max_ratio=0.5)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "lines_dropped"),
        [(n, f"page {n}", 1) for n in range(3)]
        + [(doc_id, text, 0) for doc_id, text, *_ in rows[3:10]]
        + [(30, "", 1)] * 3,
    )


def test_handles_very_large_number_of_shared_lines(spark):
    shared_lines = "\n".join(map(str, range(200_000)))
    rows = [
        (n, f"top {n}\n{shared_lines}\n\n7\nend {n}", "en", "site") for n in range(3)
    ]
    cleaned_df = drop_boilerplate(documents(spark, rows)).select(
        "doc_id", "text", "lines_dropped"
    )
    assert_same_rows(
        cleaned_df, [(n, f"top {n}\n\nend {n}", 200_001) for n in range(3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(documents(spark, [])).collect() == []
