"""Tests for the corpus pipeline, from raw documents to packed sequences."""

import corpus_pipeline
from matchlytics.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
    table,
)

BENCHMARK_ITEM = generate_text(500, 40)


def write_corpus(spark, data_dir, rows):
    benchmark_df = table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    return stored(data_dir, documents=documents(spark, rows), benchmark=benchmark_df)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {n: generate_text(n, 60) for n in range(10)}
    # Document 10 only becomes a duplicate of document 0 after boilerplate removal.
    texts |= {
        n: f"{generate_text(99, 50)}\n{generate_text(seed, 60)}"
        for n, seed in [(10, 0), (11, 11), (12, 12)]
    }
    texts |= {13: f"{generate_text(13, 60)} {BENCHMARK_ITEM}", 14: "1234 !!", 15: None}
    rows = [(n, text, "en", "site", len(text or "")) for n, text in texts.items()]
    data_dir = write_corpus(spark, tmp_path, rows + rows[1:2])

    docs_df, doc_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        doc_ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
    assert doc_ids_by_stage == {
        "language_id": [0, 1, *range(1, 14)],
        "line_dedup": [0, 1, *range(1, 14)],
        "near_dedup": [*range(10), 11, 12, 13],
        "decontamination": [*range(10), 11, 12],
    }
    pieces_df = corpus_pipeline.run(spark, data_dir).filter("start = 0")
    assert (
        sorted(piece.doc_id for piece in pieces_df.collect())
        == doc_ids_by_stage["decontamination"]
    )


def test_handles_edge_case_rows_end_to_end(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [(*row, "en") for row in make_edge_case_texts(0)]
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    packed_ids = [piece.doc_id for piece in pieces if piece.start == 0]
    assert packed_ids.count(3) == packed_ids.count(9) == packed_ids.count(None) == 1
    assert not {0, 1, 2} & set(packed_ids)


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
