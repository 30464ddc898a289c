"""Tests for language mixture estimation on held-out documents and synthetic languages."""

import zlib

import numpy as np
import pytest

from matchlytics.llm.languages import (
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from matchlytics.llm.mixtures import fit_mixtures
from matchlytics.llm.queries import language_mixtures
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    generate_text,
    sample_rows,
    stored,
)

ALPHABETS = {"aa": "aeibcdfg", "bb": "aouklmnp", "cc": "eiurstvz"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 300, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(20)
    ]
    return fit_language_model(
        documents(spark, rows + [(1, None, "dd"), (2, "12", "ee"), (3, "a")])
    )


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    return [row.language for row in predictions_df.orderBy("doc_id").collect()]


def make_multilingual_text(**word_counts):
    return " ".join(
        generate_text(99, count, ALPHABETS[lang]) for lang, count in word_counts.items()
    )


def test_identifies_language_of_held_out_documents(spark, data_root):
    labels = dict(sample_rows(data_root, "documents", "doc_id", "lang"))
    rows = language_mixtures(spark, str(data_root / "sf0.01")).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert np.mean([row.accepted for row in rows]) > 0.99


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, "some text", "yy" if zlib.crc32(b"%d" % n) % 4 == 2 else "xx")
        for n in range(40)
    ]
    result_df = language_mixtures(
        spark, stored(tmp_path, documents=documents(spark, rows))
    )
    assert {row.lang_pred for row in result_df.collect()} == {"xx"}


def test_estimates_languages_and_proportions_in_mixed_text(spark, model):
    bilingual, near_monolingual, trilingual = predict_languages(
        spark,
        model,
        [
            make_multilingual_text(aa=60, bb=140),
            make_multilingual_text(cc=200, aa=1),
            make_multilingual_text(aa=80, bb=60, cc=60),
        ],
    )
    assert (
        bilingual.shares == pytest.approx({"aa": 0.3, "bb": 0.7}, abs=0.02)
        and bilingual.lang == "bb"
    )
    assert near_monolingual.shares == {
        "cc": 1
    } and near_monolingual.score == pytest.approx(1)
    assert trilingual.shares == pytest.approx(
        {"aa": 0.4, "bb": 0.3, "cc": 0.3}, abs=0.02
    )
    assert [bilingual.accepted, near_monolingual.accepted, trilingual.accepted] == [
        True,
        True,
        False,
    ]


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    assert model.languages == tuple(ALPHABETS)
    texts = [None, "", "12 -- 😀", "\u0301", generate_text(1, 50, "αβγδε")]
    *non_alphabetic, greek = predict_languages(spark, model, texts)
    assert non_alphabetic == [("und", 0, False, {})] * 4
    assert greek.lang in ALPHABETS and greek[1:] == (0, False, {"und": 1})


def test_prediction_is_independent_of_other_rows(spark, model):
    texts = [text for _, text in make_edge_case_texts(0)] + [
        make_multilingual_text(aa=30, cc=20)
    ]
    single_partition_df = identify_languages(
        documents(spark, enumerate(texts)).coalesce(1), model
    )
    assert [row.language for row in single_partition_df.collect()] == predict_languages(
        spark, model, texts
    )


def test_em_mixture_weights_match_grid_search():
    likelihoods = (
        np.random.default_rng(0).random((2, 500), np.float32) ** [[4], [6]] + 1e-3
    )
    weights, log_likelihoods = fit_mixtures(
        likelihoods, np.array([500]), np.ones((2, 1), bool)
    )
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    assert weights[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.005
    )
    assert log_likelihoods[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.02)


def test_filter_preserves_columns_and_works_without_labels(spark):
    docs_df = documents(spark, [(1, "words"), (2, "42"), (3, None)])
    filtered_df = filter_identified_documents(docs_df, fit_language_model(docs_df))
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()
    empty_df = documents(spark, [])
    assert (
        filter_identified_documents(empty_df, fit_language_model(empty_df)).collect()
        == []
    )


def test_raises_when_labels_exceed_max_languages(spark):
    docs_df = documents(spark, [(n, "text", f"l{n}") for n in range(40)]).coalesce(1)
    assert len(fit_language_model(docs_df).languages) == 40
    with pytest.raises(ValueError, match="more than 39"):
        fit_language_model(docs_df, max_languages=39)
