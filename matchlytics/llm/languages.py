"""Detect a document's languages and their proportions (based on Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximisation estimates a document's proportions, and a penalised likelihood selects
the languages to include. A uniform n-gram distribution represents all unknown languages.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.arrays import sizes_to_offsets
from matchlytics.llm.mixtures import sum_by_document, select_mixtures
from matchlytics.llm.tasks import Batches, map_batches, apply_text_udf, text_chunks
from matchlytics.llm.words import LETTERS, Words
from matchlytics.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 2**_BUCKET_BITS
# Fraction of a language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.01
# Names and typos occur in any language, so limit how much a single word can penalise one.
_WORD_LIKELIHOOD_FLOOR = 1e-3
# A task flushes its counts (2 MB per language) once it has buffered this many languages.
_MAX_LANGUAGES_PER_TASK = 32

_PREDICTION_SCHEMA = (
    "lang string, score double, accepted boolean, shares map<string, double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log ratios of each hashed n-gram's probability to the uniform probability."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def fit_language_model(documents: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit an n-gram model on ``text`` labelled with ``lang``, skipping texts without letters.

    The model takes 1 MB per language and is broadcast, so more than ``max_languages`` is an error.
    """
    labelled_df = documents.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial_counts_df = map_batches(
        labelled_df, _count_ngrams, "lang string, bucket int, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    labels = counts_df.select("lang").distinct().take(max_languages + 1)
    if len(labels) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")

    languages = sorted(label.lang for label in labels)
    table = counts_df.toArrow()
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, table["lang"].type)
    ).to_numpy()
    frequencies = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    frequencies[lang_indices, table["bucket"].to_numpy()] = table["count"].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages),
        np.log((1 - _SMOOTHING) * _NUM_BUCKETS * frequencies + _SMOOTHING),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = 2.0,
    min_share: float = 0.5,
) -> DataFrame:
    """Add or replace the struct column ``language``, predicted from ``text`` only.

    ``shares`` maps the selected languages to their proportions of the words, with ``und`` for
    unknown ones. ``lang`` is the known language with the largest share; ties are broken by
    likelihood, then by name. ``score`` is that share times the probability of ``lang`` relative to
    the unselected languages. A document is ``accepted`` if the share is at least ``min_share``.
    ``penalty``, scaled by the log word count, is the log-likelihood gain needed to add a language.

    Null texts and texts without letters get ``und`` with score 0 and are rejected. If the model
    has no languages, all other texts also get ``und`` with score 0, but are accepted.
    Rows are scored independently, so duplicates get the same result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return predict_languages(texts, broadcast_model.value, penalty, min_share)

    return documents.withColumn(
        "language", apply_text_udf(documents.sparkSession, predict, _PREDICTION_SCHEMA)
    )


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, **options: float
) -> DataFrame:
    """Return the documents that ``identify_languages`` accepts, with their columns unchanged."""
    nested_df = documents.select("text", F.struct("*").alias("row"))
    return (
        identify_languages(nested_df, model, **options)
        .filter("language.accepted")
        .select("row.*")
    )


def predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float, min_share: float
) -> pa.Array:
    """Return a prediction struct for each text, as described in ``identify_languages``."""
    words = Words.of(texts, LETTERS)
    word_counts = np.diff(words.offsets)
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & (word_counts > 0)
    labels = pa.array([*model.languages, UNDETERMINED])
    predictions = np.full(len(texts), len(model.languages))
    shares = np.zeros((len(labels), len(texts)))
    scores = np.zeros(len(texts))
    accepted = has_letters.copy()

    if model.languages and has_letters.any():
        likelihoods = _word_likelihoods(words, model).compress(
            np.repeat(has_letters, word_counts), axis=1
        )
        shares[:, has_letters] = select_mixtures(
            likelihoods, word_counts[has_letters], penalty
        )
        known_shares = shares[:-1, has_letters]
        loglik = sum_by_document(np.log(likelihoods[:-1]), word_counts[has_letters])
        top_indices = np.lexsort((-loglik, -known_shares), axis=0)[0], np.arange(
            has_letters.sum()
        )
        unselected_log_ratios = np.where(
            known_shares == 0, np.minimum(loglik - loglik[top_indices], 0), -np.inf
        )
        predictions[has_letters] = top_indices[0]
        scores[has_letters] = known_shares[top_indices] / (
            1 + np.exp(unselected_log_ratios).sum(axis=0)
        )
        accepted[has_letters] = known_shares[top_indices] >= min_share

    doc_indices, lang_indices = np.nonzero(shares.T)
    offsets = sizes_to_offsets(np.count_nonzero(shares, axis=0)).astype(np.int32)
    mixtures = pa.MapArray.from_arrays(
        offsets, labels.take(lang_indices), shares[lang_indices, doc_indices]
    )
    return pa.StructArray.from_arrays(
        [labels.take(predictions), scores, accepted, mixtures],
        ["lang", "score", "accepted", "shares"],
    )


def _ngram_buckets(words: Words) -> Iterator[np.ndarray]:
    """Yield, per length, hash buckets of the n-grams ending at each letter or word terminator.

    N-grams that extend before the start of their word are left-padded with blanks.
    """
    mask = words.codes != 0
    mask[words.ends] = True
    codes = shifted_codes = words.codes[mask]
    hashes = np.zeros(len(codes), np.uint32)
    in_word = np.ones(len(codes), bool)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes + shifted_codes + 1) * np.uint32(0x9E3779B1)
        yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
        shifted_codes = np.roll(codes, length) * in_word
        in_word = shifted_codes != 0


def _word_likelihoods(words: Words, model: LanguageModel) -> np.ndarray:
    """Return each word's likelihood per language (unknown last), relative to its maximum."""
    buckets = list(_ngram_buckets(words))
    starts = sizes_to_offsets(words.ends - words.starts + 1)[:-1]
    scores = np.zeros((len(model.languages) + 1, len(starts)), np.float32)
    for lang_index, log_ratios in enumerate(model.log_ratios):
        scores[lang_index] = np.add.reduceat(sum(map(log_ratios.take, buckets)), starts)
    # N-grams of different lengths are highly correlated, so average their scores.
    return (
        np.exp((scores - scores.max(axis=0)) / _MAX_NGRAM_LENGTH)
        + _WORD_LIKELIHOOD_FLOOR
    )


def _count_ngrams(batches: Batches) -> Batches:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_BUCKETS, np.int64)
    )

    def flush_counts() -> Batches:
        while counts:
            language, totals = counts.popitem()
            nonzero_buckets = np.flatnonzero(totals).astype(np.int32)
            labels = pa.repeat(language, len(nonzero_buckets))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "bucket": nonzero_buckets,
                    "count": totals[nonzero_buckets],
                }
            )

    for batch in batches:
        for language in batch["lang"].unique():
            for texts in text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for buckets in _ngram_buckets(Words.of(texts, LETTERS)):
                    np.add.at(counts[language.as_py()], buckets, 1)
            if len(counts) >= _MAX_LANGUAGES_PER_TASK:
                yield from flush_counts()
    yield from flush_counts()
