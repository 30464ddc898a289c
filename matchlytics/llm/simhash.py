"""Near-duplicate document detection with SimHash (Charikar, 2002).

Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words is
hashed with XXH64, and a fingerprint bit is set if it is set in more than half of these hashes. A
shorter text is a single shingle. A null text or one without words has fingerprint 0, which is
matched like any other fingerprint.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matchlytics.llm.components import label_components
from matchlytics.llm.pivot_tables import hamming_groups
from matchlytics.llm.tasks import apply_text_udf
from matchlytics.operators.skew import lookup
from matchlytics.sources.scratch import materialize

_HASH_SEED = 42


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is labeled with its lowest ``doc_id``, or null if it has none. Returns one
    row per input row, including duplicates. Only ``doc_id`` and ``text`` are read.
    """
    fingerprints_df, components_df = _compute_fingerprint_components(
        documents, shingle_words, max_distance
    )
    return lookup(
        fingerprints_df, components_df.select("node", "component"), ["node"]
    ).select(
        "name.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("component.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one document per connected component, with all its columns.

    The document with the lowest ``doc_id`` is kept (nulls last). Ties are broken by a hash of the
    text and then of the whole row, so the result does not depend on input order.
    """
    _, components_df = _compute_fingerprint_components(
        documents, shingle_words, max_distance
    )
    # Casting to string gives both join keys the same type, so the join reuses the window's shuffle.
    canonical_keys_df = components_df.filter("name = component").select(
        F.col("name").cast("string")
    )
    dedup_window = Window.partitionBy("name").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    keyed_df = documents.select(
        _document_sort_key().cast("string").alias("name"), F.struct("*").alias("row")
    )
    deduped_df = keyed_df.withColumn("copy", F.row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    return deduped_df.join(canonical_keys_df, "name", "left_semi").select("row.*")


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(bits).view(np.int64))


def _compute_fingerprint_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each distinct fingerprint's connected component."""
    fingerprint_func = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = apply_text_udf(documents.sparkSession, fingerprint_func, "long")
    fingerprints_df = materialize(
        documents.select(_document_sort_key().alias("name"), fingerprint.alias("node"))
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("name").alias("name"))
    )
    return fingerprints_df, label_components(
        nodes_df, hamming_groups(nodes_df, max_distance)
    )


def _document_sort_key() -> Column:
    """Build a sort key that orders documents by id (nulls last), then by text hash."""
    is_null_id = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(is_null_id, "doc_id", F.xxhash64("text").alias("digest"))
