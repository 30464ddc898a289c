"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are hashed into a count vector, which is reduced to a few dimensions by
random projection. Documents are range-sorted by their Hilbert curve index in that space,
concatenated, and split into sequences. Only the final sequence can be short.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
)
from matchlytics.llm.hilbert import hilbert_keys
from matchlytics.llm.tasks import Batches, map_batches, apply_text_udf, text_chunks
from matchlytics.llm.tokens import Encoder
from matchlytics.operators.timeline import add_global_running_total
from matchlytics.sources.scratch import materialize

_NUM_FEATURES = 1024
_KEY_BITS = 60


def pack_in_hilbert_order(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    dimensions: int = 4,
) -> DataFrame:
    """Return one row per document segment in a sequence; each token is in exactly one segment.

    A segment has ``doc_id``, ``doc_tokens``, ``curve_key``, its ``start`` in the document, its
    ``length``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian 32-bit
    integers. Every document ends with ``end_id``; a null or empty text has only that token.

    Ties on the curve key are broken by ``doc_id``. Rows are not deduplicated, and null ids are
    treated like any other value. Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    encoder = Encoder(tokenizer_file)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    id_type = encoder.id_type

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_encoder.value.encode(texts, end_id)
        fields = [
            compute_document_hilbert_keys(ids, offsets, dimensions),
            np.diff(offsets),
            to_binary_array(ids, offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["curve_key", "doc_tokens", "ids"])

    def split_documents(batches: Batches) -> Batches:
        for batch in batches:
            row_offset = 0
            for chunk in text_chunks(batch["ids"], 2**21):
                yield _pieces(
                    batch[row_offset : row_offset + len(chunk)],
                    id_type,
                    sequence_tokens,
                )
                row_offset += len(chunk)

    encoded_col = apply_text_udf(
        spark, encode_texts, "curve_key long, doc_tokens long, ids binary", 2**23
    )
    encoded_df = documents.select("doc_id", encoded_col.alias("described")).select(
        "doc_id", "described.*"
    )
    indexed_df = materialize(
        encoded_df.withColumn("row_no", F.monotonically_increasing_id()), codec="zstd"
    )

    # Sort only the keys so that the token ids are shuffled at most once.
    sort_keys = ["curve_key", "doc_id", "doc_tokens", "row_no"]
    end_offsets_df = add_global_running_total(
        indexed_df.drop("ids"), sort_keys, "end", F.col("doc_tokens")
    )
    return map_batches(
        indexed_df.join(
            end_offsets_df.select("row_no", "end").hint("shuffle_hash"), "row_no"
        ),
        split_documents,
        f"doc_id {indexed_df.schema['doc_id'].dataType.simpleString()}, doc_tokens long, "
        "curve_key long, start long, length long, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    segments: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``doc_ids`` and concatenated ``ids``.

    The ids are padded to ``sequence_tokens``, unless the token count is a power of two.
    """
    sequences_df = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_tokens
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.rpad(
            ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )


def compute_document_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key from flattened token ids and document offsets."""
    features = (ids * np.uint32(0x9E3779B1) >> 16) % _NUM_FEATURES
    points = np.empty((len(offsets) - 1, dimensions))
    for doc_index, doc_features in enumerate(np.split(features, offsets[1:-1])):
        # Square roots of term frequencies give a unit vector that common tokens do not dominate.
        vector = np.sqrt(
            np.bincount(doc_features, minlength=_NUM_FEATURES) / len(doc_features)
        )
        points[doc_index] = _random_projection_matrix(dimensions) @ vector
    bits = _KEY_BITS // dimensions
    return hilbert_keys((2**bits - 1) / (1 + np.exp(-points)), bits)


@cache
def _random_projection_matrix(dimensions: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((dimensions, _NUM_FEATURES))


def _pieces(
    batch: pa.RecordBatch, id_type: np.dtype, sequence_tokens: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, using their global token offset ``end``."""
    doc_ends = batch["end"].to_numpy()
    doc_starts = doc_ends - batch["doc_tokens"].to_numpy()
    first_sequence_ids = doc_starts // sequence_tokens
    segment_counts = (doc_ends - 1) // sequence_tokens - first_sequence_ids + 1
    doc_indices = np.repeat(np.arange(len(doc_ends)), segment_counts)
    sequence_ids = concat_ranges(first_sequence_ids, segment_counts)
    segment_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_tokens)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_tokens)
        - segment_starts
    )
    ids = to_byte_buffer(batch["ids"])[0].view(id_type).astype("<u4")
    return pa.record_batch(
        {
            **{
                name: batch[name].take(doc_indices)
                for name in ("doc_id", "doc_tokens", "curve_key")
            },
            "start": segment_starts - doc_starts[doc_indices],
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": segment_starts % sequence_tokens,
            "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
        }
    )
