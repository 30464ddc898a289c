"""Detect benchmark contamination in training documents.

Each sliding window of a document is compared with the benchmark items of the same length.
Multi-index hashing retrieves all candidates whose SimHash fingerprints are within a Hamming radius,
and exact weighted Jaccard similarity over shingles verifies them. The benchmark index is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.llm.arrays import sizes_to_offsets, concat_ranges
from matchlytics.llm.hamming_index import HammingIndex
from matchlytics.llm.shingles import Shingles, weighted_jaccard
from matchlytics.llm.tasks import apply_text_udf
from matchlytics.operators.skew import lookup
from matchlytics.sources.scratch import materialize

_FILTER_BITS = 22

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, first_word: long, distance: int, similarity: double>>"
)
_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "first_word": pa.int64(),
    "distance": pa.int32(),
    "similarity": pa.float64(),
}


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for matching a document window to a benchmark item.

    At a similarity of 0.8, fingerprints differ by about 10 bits, and by more than 19 bits in
    roughly 0.1% of cases.
    """

    shingle_words: int = 5
    max_distance: int = 19
    min_similarity: float = 0.8


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = 2**23,
) -> DataFrame:
    """Add or overwrite ``leaks``, an array of the benchmark items found in each ``text``.

    Each leak holds the ``item_id`` and the ``first_word``, Hamming ``distance`` and ``similarity``
    of the nearest matching window; ties go to the earliest. Leaks are sorted by ``item_id``.

    Matching ignores case and punctuation. A document shorter than an item is treated as a single
    window, and an item shorter than a shingle only matches documents with no other words. Texts
    that are null or have no words never match. Items with identical text are deduplicated to the
    lowest id. Rows are evaluated independently, so duplicate rows get the same result.

    The benchmark is indexed and broadcast in shards of about ``index_bytes`` of text. Each shard
    requires one pass over the documents.
    """
    spark = documents.sparkSession
    by_text = benchmark.filter("text IS NOT NULL").groupBy(
        F.col("text").cast("string").alias("text")
    )
    items = materialize(by_text.agg(F.min("item_id").cast("long").alias("item_id")))
    num_shards = (
        1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // index_bytes
    )

    def search_shard(shard_id: int) -> Column:
        shard = items.filter(
            F.pmod(F.xxhash64("text"), F.lit(num_shards)) == shard_id
        ).toArrow()
        return _build_leak_search_column(spark, BenchmarkIndex(shard, criteria))

    rows = documents.select("text", F.struct("*").alias("row"))
    leaks_df = rows.withColumn("leaks", search_shard(0))
    if num_shards > 1:
        leaks_df = _append_remaining_leaks(
            leaks_df, rows, map(search_shard, range(1, num_shards))
        )
    row = F.col("row").withField("leaks", F.sort_array("leaks"))
    return leaks_df.select(row.alias("row")).select("row.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the documents with no ``find_leaks`` matches, leaving their columns unchanged."""
    rows = documents.select("text", F.struct("*").alias("row"))
    return (
        find_leaks(rows, benchmark, criteria)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


@dataclass(frozen=True)
class _LengthBucket:
    """Benchmark items with exactly ``size`` shingles."""

    size: int
    items: np.ndarray
    index: HammingIndex
    sorted_shingles: np.ndarray
    lightest: int


class BenchmarkIndex:
    """Fingerprint index over a table of ``item_id`` and ``text``, bucketed by item length."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria) -> None:
        self._criteria = criteria
        self._item_ids = items["item_id"].to_pylist()
        self._shingles = Shingles.of(items["text"], criteria.shingle_words)
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[_prefilter_indices(self._shingles)] = True
        sizes = np.diff(self._shingles.offsets)
        self._classes = [
            self._size_class(size, sizes) for size in np.unique(sizes[sizes > 0])
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        shingles = Shingles.of(texts, self._criteria.shingle_words)
        filter_hits = np.flatnonzero(self._filter.take(_prefilter_indices(shingles)))
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for bucket in self._classes:
            starts, ends = self._windows(shingles, filter_hits, bucket)
            if len(starts):
                for text_idx, leak in self._verified(shingles, starts, ends, bucket):
                    leaks[text_idx].append(leak)
        return pa.array(leaks, pa.list_(pa.struct(_LEAK_FIELDS)))

    def _size_class(self, size: int, sizes: np.ndarray) -> _LengthBucket:
        item_indices = np.flatnonzero(sizes == size)
        starts = self._shingles.offsets[item_indices]
        return _LengthBucket(
            size,
            item_indices,
            HammingIndex(self._shingles.fingerprints(starts, starts + size)),
            np.unique(
                self._shingles.hashes[concat_ranges(starts, sizes[item_indices])]
            ),
            self._shingles.weights(starts, starts + size).min(),
        )

    def _windows(
        self, shingles: Shingles, filter_hits: np.ndarray, bucket: _LengthBucket
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the candidate windows to fingerprint for a bucket.

        A window's similarity to an item is bounded by the fraction of its weight that occurs in any
        item. Windows pruned by this bound would fail verification, so no matches are lost.
        """
        indexed = bucket.sorted_shingles
        hashes = shingles.hashes[filter_hits]
        hits = filter_hits[
            indexed.take(np.searchsorted(indexed, hashes), mode="clip") == hashes
        ]
        if not len(hits):
            return hits, hits
        window_counts = np.minimum(np.diff(hits, prepend=-1), bucket.size)
        starts = concat_ranges(hits - window_counts + 1, window_counts)
        text_indices = shingles.texts_at(starts)
        ends = np.minimum(starts + bucket.size, shingles.offsets[text_indices + 1])
        is_complete = (ends - starts == bucket.size) | (
            starts == shingles.offsets[text_indices]
        )

        cum_weight = sizes_to_offsets(shingles.weights(hits, hits + 1))
        overlap = (
            cum_weight[np.searchsorted(hits, ends)]
            - cum_weight[np.searchsorted(hits, starts)]
        )
        upper_bound = overlap / np.maximum(
            shingles.weights(starts, ends), bucket.lightest
        )
        is_candidate = is_complete & (upper_bound >= self._criteria.min_similarity)
        return starts[is_candidate], ends[is_candidate]

    def _verified(
        self,
        shingles: Shingles,
        starts: np.ndarray,
        ends: np.ndarray,
        bucket: _LengthBucket,
    ) -> Iterator[tuple[int, tuple]]:
        """Verify candidate windows and yield ``(text index, leak)`` once per matching text and item."""
        queries, inverse = np.unique(
            shingles.fingerprints(starts, ends), return_inverse=True
        )
        query_ids, entries, distances = bucket.index.within(
            queries, self._criteria.max_distance
        )
        offsets = np.searchsorted(query_ids, inverse, "left")
        counts = np.searchsorted(query_ids, inverse, "right") - offsets
        windows = np.repeat(np.arange(len(starts)), counts)
        pairs = concat_ranges(offsets, counts)
        items = bucket.items[entries[pairs]]
        texts = shingles.texts_at(starts)[windows]
        candidates = np.stack(
            [distances[pairs], starts[windows], ends[windows], texts, items], 1
        )

        matched_pairs = set()
        for distance, start, end, text_idx, item_idx in sorted(candidates.tolist()):
            if (text_idx, item_idx) in matched_pairs:
                continue
            item_bag = self._shingles.bag(
                *self._shingles.offsets[item_idx : item_idx + 2]
            )
            similarity = weighted_jaccard(shingles.bag(start, end), item_bag)
            if similarity >= self._criteria.min_similarity:
                matched_pairs.add((text_idx, item_idx))
                first_word = start - shingles.offsets[text_idx]
                yield text_idx, (
                    self._item_ids[item_idx],
                    first_word,
                    distance,
                    similarity,
                )


def _append_remaining_leaks(
    leaks_df: DataFrame, rows: DataFrame, leak_cols: Iterator[Column]
) -> DataFrame:
    """Append the other shards' matches to ``leaks``, materializing only hits, keyed by text digest."""
    digest = F.sha2(F.col("text").cast("string"), 256).alias("digest")
    hits = (
        materialize(rows.select(digest, F.explode(leaks)).distinct())
        for leaks in leak_cols
    )
    extra_leaks = (
        reduce(DataFrame.union, hits)
        .groupBy("digest")
        .agg(F.collect_list("col").alias("more"))
    )
    joined = lookup(leaks_df.select("*", digest), extra_leaks, ["digest"], "left")
    return joined.withColumn("leaks", F.coalesce(F.concat("leaks", "more"), "leaks"))


def _prefilter_indices(shingles: Shingles) -> np.ndarray:
    return (shingles.hashes >> (64 - _FILTER_BITS)).view(np.int64)


def _build_leak_search_column(spark: SparkSession, index: BenchmarkIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    return apply_text_udf(
        spark, lambda texts: broadcast_index.value.search(texts), _LEAKS_SCHEMA
    )
