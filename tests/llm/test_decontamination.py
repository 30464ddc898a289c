"""Tests for benchmark leak detection against a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matchlytics.llm.decontamination import (
    BenchmarkIndex,
    LeakCriteria,
    drop_contaminated,
    find_leaks,
)
from matchlytics.llm.hamming_index import HammingIndex
from matchlytics.llm.queries import benchmark_leaks
from matchlytics.llm.shingles import Shingles
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    generate_text,
    sample_rows,
    table,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    generate_text(1000 + n, num_words)
    for n, num_words in enumerate([5, 12, 30, 30, 60, 90])
]


def benchmark(spark, rows):
    return with_clashing_columns(table(spark, "item_id long, text string", rows))


def bag(words):
    weights = Counter()
    for start in range(max(1, len(words) - 4)):
        shingle = tuple(words[start : start + 5])
        weights[shingle] += sum(min(len(word), 12) for word in shingle)
    return weights


def contains(text, item):
    words, item = re.findall(r"\w+", text.lower()), item.split()
    windows = (
        bag(words[n : n + len(item)]) for n in range(max(1, len(words) - len(item) + 1))
    )
    item_shingles = bag(item)
    return any(
        (window & item_shingles).total() / (window | item_shingles).total() >= 0.8
        for window in windows
    )


def make_perturbed_documents(count):
    """Generate documents that each embed a truncated, edited or reformatted benchmark item.

    The edits often push the item below the similarity threshold.
    """
    rng, texts = random.Random(0), []
    for n in range(count):
        words = rng.choice(BENCHMARK_ITEMS).split()
        for _ in range(rng.randint(0, 2)):
            position = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[position : position + rng.randint(0, 1)] = ["changed"] * rng.randint(
                0, 1
            )
        passage = rng.choice([" ", ",\n"]).join(words)
        prefix, suffix = (
            generate_text(seed, rng.choice([0, 0, 20])) for seed in (n, -n)
        )
        texts.append(f"{prefix} {rng.choice([passage, passage.upper()])} {suffix}")
    return texts


@pytest.mark.parametrize("index_bytes", [2**23, 600])
def test_leaks_match_brute_force_search(spark, index_bytes):
    texts = make_perturbed_documents(300)
    expected = [
        [n for n, item in enumerate(BENCHMARK_ITEMS) if contains(text, item)]
        for text in texts
    ]
    docs_df = documents(spark, enumerate(texts))
    items_df = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    leaks_df = find_leaks(docs_df, items_df, index_bytes=index_bytes).orderBy("doc_id")
    assert [
        row.item_id for row in leaks_df.select("leaks.item_id").collect()
    ] == expected
    assert 50 < expected.count([]) < 250


def test_max_distance_limits_candidate_windows():
    items = pa.table({"item_id": [7], "text": [BENCHMARK_ITEMS[-1]]})
    texts = pa.array(
        [
            f"one two {BENCHMARK_ITEMS[-1]}",
            BENCHMARK_ITEMS[-1].replace(BENCHMARK_ITEMS[-1].split()[40], "changed"),
        ]
    )
    exact_matches = (
        BenchmarkIndex(items, LeakCriteria(max_distance=0)).search(texts).to_pylist()
    )
    assert exact_matches == [
        [{"item_id": 7, "first_word": 2, "distance": 0, "similarity": 1}],
        [],
    ]
    (fuzzy_match,) = BenchmarkIndex(items, LeakCriteria()).search(texts).to_pylist()[1]
    assert fuzzy_match["distance"] > 0 and 0.8 < fuzzy_match["similarity"] < 1


@pytest.mark.parametrize("radius", [0, 7, 19, 24])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    entries = np.random.default_rng(radius).integers(0, 2**64, 1000, np.uint64)
    queries = entries[:300] ^ (entries[300:600] & entries[600:900] & entries[700:])
    distances = np.bitwise_count(queries[:, None] ^ entries)
    expected = np.nonzero(distances <= radius)
    actual = HammingIndex(entries).within(queries, radius)
    assert np.array_equal(actual, [*expected, distances[expected]])


def test_sliding_window_fingerprints_match_standalone_fingerprints():
    words = generate_text(3, 100).split()
    starts = np.array([0, 1, 5, 40, 70])
    sliding = Shingles.of(pa.array([" ".join(words)]), 5).fingerprints(
        starts, starts + 20
    )
    standalone = Shingles.of(pa.array([" ".join(words[n : n + 24]) for n in starts]), 5)
    assert np.array_equal(
        sliding,
        standalone.fingerprints(standalone.offsets[:-1], standalone.offsets[1:]),
    )


def test_flags_sample_documents_containing_benchmark_items(spark, data_root):
    items = dict(sample_rows(data_root, "benchmark", "item_id", "text"))
    texts = dict(sample_rows(data_root, "documents", "doc_id", "text"))
    rows = benchmark_leaks(spark, str(data_root / "sf0.01")).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        if row.contaminated:
            assert contains(
                text, " ".join(re.findall(r"\w+", items[row.item_id].lower()))
            )
        else:
            assert not any(f" {item} " in f" {text} " for item in items.values())


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (None, BENCHMARK_ITEMS[1]),
        (9, BENCHMARK_ITEMS[2]),
        (5, BENCHMARK_ITEMS[2]),
    ]
    rows = make_edge_case_texts(0) + [
        (20, "just two words"),
        (21, BENCHMARK_ITEMS[1]),
        (22, f"{BENCHMARK_ITEMS[2]} " * 2000),
    ]
    docs_df = documents(spark, rows)
    items = benchmark(spark, items)
    leaks_df = (
        find_leaks(docs_df, items)
        .filter("size(leaks) > 0")
        .select("doc_id", "leaks.item_id")
    )
    assert dict(leaks_df.collect()) == {4: [3], 21: [None], 22: [5]}
    cleaned_df = drop_contaminated(docs_df, items)
    assert cleaned_df.dtypes == docs_df.dtypes and cleaned_df.count() == len(rows) - 3


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[2])])
    items_df = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 1
    assert drop_contaminated(documents(spark, []), items_df).collect() == []
