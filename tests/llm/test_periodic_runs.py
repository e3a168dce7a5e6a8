"""Test periodic run detection against a brute-force search over all periods and offsets."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftwatch.llm import jobs
from liftwatch.llm.periodic_runs import (
    collapse_runs,
    repetitive_segments,
    run_report,
    scan_lags,
)
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    row_counts,
    corpus,
    with_clashing_columns,
)

# Nested repetitions, concatenated with other sequences from the same vocabulary.
PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 3), max_size=4),
    lambda inner: st.builds(
        lambda pattern, repeats, suffix: (pattern * repeats + suffix)[:150],
        inner,
        st.integers(1, 6),
        inner,
    ),
)


def reference_runs(words, min_repeats=4, min_words=6):
    """Return (start, length, period) for each run. Periods are tried in ascending order, so the smallest is kept."""
    codes = np.unique(words, return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        for start, stop in edges.reshape(-1, 2)[
            edges[1::2] - edges[::2] >= (min_repeats - 1) * period
        ].tolist():
            runs.setdefault((start, stop - start + period), period)
    return sorted(
        ((*run, period) for run, period in runs.items() if run[1] >= min_words),
        key=lambda run: run[::2],
    )


def reference_report(doc_id, words):
    runs = reference_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest_run = max(runs, key=lambda run: run[1], default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *run_stats,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def reference_segments(words, start=0):
    if len(words) < 6:
        return []
    counts = Counter(words)
    for i, word in enumerate(words):
        if counts[word] < 4:
            return reference_segments(words[:i], start) + reference_segments(
                words[i + 1 :], start + i + 1
            )
    return [[start, start + len(words)]]


def detect_runs(words, min_repeats=4):
    codes = np.unique(np.array(words, np.int64), return_inverse=True)[1]
    segments = repetitive_segments(
        codes, np.array([0, len(codes)]), min_repeats, min_repeats
    )
    return [
        (start, stop - start, period)
        for start, stop, period in scan_lags(codes, segments, min_repeats).T.tolist()
    ]


@given(st.lists(PERIODIC_SEQUENCES, min_size=1, max_size=4), st.integers(3, 5))
@settings(max_examples=500, deadline=None, database=None)
def test_finds_every_run_with_its_smallest_period(sequences, min_repeats):
    words = [word for sequence in sequences for word in sequence]
    assert detect_runs(words, min_repeats) == reference_runs(words, min_repeats, 0)


@pytest.mark.parametrize("vocabulary", [3, 8, 20])
def test_splits_segments_until_no_rare_words_remain(vocabulary):
    rng = random.Random(vocabulary)
    texts = [
        rng.choices(range(vocabulary), range(1, vocabulary + 1), k=rng.randrange(80))
        for _ in range(300)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        segment
        for words, offset in zip(texts, offsets.tolist())
        for segment in reference_segments(words, offset)
    ]
    assert (
        repetitive_segments(np.array(sum(texts, [])), offsets, 4, 6).T.tolist()
        == expected
    )


def test_self_similar_near_periodic_sequences():
    thue_morse = [number.bit_count() % 2 for number in range(4096)]
    previous, current = [0], [0, 0, 0, 1]
    while len(current) < 3000:
        previous, current = current, current * 3 + previous
    for words in (thue_morse, thue_morse[:1024] * 4 + thue_morse, current):
        assert detect_runs(words) == reference_runs(words, min_words=0)


def test_long_inputs_that_risk_quadratic_segmentation_or_lag_scan():
    assert detect_runs([0] * 500_000) == [(0, 500_000, 1)]
    block_runs = [(start, 49_999, 1) for start in range(0, 500_000, 50_000)]
    assert detect_runs(([0] * 49_999 + [1]) * 10) == [
        block_runs[0],
        (0, 500_000, 50_000),
        *block_runs[1:],
    ]
    assert (
        detect_runs([line + word for line in range(20_000) for word in range(4)]) == []
    )


def test_collapse_runs_preserves_surrounding_whitespace(spark):
    cases = {
        "  Buy\tnow!\nBuy now! Buy now!\r\nBuy now! Buy\n\né ": (
            "  Buy\tnow!\n\né ",
            [(0, 9, 2)],
            7,
        ),
        "a a a a a a b a b a b a b": ("a b", [(0, 6, 1), (5, 8, 2)], 11),
        "ha ha ha ha ha": ("ha ha ha ha ha", [], 0),
        "ha ha ha Ha ha ha": ("ha ha ha Ha ha ha", [], 0),
        "ha ha ha ha ha ha": ("ha", [(0, 6, 1)], 5),
    }
    rows = (
        collapse_runs(corpus(spark, enumerate(cases)).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row)[1:] for row in rows] == list(cases.values())


def test_report_matches_reference_on_ties_and_sample_data(spark, sample_data):
    rows = [(0, "a a a a a a b b b b b b"), (1, ""), (2, None), (3, "\x0b x   \x00\n")]
    expected = Counter(
        reference_report(doc_id, split_words(text)) for doc_id, text in rows
    )
    assert (
        row_counts(
            run_report(collapse_runs(with_clashing_columns(corpus(spark, rows))))
        )
        == expected
    )
    documents = spark.read.parquet(f"{sample_data}/documents.parquet").collect()
    expected = Counter(
        reference_report(row.doc_id, split_words(row.text)) for row in documents
    )
    assert row_counts(jobs.periodic_run_report(spark, sample_data)) == expected and any(
        row[1] for row in expected
    )


def test_edge_case_rows_and_colliding_columns_pass_through_unchanged(spark):
    documents_df = with_clashing_columns(corpus(spark, EDGE_CASE_ROWS))
    result_df = collapse_runs(documents_df.selectExpr("*", "'x' AS runs"))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
        "runs",
        "n_dropped",
    ]
    assert row_counts(
        result_df.filter("size(runs) = 0 AND n_dropped = 0").drop("runs", "n_dropped")
    ) == row_counts(documents_df)


def test_empty_input_and_invalid_parameters(spark):
    assert run_report(collapse_runs(corpus(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_runs(corpus(spark, []), min_repeats=2)
