"""Test line deduplication against a brute-force reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from liftwatch.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    ascii_lower,
    row_counts,
    corpus,
    nulls_first,
    make_prose,
    with_clashing_columns,
)
from tests.support import AS_IF_LARGE, settings

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force(rows, min_length, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    def should_keep(line, doc_id):
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(ids) < min_documents
            or doc_id == keep_id_by_line[normalize(line)]
        )

    doc_ids_by_line = defaultdict(set)
    results = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids, key=nulls_first) for line, ids in doc_ids_by_line.items()
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        results[
            doc_id,
            text if kept_lines == lines else "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return results


def test_skewed_lines_across_and_within_documents(spark):
    rng, shared_lines = random.Random(0), [make_prose(seed, 9) for seed in range(400)]
    shared_lines += [
        f"\t{shared_lines[0].upper()} \r",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    make_prose(("own", doc_id), 9),
                    *rng.choices(shared_lines, k=doc_id % 3),
                    make_prose("footer", 9),
                ]
            ),
        )
        for doc_id in range(2000)
    ]
    rows += [
        (-doc_id, "\n".join([make_prose("flood", 9)] * 1500)) for doc_id in range(1, 5)
    ]
    with settings(spark, AS_IF_LARGE):
        assert row_counts(
            drop_repeated_lines(corpus(spark, rows)), *RESULT_COLUMNS
        ) == brute_force(rows, 40, 5)


@pytest.mark.parametrize(("min_length", "min_documents"), [(40, 2), (0, 1)])
def test_edge_case_rows_and_column_name_collisions(spark, min_length, min_documents):
    every_other_line = "\n".join(make_prose(line, 20) for line in range(0, 6000, 2))
    rows = [*EDGE_CASE_ROWS, (2**62 + 1, every_other_line)]
    documents_df = with_clashing_columns(corpus(spark, rows)).selectExpr(
        "*", "'x' AS n_lines"
    )
    cleaned_df = drop_repeated_lines(documents_df, min_length, min_documents)
    assert row_counts(cleaned_df, *RESULT_COLUMNS) == brute_force(
        rows, min_length, min_documents
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]


def test_keep_bitmap_stores_transition_indices(spark):
    rows = [(1, "a\nb\nX\nY\nc\nd\ne\nX\nf"), (2, "x\ny\nx")]
    (bitmap,) = build_keep_bitmaps(
        corpus(spark, rows), min_length=1, min_documents=2
    ).collect()
    assert (bitmap.doc_id, bitmap.flips) == (1, [2, 4, 7, 8])


def test_empty_input(spark):
    assert drop_repeated_lines(corpus(spark, [])).isEmpty()
