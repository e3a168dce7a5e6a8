"""Test decontamination against a brute-force comparison of all document-item pairs."""

import random
import re
from collections import Counter

import pytest

from liftwatch.llm import sieve
from liftwatch.llm.decontamination import (
    contaminations,
    documents_per_item,
    drop_contaminated,
)
from liftwatch.operators import frames
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    corpus,
    make_prose,
    with_clashing_columns,
)
from tests.support import AS_IF_LARGE, settings

TEMPLATE = "which of the following statements is true about"
ITEMS = [
    (
        item_id,
        f"{TEMPLATE * (item_id % 2)} {make_prose(('item', item_id), 3 + 3 * item_id)}",
    )
    for item_id in range(25)
]


def make_contaminated_documents():
    """Yield documents with a reformatted benchmark item (whole, truncated or split) at the start, middle or end."""
    rng = random.Random(0)
    for doc_id in range(100, 400):
        words = rng.choice(ITEMS)[1].split()
        words = words[: round(len(words) * rng.choice([0.5, 0.75, 0.8, 0.85, 0.9, 1]))]
        words.insert(
            rng.randrange(len(words)), make_prose(doc_id, rng.choice([0, 0, 200]))
        )
        quote = rng.choice([" ", ",\n", " — "]).join(words).upper()
        yield doc_id, f"{make_prose((doc_id, 0), rng.choice([0, 300]))} «{quote}» {make_prose((doc_id, 1), doc_id % 2 * 50)}"


def brute_force(rows, items, threshold):
    def get_shingles(words, width):
        return set(zip(*(words[offset:] for offset in range(width))))

    matches = Counter()
    items = [
        (item_id, re.findall(r"[^\W_]+", (text or "").lower()))
        for item_id, text in set(items)
    ]
    for doc_id, text in set(rows):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        doc_shingles = {
            width: get_shingles(words, width)
            for width in {min(len(item), 5) for _, item in items}
        }
        for item_id, item in items:
            item_shingles = get_shingles(item, min(len(item), 5))
            if (
                item_shingles
                and (n_shared := len(item_shingles & doc_shingles[min(len(item), 5)]))
                / len(item_shingles)
                >= threshold
            ):
                matches[doc_id, item_id, n_shared, len(item_shingles)] += 1
    return matches


@pytest.mark.parametrize(
    ("threshold", "sieve_words"),
    [(0.8, sieve.SIEVE_WORDS), (0.5, sieve.SIEVE_WORDS), (1, 2)],
)
def test_finds_exactly_the_pairs_meeting_threshold(
    spark, monkeypatch, threshold, sieve_words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    rows = list(make_contaminated_documents())
    matches_df = contaminations(
        corpus(spark, rows), corpus(spark, ITEMS, "item_id"), threshold=threshold
    )
    expected = brute_force(rows, ITEMS, threshold)
    assert (
        20 < len(expected)
        and row_counts(
            matches_df, "doc_id", "item_id", "shared_shingles", "item_shingles"
        )
        == expected
    )


def test_skewed_item_in_benchmark_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rows = [
        *make_contaminated_documents(),
        *(
            (doc_id, f"{make_prose(doc_id, 9)} {ITEMS[6][1]}")
            for doc_id in range(1000, 1400)
        ),
    ]
    with settings(spark, AS_IF_LARGE):
        matches_df = contaminations(
            corpus(spark, rows), corpus(spark, ITEMS, "item_id")
        )
    assert row_counts(
        matches_df, "doc_id", "item_id", "shared_shingles", "item_shingles"
    ) == brute_force(rows, ITEMS, 0.8)


def test_edge_case_rows_in_documents_and_benchmark(spark):
    items = [*EDGE_CASE_ROWS[:-2], (7, make_prose(5999, 20))]
    matches_df = contaminations(
        with_clashing_columns(corpus(spark, EDGE_CASE_ROWS)),
        corpus(spark, items, "item_id"),
    )
    assert row_counts(
        matches_df, "doc_id", "item_id", "shared_shingles", "item_shingles"
    ) == brute_force(EDGE_CASE_ROWS, items, 0.8)


def test_very_long_and_non_ascii_items(spark):
    items = [EDGE_CASE_ROWS[-1], (8, "àé ß 中文 Ελληνικά РУССКИЙ текст")]
    rows = [*EDGE_CASE_ROWS, (9, "— ÀÉ, ß 😀 中文 ελληνικά русский ТЕКСТ!")]
    matches_df = contaminations(corpus(spark, rows), corpus(spark, items, "item_id"))
    expected = brute_force(rows, items, 0.8)
    assert (
        len(expected) == 2
        and row_counts(
            matches_df, "doc_id", "item_id", "shared_shingles", "item_shingles"
        )
        == expected
    )


def test_single_word_item_is_reported_but_dropping_requires_opt_in(spark, caplog):
    documents_df = corpus(
        spark,
        [(1, "The end"), (2, "at the start"), (3, f"the {ITEMS[4][1]}"), (4, "there")],
    )
    benchmark_df = corpus(spark, [(0, "The"), ITEMS[4]], "item_id")
    assert set(
        row_counts(documents_per_item(contaminations(documents_df, benchmark_df)))
    ) == {(0, True, 3), (4, False, 1)}
    with pytest.raises(
        ValueError, match="item 0 is too short to be evidence, and is in 3 texts"
    ):
        drop_contaminated(documents_df, benchmark_df)
    assert set(
        row_counts(
            drop_contaminated(documents_df, benchmark_df, short_items="warn"), "doc_id"
        )
    ) == {(1,), (2,), (4,)}
    assert "item 0 is too short" in caplog.text
    assert set(
        row_counts(
            drop_contaminated(documents_df, benchmark_df, short_items="drop"), "doc_id"
        )
    ) == {(4,)}


def test_item_does_not_match_across_document_boundaries(spark):
    rows = [(1, "one two three"), (2, "four five")]
    items = [(1, "one two three four five")]
    assert contaminations(
        corpus(spark, rows).coalesce(1), corpus(spark, items, "item_id")
    ).isEmpty()


def test_drops_only_contaminated_rows(spark):
    documents_df = with_clashing_columns(corpus(spark, EDGE_CASE_ROWS))
    leaked_text = make_prose("same id", 30)
    cleaned_df = drop_contaminated(
        documents_df, corpus(spark, [(1, leaked_text)], "item_id")
    )
    assert cleaned_df.columns == documents_df.columns
    assert row_counts(cleaned_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_ROWS if row[1] != leaked_text
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], ITEMS), (ITEMS, [])], ids=["no documents", "no items"]
)
def test_empty_inputs(spark, rows, items):
    assert drop_contaminated(
        corpus(spark, rows), corpus(spark, items, "item_id")
    ).count() == len(rows)
