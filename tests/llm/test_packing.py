"""Test that sequence packing preserves all token IDs, follows the sum-of-squares heuristic, and keeps padding low."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftwatch.llm import encoding
from liftwatch.llm.encoding import Encoder
from liftwatch.llm.packing import (
    Piece,
    best_fill_level,
    fill_windows,
    pack_documents,
    pad_sequences,
)
from liftwatch.llm.texts import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    corpus,
    make_prose,
    make_cjk_text,
    with_clashing_columns,
)

PATH = resolve_tokenizer_path("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)
ENCODER = Encoder(TOKENIZER)
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\u00a0",
    "\u0085",
    "\u3000",
    "a",
    "é",
    "中",
    "'s",
    "1",
    "!",
    "<|endoftext|>",
]
EDGE_CASE_STRINGS += [".", ",", "...", "Z", "'", "`", "{", "@", "的", "国", "。", "，"]


def ids_of(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(texts):
    batch = pa.array(["skipped", *texts])[1:]
    assert [ids.tolist() for ids in ENCODER.encode(batch)] == [
        ids_of(text) for text in texts
    ]


def test_encoder_resets_word_cache_when_full(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 1200)
    for text in (make_prose(seed, 20) for seed in range(5)):
        assert ENCODER.encode(pa.array([text]))[0].tolist() == ids_of(text)
        assert ENCODER.remembered_bytes <= 1200


def test_memory_is_bounded_for_texts_without_spaces(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 200_000)
    encoder = Encoder(TOKENIZER)
    baseline_bytes = pa.total_allocated_bytes()
    for seed in range(40):
        texts = [
            make_cjk_text(seed, 5000),
            make_cjk_text(-seed, 5000).replace("。", "").replace("，", ""),
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
            map(ids_of, texts)
        )
        assert pa.total_allocated_bytes() - baseline_bytes < 300_000


@pytest.mark.parametrize("words", [0, 1, 7, 8, 9, 50])
def test_encodes_texts_exceeding_lookup_batch_size(monkeypatch, words):
    monkeypatch.setattr(encoding, "_WORDS_AT_ONCE", 8)
    texts = [make_prose(words, words), "", make_prose(-words, words)]
    assert [ids.tolist() for ids in ENCODER.encode(pa.array(texts))] == [
        ids_of(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    text = "Two  Words\nand more"
    assert Encoder(tokenizer).encode(pa.array([text]))[0].tolist() == ids_of(
        text, tokenizer
    )


@given(st.lists(st.integers(0, 4), min_size=9, max_size=9), st.integers(1, 9))
@settings(deadline=None, database=None)
def test_best_fill_level_minimizes_sum_of_squares(open_windows, size):
    counts = np.array([0, *open_windows, 0])

    def compute_sum_of_squares(level):
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + size] += 1
        return (updated_counts[1:-1] ** 2).sum()

    candidate_levels = [
        level for level in range(len(counts) - size) if level == 0 or counts[level]
    ]
    assert best_fill_level(counts, size) == min(
        candidate_levels, key=lambda level: (compute_sum_of_squares(level), -level)
    )


@pytest.mark.parametrize(
    ("min_gap", "max_open", "most_padding"),
    [(64, 1000, 0.03), (1, 1000, 0.001), (4, 5, 0.15)],
)
def test_windows_contain_all_tokens_within_padding_limit(
    min_gap, max_open, most_padding
):
    sizes = random.Random(0).choices(range(1, 200), k=3000)
    documents = (
        Piece(doc_id, size, 0, bytes(4 * size)) for doc_id, size in enumerate(sizes)
    )
    windows = list(fill_windows(documents, 64, min_gap, max_open))
    fill_levels = [sum(piece.length for piece in window) for window in windows]
    assert (
        sum(fill_levels) == sum(sizes)
        and 0 < min(fill_levels)
        and max(fill_levels) == 64
    )
    assert 1 - sum(fill_levels) / (64 * len(fill_levels)) < most_padding
    if min_gap == 64:
        assert sum(map(len, windows)) == sum(-(-size // 64) for size in sizes)


def test_exceeding_max_open_closes_only_fullest_window():
    documents = (Piece(size, size, 0, bytes(4 * size)) for size in [40, 50, 45, 24, 19])
    closed_windows = [
        [piece.doc_id for piece in window]
        for window in fill_windows(documents, 64, 64, max_open=2)
    ]
    assert closed_windows == [[50], [40, 24], [45, 19]]


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    rows = [(doc_id, make_prose(doc_id, doc_id * 7 % 150)) for doc_id in range(300)]
    pieces_df = pack_documents(corpus(spark, rows), PATH, window=128)
    documents = defaultdict(list)
    sequences = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        assert (piece.start, len(piece.ids)) == (
            len(documents[piece.doc_id]),
            4 * piece.length,
        )
        documents[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in pieces_df.orderBy("offset").collect():
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert documents == {doc_id: [*ids_of(text), 0] for doc_id, text in rows}
    padded = {
        row[0]: np.frombuffer(row.ids, "<u4").tolist()
        for row in pad_sequences(pieces_df, 128, 7).collect()
    }
    assert padded == {
        sequence_id: ids + [7] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert max(map(len, sequences.values())) == 128


def test_packs_all_edge_case_rows(spark):
    pieces_df = pack_documents(
        with_clashing_columns(corpus(spark, EDGE_CASE_ROWS)), PATH
    )
    lengths = [(doc_id, len(ids_of(text)) + 1) for doc_id, text in EDGE_CASE_ROWS]
    assert row_counts(pieces_df.filter("start = 0"), "doc_id", "doc_tokens") == Counter(
        lengths
    )
    assert pieces_df.selectExpr("sum(length)").first()[0] == sum(
        length for _, length in lengths
    )


def test_packing_is_deterministic_when_task_retry_reorders_rows(spark):
    rows = [(doc_id, make_prose(doc_id, doc_id)) for doc_id in range(60)]
    forward_df, reversed_df = (
        pack_documents(corpus(spark, input_rows).coalesce(1), PATH, 64)
        for input_rows in (rows, rows[::-1])
    )
    assert row_counts(forward_df) == row_counts(reversed_df)


def test_empty_input(spark):
    pieces_df = pack_documents(corpus(spark, []), PATH)
    assert pieces_df.isEmpty() and pad_sequences(pieces_df).isEmpty()
