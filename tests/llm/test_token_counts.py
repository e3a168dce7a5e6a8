"""Test token counts against a reference WordPiece tokenizer that materializes the tokens."""

import tracemalloc
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from liftwatch.llm import token_counts
from liftwatch.llm.texts import resolve_tokenizer_path
from liftwatch.llm.token_counts import (
    PieceAutomaton,
    TokenCountCache,
    count_tokens,
    read_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    corpus,
    make_cjk_text,
    with_clashing_columns,
)

PIECES = st.tuples(
    st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=5)
).map("".join)


def word_piece_tokenizer(vocabulary):
    token_to_id = {token: index for index, token in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.normalizer = normalizers.BertNormalizer(
        clean_text=False, strip_accents=False, lowercase=False
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@given(
    st.sets(PIECES, max_size=40),
    st.booleans(),
    st.lists(st.text("abc", min_size=1, max_size=14), min_size=20),
)
@settings(max_examples=200, deadline=None, database=None)
def test_automaton_count_equals_greedy_longest_match(
    vocabulary, include_alphabet, words
):
    vocabulary |= {"a", "b", "c", "##a", "##b", "##c"} if include_alphabet else set()
    automaton = PieceAutomaton(vocabulary)
    tokenizer = word_piece_tokenizer(vocabulary)
    for word in words:
        token_ids = tokenizer.encode(word).ids
        assert automaton.count(word) == (None if token_ids == [0] else len(token_ids))


def test_automaton_does_not_backtrack_on_long_partial_matches():
    assert (
        PieceAutomaton(["a", "##a", "##" + "a" * 20_000 + "b"]).count("a" * 200_000)
        == 200_000
    )


def test_count_tokens_matches_reference_on_sample_and_edge_case_texts(
    spark, sample_data
):
    vocabulary = read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))
    rows = (
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows += [*EDGE_CASE_ROWS, (0, make_cjk_text(0, 2000))]
    tokenizer = word_piece_tokenizer(vocabulary)
    expected = Counter()
    for doc_id, text in rows:
        encoded = tokenizer.encode(text or "")
        expected[
            doc_id, len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)
        ] += 1
    result = count_tokens(
        with_clashing_columns(corpus(spark, rows)).selectExpr("*", "'x' AS n_tokens"),
        vocabulary,
    )
    assert row_counts(result, "doc_id", "n_words", "n_tokens", "n_unknown") == expected


def test_cache_memory_is_bounded_for_unspaced_text_and_high_cardinality_words(
    monkeypatch,
):
    monkeypatch.setattr(token_counts, "_REMEMBERED_BYTES", 100_000)
    cache = TokenCountCache(PieceAutomaton(["a"]))
    texts = [
        *(make_cjk_text(seed, 10_000) for seed in range(10)),
        " ".join(map(str, range(50_000))),
        "a " * 1_000_000,
    ]
    tracemalloc.start()
    try:
        word_counts = [cache.of_text(text)[0] for text in texts]
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        word_counts == [10_000] * 10 + [50_000, 1_000_000]
        and current_bytes < 150_000
        and peak_bytes < 1_500_000
    )
    assert max(map(len, cache)) < 10


def test_read_vocabulary_loads_wordpiece_files_and_rejects_byte_bpe(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n")
    word_piece_tokenizer(["un", "##do"]).save(str(tmp_path / "tokenizer.json"))
    assert read_vocabulary(str(tmp_path / "vocab.txt")) == ["un", "##do"]
    assert read_vocabulary(str(tmp_path / "tokenizer.json")) == ["[UNK]", "un", "##do"]
    with pytest.raises(ValueError, match="not a word-piece vocabulary"):
        read_vocabulary(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(corpus(spark, []), ["a"]).isEmpty()
