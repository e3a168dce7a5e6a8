"""Encode batches of texts as token ids, using a cache to avoid tokenizing the same word repeatedly."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from liftwatch.llm.texts import bytes_to_texts, texts_to_bytes

# An encoder clears its cache once the cached words and token ids exceed this many bytes.
_REMEMBERED_BYTES = 24 << 20

# Longer byte sequences, such as sentences without spaces, are unlikely to recur and are never cached.
_LONGEST_WORD = 64

# Lookup batch size: covers a typical slice of prose in one pass while keeping hash tables small for very long texts.
_WORDS_AT_ONCE = 1 << 19

# Uncached words are tokenized in batches of this size to amortize the per-call overhead.
_WORDS_PER_CALL = 128


class Encoder:
    """Produces the ids of ``tokenizer.encode(text, add_special_tokens=False)``, faster for plain byte-level BPE."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._token_bytes = (
            _token_bytes(tokenizer) if _supports_wordwise_encoding(tokenizer) else None
        )
        self._forget()

    @property
    def remembered_bytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._token_bytes is None:
            return [np.array(self._ids_of(text), "<u4") for text in texts]
        data, offsets = texts_to_bytes(texts)
        splits = _safe_split_mask(data)
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        words = bytes_to_texts(data, splits)
        batches = (
            words[i : i + _WORDS_AT_ONCE].dictionary_encode()
            for i in range(0, len(splits), _WORDS_AT_ONCE)
        )
        encoded = pa.concat_arrays(
            [
                self._ids_by_word(batch.dictionary).take(batch.indices)
                for batch in batches
            ]
        )
        return np.split(
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(splits, offsets[1:-1])],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.chunked_array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_by_word(self, words: pa.Array) -> pa.Array:
        # Keep the hash table small by building it on the current batch and probing it with the larger cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        lengths = pc.binary_length(words).to_numpy()
        cacheable = misses[lengths[misses] <= _LONGEST_WORD]
        oversized = misses[lengths[misses] > _LONGEST_WORD]
        misses = np.concatenate([cacheable, oversized])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        # Release the unused hash table memory before copying the ids to reduce peak memory usage.
        pa.default_memory_pool().release_unused()
        ids = pa.concat_arrays([self._ids, self._tokenized(words.take(misses))])
        self._words = pa.chunked_array([*self._words.chunks, words.take(cacheable)])
        self._ids = ids[: len(self._words)]
        if self.remembered_bytes > _REMEMBERED_BYTES:
            self._forget()
        return ids.take(cache_indices)

    def _tokenized(self, words: pa.Array) -> pa.Array:
        """Concatenate words where no token can span them, tokenize, then split the ids per word by byte length."""
        data, offsets = texts_to_bytes(words)
        is_start = ~_safe_split_mask(data)[offsets]
        is_start[::_WORDS_PER_CALL] = True
        ids = np.fromiter(
            itertools.chain.from_iterable(
                map(self._ids_of, bytes_to_texts(data, offsets[is_start]))
            ),
            "<u4",
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )

    def _ids_of(self, text: pa.Scalar) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.as_py()], add_special_tokens=False
        )[0].ids


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never span a :func:`_safe_split_mask` boundary."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            getattr(model, attr, None)
            for attr in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(model.token_to_id(byte) is not None for byte in splitter.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added
        )
        and not any(token.single_word for token in added)
        and not any(
            _safe_split_mask(np.frombuffer(token.content.encode(), np.uint8)).any()
            for token in added
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths, indexed by id. A byte-level vocabulary represents each byte as one character."""
    lengths = {index: len(token) for token, index in tokenizer.get_vocab().items()}
    lengths |= {
        index: len(token.content.encode())
        for index, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 through ``len(data)``, marking boundaries that no token can span.

    It is safe to split before a space or newline that follows a visible character, and before punctuation that follows
    an ASCII letter or an ideograph in U+5000 to U+8FFF. Visible means printable ASCII or U+00C0 to U+07FF, with no
    whitespace in either range. All of these cases are easy to detect in UTF-8 bytes.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = is_visible[:-1] & ((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    before_punct = np.flatnonzero(
        (data[1:] == ord(".")) | (data[1:] == ord(",")) | (data[1:] == ord("!"))
    )
    lowercased = data[before_punct] | 0x20
    mask[before_punct + 1] = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    multibyte_starts = np.flatnonzero(data[:-5] >= 0xE5)
    cjk_ends = multibyte_starts[data[multibyte_starts] <= 0xE8] + 3
    for punct in "。，":
        mask[
            cjk_ends[
                np.all(
                    [
                        data[cjk_ends + i] == byte
                        for i, byte in enumerate(punct.encode())
                    ],
                    axis=0,
                )
            ]
        ] = True
    return mask
