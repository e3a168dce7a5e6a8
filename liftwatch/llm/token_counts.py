"""Linear-time WordPiece token counting without materializing the tokens (based on Song et al., 2021).

Greedy WordPiece tokenization takes the longest matching piece and restarts, which requires backtracking. Here the
vocabulary is a trie in which each node precomputes the outcome of a mismatch on the next character: the number of
pieces emitted (failure pops) and the node to resume from (failure link). Each character is therefore read only once.
"""

from __future__ import annotations

import json
import re
import sys
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from liftwatch.llm.texts import with_udf_fields

CONTINUES = "##"

# Trie roots for word-initial and continuation pieces, and the dead state for words that cannot be tokenized.
_BEGINNING, _CONTINUING, _STUCK = 0, 1, -1

# After splitting on whitespace, each punctuation mark, ASCII symbol, CJK ideograph or run of other characters is a word.
_IDEOGRAPHS = r"㐀-䶿一-鿿豈-﫿\U00020000-\U0002FA1F"
_ALONE = r"\p{P}!-/:-@\[-`{-~" + _IDEOGRAPHS
_WORD = rf"[{_ALONE}]|[^{_ALONE}]+"

# Long texts are split on whitespace one chunk at a time.
_STRETCH = re.compile(r".{1,65536}\S*", re.DOTALL)

# Per-task cache limits: the maximum key length in characters, and the size in bytes at which the cache is cleared.
_LONGEST_RUN = 48
_REMEMBERED_BYTES = 64 << 20
_BYTES_PER_ENTRY = 80

# Word, token and unknown-word counts are packed as digits of one integer in this base, so a single sum adds all three.
_BASE = 1 << 32


class PieceAutomaton:
    """A trie with failure links over a WordPiece vocabulary, where continuation pieces are prefixed with ``##``."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(piece) for piece in vocabulary if piece.removeprefix(CONTINUES)
        }
        self._failure, self._popped = [_STUCK] * len(self._children), [0] * len(
            self._children
        )
        queue = deque([_BEGINNING, _CONTINUING])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _CONTINUING, 1
                else:
                    self._failure[node], num_popped = self._follow(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + num_popped

    def count(self, word: str) -> int | None:
        """Return the number of greedy longest-match pieces in ``word``, or None if it cannot be tokenized."""
        node, num_pieces = _BEGINNING, 0
        for character in word:
            node, num_popped = self._follow(node, character)
            num_pieces += num_popped
        while node > _CONTINUING:
            node, num_pieces = self._failure[node], num_pieces + self._popped[node]
        return None if node == _STUCK else num_pieces

    def _follow(self, node: int, character: str) -> tuple[int, int]:
        """Consume one character and return the next node and the number of pieces emitted."""
        num_popped = 0
        while node != _STUCK:
            if character in self._children[node]:
                return self._children[node][character], num_popped
            node, num_popped = self._failure[node], num_popped + self._popped[node]
        return _STUCK, num_popped

    def _insert(self, piece: str) -> int:
        node = _CONTINUING if piece.startswith(CONTINUES) else _BEGINNING
        for character in piece.removeprefix(CONTINUES):
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a SentencePiece ``.model``, a WordPiece ``.json``, or a file with one piece per line.

    SentencePiece marks word-initial pieces instead of continuations. Its single characters are allowed in any position.
    """
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        converted = [
            piece[1:] if piece.startswith("▁") else CONTINUES + piece
            for piece in pieces
        ]
        return sorted(
            {*converted, *(piece for piece in pieces if len(piece) == 1)} - {""}
        )
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return content.split()
    model = json.loads(content)["model"]
    if model.get("continuing_subword_prefix") != CONTINUES:
        raise ValueError(f"{path} is not a word-piece vocabulary")
    return list(model["vocab"])


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` (words that cannot be tokenized, counted as one token each).

    Words are split on whitespace, and each punctuation mark or ideograph is a separate word. Case is preserved and
    there is no maximum word length.

    Null or empty text gets zero counts. Rows are processed independently, so ids and duplicates have no effect.
    """
    automaton = PieceAutomaton(vocabulary)
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_udf_fields(
        documents, lambda: TokenCountCache(automaton).of_text, schema
    )


class TokenCountCache(dict):
    """A cache of packed counts for whitespace-delimited strings, computed on first access."""

    def __init__(self, automaton: PieceAutomaton) -> None:
        super().__init__()
        self._automaton = automaton
        self._words_in = regex.compile(_WORD).finditer
        self._bytes = 0

    def of_text(self, text: str) -> tuple[int, int, int]:
        """Return the number of words, tokens and unknown words in ``text``."""
        packed_counts = sum(
            sum(map(self.__getitem__, chunk[0].split()))
            for chunk in _STRETCH.finditer(text)
        )
        return (
            packed_counts % _BASE,
            packed_counts // _BASE % _BASE,
            packed_counts // _BASE**2,
        )

    def __missing__(self, key: str) -> int:
        packed_counts = 0
        for word in self._words_in(key):
            num_pieces = self._automaton.count(word[0])
            packed_counts += 1 + _BASE * (num_pieces or 1 + _BASE)
        if len(key) <= _LONGEST_RUN:
            if self._bytes > _REMEMBERED_BYTES:
                self.clear()
                self._bytes = 0
            self[key] = packed_counts
            self._bytes += sys.getsizeof(key) + _BYTES_PER_ENTRY
        return packed_counts
