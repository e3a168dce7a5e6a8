"""Pack tokenized documents into training windows using sum-of-squares bin packing (Csirik et al., 2006).

The algorithm is online, so each partition is tokenized and packed in a single pass with no shuffle.
"""

from __future__ import annotations

import itertools
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from liftwatch.functions import named
from liftwatch.llm.encoding import Encoder
from liftwatch.llm.texts import TEXT, iter_slices

_ID_BYTES = 4
_SEQUENCES_PER_PARTITION = 1 << 32
_PIECES_PER_BATCH = 2048
_PIECE_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    }
    | {"ids": pa.binary()}
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at index ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, begin: int, end: int) -> Piece:
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + begin,
            self.ids[begin * _ID_BYTES : end * _ID_BYTES],
        )


Window = list[Piece]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    separator_id: int = 0,
    min_gap: int = 16,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and pack it into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and the ``ids`` as little-endian 32-bit integers. Sequence ids are
    unique but not consecutive. See :func:`fill_windows` for ``min_gap`` and ``max_open``.

    A null or empty text yields only the separator, and a long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Other columns are dropped.
    """
    if min(window, min_gap, max_open) < 1:
        raise ValueError("window, min_gap and max_open must be at least 1")
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = fill_windows(
            _tokenized(batches, tokenizer_json.value, separator_id),
            window,
            min_gap,
            max_open,
        )
        return _to_record_batches(
            windows, TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        )

    # Row order must be deterministic across task retries. Sorting by hash also mixes sizes, which helps the packing.
    rows = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    return rows.sortWithinPartitions(xxhash64("doc_id"), "text").mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def pad_sequences(
    pieces: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``window``, the unpadded ``length`` and the piece ``offsets``."""
    padding_hex = padding_id.to_bytes(_ID_BYTES, "little").hex()
    return pieces.groupBy("sequence_id").agg(
        *named(
            ids=f"rpad(listagg(ids) WITHIN GROUP (ORDER BY offset), {window * _ID_BYTES}, X'{padding_hex}')",
            length="sum(length)",
            offsets="array_sort(collect_list(offset))",
        )
    )


def best_fill_level(counts: np.ndarray, piece_length: int) -> int:
    """Return the fill level where adding a piece minimizes the sum of squared ``counts``. Ties go to the fullest.

    ``counts[level]`` is the number of open windows at that fill level. Level 0 represents a new window and the last
    level a full one; neither is ever counted.
    """
    source_counts = counts[: len(counts) - piece_length]
    target_counts = counts[piece_length:]
    cost_delta = np.where(
        source_counts > 0,
        2 * (target_counts - source_counts) + 2,
        np.iinfo(counts.dtype).max,
    )
    cost_delta[0] = 2 * target_counts[0] + 1
    cost_delta[-1] -= 1
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def fill_windows(
    documents: Iterable[Piece], window: int, min_gap: int, max_open: int
) -> Iterator[Window]:
    """Split each document into full windows and place the remainder, unsplit, at the :func:`best_fill_level`.

    The fullest window is closed whenever more than ``max_open`` are open, which bounds task memory, and the rest are
    closed at the end. On closing, a gap of at least ``min_gap`` tokens is filled with pieces from the emptiest
    windows, split as needed. With ``min_gap=window`` remainders are never split.
    """
    open_windows = _OpenWindows(window)
    for document in documents:
        remainder = document.length % window
        for begin in range(0, document.length - remainder, window):
            yield [document.part(begin, begin + window)]
        if remainder == 0:
            continue
        level = best_fill_level(open_windows.counts, remainder)
        pieces = [
            *open_windows.take(level),
            document.part(document.length - remainder, document.length),
        ]
        if level + remainder == window:
            yield pieces
            continue
        open_windows.put(level + remainder, pieces)
        if open_windows.size > max_open:
            yield open_windows.close_fullest(min_gap)
    while open_windows.size:
        yield open_windows.close_fullest(min_gap)


class _OpenWindows:
    """Partially filled windows indexed by fill level, with ``counts`` per level. Level 0 is a new window."""

    def __init__(self, window: int) -> None:
        self.counts = np.zeros(window + 1, np.int64)
        self.size = 0
        self._by_level: dict[int, list[Window]] = defaultdict(list)

    def put(self, level: int, pieces: Window) -> None:
        if level > 0:
            self._by_level[level].append(pieces)
            self.counts[level] += 1
            self.size += 1

    def take(self, level: int) -> Window:
        if level == 0:
            return []
        self.counts[level] -= 1
        self.size -= 1
        return self._by_level[level].pop()

    def close_fullest(self, min_gap: int) -> Window:
        level = int(self.counts.nonzero()[0][-1])
        fullest = self.take(level)
        gap = len(self.counts) - 1 - level
        while self.size and gap >= min_gap:
            level = int(self.counts.nonzero()[0][0])
            *emptiest, piece = self.take(level)
            if piece.length > gap:
                emptiest.append(piece.part(gap, piece.length))
            fullest.append(piece.part(0, gap))
            self.put(level - fullest[-1].length, emptiest)
            gap -= fullest[-1].length
        return fullest


def _tokenized(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, separator_id: int
) -> Iterator[Piece]:
    # Spark already runs one task per core, so the tokenizer must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = Encoder(tokenizer)
    separator_bytes = separator_id.to_bytes(_ID_BYTES, "little")
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            for doc_id, token_ids in zip(
                batch["doc_id"][row_slice].to_pylist(),
                encoder.encode(batch["text"][row_slice]),
            ):
                yield Piece(
                    doc_id, len(token_ids) + 1, 0, token_ids.tobytes() + separator_bytes
                )


def _to_record_batches(
    windows: Iterable[Window], first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        (
            piece.doc_id,
            piece.start,
            piece.length,
            piece.doc_tokens,
            sequence_id,
            offset,
            piece.ids,
        )
        for sequence_id, pieces in enumerate(windows, first_sequence_id)
        for piece, offset in zip(
            pieces, itertools.accumulate((piece.length for piece in pieces), initial=0)
        )
    )
    while batch_rows := list(itertools.islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), _PIECE_SCHEMA)
