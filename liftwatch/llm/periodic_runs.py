"""Detect and collapse periodic runs (tandem repeats) of words, as found in spam and degenerate model output.

Every word in a run occurs several times within it, so a segment can be split at any word below that frequency. Splits
make more words rare, so pruning repeats until convergence. This eliminates ordinary prose, and only the remaining
segments are compared with themselves at every lag. Both steps are exact and take about O(n log n) time for n words,
regardless of the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct

from liftwatch.llm.spans import (
    WordSpans,
    find_words,
    non_whitespace_mask,
    numbered,
    expand_ranges,
    prefix_sums,
    word_codes,
)
from liftwatch.llm.texts import TEXT, bytes_to_texts, iter_slices, texts_to_bytes

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, n_dropped bigint, collapsed string"


def collapse_runs(
    documents: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add the detected ``runs`` to each row and collapse each run in ``text`` to its first period.

    Words are separated by ASCII whitespace and compared exactly. A run is a maximal span of at least ``min_words``
    words that repeats its smallest ``period`` at least ``min_repeats`` times. Runs may overlap or nest; they are
    ordered by ``start`` (a zero-based word index) and period. ``n_dropped`` words are removed, each with its preceding
    whitespace, and the rest of the text is unchanged.

    A null text stays null and has no runs. Rows are processed independently, so ids and duplicates have no effect.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")

    def collapse_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_and_collapse_runs(texts[row_slice], min_repeats, min_words)
                for row_slice in iter_slices(texts)
            ]
        )

    rows = documents.select(
        struct("*").alias("row"),
        arrow_udf(collapse_batch, _RESULT_SCHEMA)(expr(TEXT)).alias("found"),
    )
    output_row = (
        col("row")
        .withField("text", expr("IF(found.n_dropped > 0, found.collapsed, row.text)"))
        .withField("runs", col("found.runs"))
        .withField("n_dropped", col("found.n_dropped"))
    )
    return rows.select(output_row.alias("row")).select("row.*")


def run_report(collapsed: DataFrame) -> DataFrame:
    """Summarize each row of :func:`collapse_runs`: run count, longest run, and checksums of the runs and kept words.

    Ties for the longest run go to the first. ``exponent_milli`` is its length divided by its period, in thousandths.
    """
    serialized_runs = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    normalized_text = r"trim(regexp_replace(nvl(text, ''), r'[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+', ' '))"
    longest_run = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    return collapsed.selectExpr("doc_id", "text", "runs", longest_run).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length div longest.period AS exponent_milli",
        f"sha2({serialized_runs}, 256) AS runs_sha256",
        f"sha2({normalized_text}, 256) AS collapsed_sha256",
    )


def repetitive_segments(
    codes: np.ndarray, text_offsets: np.ndarray, min_count: int, min_words: int
) -> np.ndarray:
    """Return the starts and stops of each text's maximal segments where every word occurs at least ``min_count`` times.

    After a split, words are recounted in each child segment. If a child covers most of its parent, only the words that
    were split off are rechecked, since no others can have become rare. This avoids repeatedly recounting a segment
    that shrinks slowly.
    """
    stride = len(codes) + 1
    occurrences = np.sort(codes * stride + np.arange(len(codes)))
    is_long_enough = np.diff(text_offsets) >= min_words
    starts = text_offsets[:-1][is_long_enough]
    stops = text_offsets[1:][is_long_enough]
    segment_ids, candidate_positions = expand_ranges(starts, stops)
    converged = [np.zeros((2, 0), np.int64)]
    while len(starts):
        keys = np.sort(codes[candidate_positions] * stride + starts[segment_ids])
        keys = keys[np.diff(keys, prepend=-1) > 0]
        sizes = stops - starts
        low, high = np.searchsorted(
            occurrences, [keys, keys + sizes[np.searchsorted(starts, keys % stride)]]
        )
        is_rare = high - low < min_count
        split_points = (
            occurrences[expand_ranges(low[is_rare], high[is_rare])[1]] % stride
        )
        children = np.sort(
            [
                np.concatenate([starts, split_points + 1]),
                np.concatenate([stops, split_points]),
            ]
        )
        children = children[:, children[1] - children[0] >= min_words]
        parents = np.searchsorted(starts, children[0], "right") - 1
        is_unsplit = children[1] - children[0] == sizes[parents]
        converged.append(children[:, is_unsplit])
        parent_starts = starts[parents[~is_unsplit]]
        parent_stops = stops[parents[~is_unsplit]]
        starts, stops = children[:, ~is_unsplit]
        segment_ids, candidate_positions = _piece_or_complement_positions(
            starts, stops, parent_starts, parent_stops
        )
    return np.sort(np.concatenate(converged, axis=1))


def _piece_or_complement_positions(
    starts: np.ndarray,
    stops: np.ndarray,
    parent_starts: np.ndarray,
    parent_stops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each child segment's positions, or their complement within the parent segment if that is smaller."""
    use_complement = 2 * (stops - starts) > parent_stops - parent_starts
    range_ids, positions = expand_ranges(
        np.concatenate([np.where(use_complement, parent_starts, starts), stops]),
        np.concatenate(
            [
                np.where(use_complement, starts, stops),
                np.where(use_complement, parent_stops, stops),
            ]
        ),
    )
    return range_ids % max(len(starts), 1), positions


def scan_lags(codes: np.ndarray, segments: np.ndarray, min_repeats: int) -> np.ndarray:
    """Return the starts, stops and periods of all runs within the segments, with no minimum word count.

    For each lag, a segment is split into blocks of that length, and a run appears as consecutive equal blocks. Each
    prefix-doubling round covers lags from ``width`` to twice that, and ``ngram_ids`` identifies the spans of ``width``
    words, so two lookups compare a pair of blocks. Equal blocks inside an earlier run have that run's shorter period
    and are skipped.
    """
    ngram_ids = codes.copy()
    width = 1
    runs = np.zeros((3, 0), np.int64)
    while (
        segments := segments[:, segments[1] - segments[0] >= min_repeats * width]
    ).size:
        if width > 1:
            _, positions = expand_ranges(segments[0], segments[1] - width + 1)
            ngram_ids[positions] = numbered(
                ngram_ids[positions] * len(codes) + ngram_ids[positions + width // 2]
            )
        candidates = _find_equal_block_runs(ngram_ids, width, segments, min_repeats)
        covered_until = np.maximum.accumulate(np.append(0, runs[1]))[
            np.searchsorted(runs[0], candidates[0], "right")
        ]
        starts, stops, lags, segment_ids = candidates[:, covered_until < candidates[1]]
        starts -= _match_lengths(
            codes, starts - 1, -1, lags, starts - segments[0, segment_ids]
        )
        stops += _match_lengths(codes, stops, 1, lags, segments[1, segment_ids] - stops)
        runs = np.hstack(
            [
                runs,
                np.stack([starts, stops, lags])[
                    :, stops - starts >= min_repeats * lags
                ],
            ]
        )
        runs = runs[:, np.lexsort((runs[2], runs[0]))]
        width = 2 * width
    return runs


def _find_equal_block_runs(
    ngram_ids: np.ndarray, width: int, segments: np.ndarray, min_repeats: int
) -> np.ndarray:
    """Return the start, stop, lag and segment of each sequence of equal blocks long enough to be part of a run."""
    sizes = segments[1] - segments[0]
    segment_ids, lags = expand_ranges(
        width, np.minimum(2 * width, sizes // min_repeats + 1)
    )
    scan_ids, block_indices = expand_ranges(0, sizes[segment_ids] // lags - 1)
    block_lags = lags[scan_ids]
    block_starts = segments[0, segment_ids[scan_ids]] + block_indices * block_lags
    suffix_starts = block_starts + block_lags - width
    matches_next = (ngram_ids[block_starts] == ngram_ids[block_starts + block_lags]) & (
        ngram_ids[suffix_starts] == ngram_ids[suffix_starts + block_lags]
    )
    match_starts, match_stops, _ = find_words(
        matches_next, np.flatnonzero(block_indices == 0)
    )
    match_starts, match_stops = (
        bounds[match_stops - match_starts >= min_repeats - 2]
        for bounds in (match_starts, match_stops)
    )
    return np.stack(
        [
            block_starts[match_starts],
            block_starts[match_stops - 1] + 2 * block_lags[match_starts],
            block_lags[match_starts],
            segment_ids[scan_ids[match_starts]],
        ]
    )


def _match_lengths(
    codes: np.ndarray,
    starts: np.ndarray,
    step: int,
    lags: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive words from each start, in direction ``step``, that match the word one lag the opposite way."""
    lengths = np.minimum(max_lengths, lags)
    range_ids, distances = expand_ranges(0, lengths)
    positions = starts[range_ids] + step * distances
    is_mismatch = codes[positions] != codes[positions - step * lags[range_ids]]
    np.minimum.at(lengths, range_ids[is_mismatch], distances[is_mismatch])
    return lengths


def _find_and_collapse_runs(
    texts: pa.Array, min_repeats: int, min_words: int
) -> pa.Array:
    data, offsets = texts_to_bytes(texts)
    word_mask = non_whitespace_mask(data)
    words = find_words(word_mask, offsets)
    codes = word_codes(data[word_mask], words)
    segments = repetitive_segments(
        codes, words.firsts, min_repeats, max(min_repeats, min_words)
    )
    runs = scan_lags(codes, segments, min_repeats)
    starts, stops, periods = runs[:, runs[1] - runs[0] >= min_words]
    run_offsets = np.searchsorted(starts, words.firsts)
    fields = [
        starts - np.repeat(words.firsts[:-1], np.diff(run_offsets)),
        stops - starts,
        periods,
    ]
    runs_by_text = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(fields, _RUN_FIELDS)
    )
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=len(codes) + 1)
        for bounds in (starts + periods, stops)
    )
    dropped_indices = np.flatnonzero(np.cumsum(start_counts - stop_counts))
    dropped_counts = np.diff(np.searchsorted(dropped_indices, words.firsts))
    collapsed = _remove_words(
        data, offsets, words, dropped_indices, dropped_counts > 0
    ).cast(texts.type)
    return pa.StructArray.from_arrays(
        [runs_by_text, dropped_counts, collapsed], ["runs", "n_dropped", "collapsed"]
    )


def _remove_words(
    data: np.ndarray,
    offsets: np.ndarray,
    words: WordSpans,
    dropped_indices: np.ndarray,
    is_changed: np.ndarray,
) -> pa.Array:
    """Remove the words at ``dropped_indices``. Unchanged texts are left empty to avoid sending them back to the JVM."""
    starts = words.stops[dropped_indices - 1]
    stops = words.stops[dropped_indices]
    toggles = np.zeros(len(data) + 1, bool)
    toggles[starts] = True
    toggles[stops] ^= True
    keep_mask = (
        np.repeat(is_changed, np.diff(offsets))
        & ~np.logical_xor.accumulate(toggles)[:-1]
    )
    lengths = np.diff(
        offsets - prefix_sums(stops - starts)[np.searchsorted(stops, offsets, "right")]
    )
    return bytes_to_texts(data[keep_mask], prefix_sums(lengths * is_changed))
