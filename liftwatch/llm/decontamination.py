"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A thirty-word item has near-zero Jaccard similarity with a long document that quotes it, so their signatures would
rarely match. Instead, only the items are sketched, using their lowest shingle hashes. Each sketch is compared with all
of a document's shingles, and the fraction that matches estimates containment (Koslicki and Zabeti, 2019).

Items are partitioned by size in powers of two. A partition's sketch size exceeds the number of missing shingles allowed
for its largest item, so there are no false negatives. Candidates are then verified against the shingle text.
Documents are never shuffled, and the benchmark may be of any size: for a large one, scans use a bounded Bloom filter of
its hashes, and joins are salted so that an item quoted by much of the corpus does not cause task skew.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from liftwatch.functions import named
from liftwatch.llm.sieve import BloomFilter, apply_verdicts, probe_bloom_filter
from liftwatch.llm.texts import TEXT, TEXT_HASH, iter_slices, split_words
from liftwatch.operators.frames import join_skewed_groups, salted_join
from liftwatch.scratch import Materializer, scratch_tables, stored

_log = logging.getLogger(__name__)

# Minimum number of sketch hashes a document must match, so that one common phrase does not make it a candidate.
_MIN_MATCHES = 3

# Odd 64-bit golden-ratio multiplier for the rolling hash that combines word hashes into a shingle hash.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Size of a shingle row in narrow-row equivalents, used to decide whether the benchmark is small enough to broadcast.
_SHINGLE_ROW_WEIGHT = "1 + octet_length(shingle) div 16"

_DOCUMENT_KEY = f"struct(doc_id, {TEXT_HASH} AS text_hash)"
_ITEM_KEY = f"struct(item_id, {TEXT_HASH} AS text_hash)"


def contaminations(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``text_hash``, ``item_id``, ``shared_shingles``,
    ``item_shingles`` and their ratio, ``containment``. Words are alphanumeric runs, matched case-insensitively.

    An item with fewer than ``shingle_words`` words must appear in full and is flagged as ``short``. Texts that are null
    or have no words never match, on either side. Duplicate rows produce one pair, and null ids are preserved.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    min_containment = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.selectExpr(f"{_DOCUMENT_KEY} AS document", f"{TEXT} AS text")
    with scratch_tables(documents.sparkSession) as materialize:
        items = materialize(_ranked_shingles(benchmark, shingle_words, materialize))
        size_by_width = dict(
            items.groupBy("width")
            .agg(*named(rows=f"sum({_SHINGLE_ROW_WEIGHT})"))
            .collect()
        )
        widths = list(size_by_width)
        total_size = sum(size_by_width.values())
        sketches = materialize(_build_sketches(items, min_containment))
        probes = _extract_shingles(
            texts, widths, BloomFilter.of(sketches, "hash")
        ).select("document", "hash")
        candidates = materialize(
            salted_join(probes, sketches, "hash", total_size, materialize)
            .groupBy("document", "item", "needed")
            .count()
            .filter("count >= needed")
            .select("document", "item")
        )
        candidate_docs = (
            BloomFilter.of(candidates, "xxhash64(document)")
            .mark(texts, "xxhash64(document)")
            .filter("passes")
        )
        doc_shingles = _extract_shingles(
            candidate_docs.drop("passes"), widths, BloomFilter.of(items, "hash")
        )
        verified = (
            salted_join(
                candidates,
                items.select("item", "shingle", "size", "width"),
                "item",
                total_size,
                materialize,
            )
            .join(doc_shingles, ["document", "shingle"], "left_semi")
            .groupBy(
                "document", "item", "size", *named(short=f"width < {shingle_words:d}")
            )
            .count()
            .filter(f"size - count <= {_max_missing_shingles('size', min_containment)}")
            .selectExpr(
                "*",
                "count AS shared_shingles",
                "size AS item_shingles",
                "count / size AS containment",
            )
            .select(
                "document.*",
                "item.item_id",
                "shared_shingles",
                "item_shingles",
                "containment",
                "short",
            )
        )
        return stored(verified, "contaminations")


def documents_per_item(matches: DataFrame) -> DataFrame:
    """Count the ``documents`` matching each item in the output of :func:`contaminations`, keeping ``short``."""
    return matches.groupBy("item_id", "short").agg(*named(documents="count(*)"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    short_items: Literal["refuse", "warn", "drop"] = "refuse",
) -> DataFrame:
    """Drop rows matched by :func:`contaminations`, preserving all columns and duplicates in the remaining rows.

    An item shorter than a shingle, such as "The", does not indicate leakage and may match most of the corpus. If one
    matches, ``short_items`` controls whether to raise ``ValueError``, warn and keep its documents, or drop them.
    """
    matches = contaminations(documents, benchmark, shingle_words, threshold)
    if short_items != "drop":
        if (
            worst := documents_per_item(matches.filter("short"))
            .orderBy("documents", ascending=False)
            .first()
        ):
            message = f"benchmark item {worst.item_id} is too short to be evidence, and is in {worst.documents} texts"
            if short_items != "warn":
                raise ValueError(message)
            _log.warning("%s; no document is dropped for such an item", message)
        matches = matches.filter("NOT short")
    return apply_verdicts(
        documents, matches.selectExpr("doc_id", "text_hash", "false AS stays")
    )


def _max_missing_shingles(size: str, min_containment: Fraction) -> str:
    return f"({size} * {min_containment.denominator - min_containment.numerator} div {min_containment.denominator})"


def _ranked_shingles(
    benchmark: DataFrame, shingle_words: int, materialize: Materializer
) -> DataFrame:
    """Return each item's distinct shingles, with their count as ``size`` and their ``rank`` for sketch selection.

    Shingles shared by many items rank last. Otherwise, a document containing a common question template would be a
    candidate for every item that uses it.
    """
    texts = benchmark.selectExpr(f"{_ITEM_KEY} AS item", f"{TEXT} AS text").distinct()
    shingles = materialize(_extract_shingles(texts, range(1, shingle_words + 1), None))
    shared_hash_counts = (
        shingles.groupBy("hash").agg(*named(size="count(*)")).filter("size > 1")
    )
    joined = join_skewed_groups(
        shingles, materialize(shared_hash_counts), "hash"
    ).withColumnRenamed("size", "items")
    return joined.selectExpr(
        *shingles.columns,
        "count(*) OVER (PARTITION BY item) AS size",
        "row_number() OVER (PARTITION BY item ORDER BY items NULLS FIRST, hash) AS rank",
    )


def _build_sketches(items: DataFrame, min_containment: Fraction) -> DataFrame:
    """Select each item's lowest-ranked hashes, up to its partition's sketch size, with the match count ``needed``."""
    return (
        items.selectExpr("*", "shiftleft(1L, int(ceil(log2(size)))) AS partition_size")
        .selectExpr(
            "*",
            f"least(size, {_max_missing_shingles('partition_size', min_containment)} + {_MIN_MATCHES}) AS sketch_size",
        )
        .filter("rank <= sketch_size")
        .selectExpr(
            "hash",
            "item",
            f"sketch_size - {_max_missing_shingles('size', min_containment)} AS needed",
        )
    )


def _extract_shingles(
    texts: DataFrame, widths: Sequence[int], bloom_filter: BloomFilter | None
) -> DataFrame:
    """Extract each row's distinct shingles of the given widths that pass the Bloom filter, keyed by its first column.

    Without a filter, extract all shingles of the maximum width, or the whole text if it is shorter than that.
    """
    key = texts.schema[0]
    bloom_bits = bloom_filter and texts.sparkSession.sparkContext.broadcast(
        bloom_filter.to_numpy()
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                for shingles in _find_shingles(
                    batch["text"][row_slice], widths, bloom_bits and bloom_bits.value
                ):
                    row_keys = batch[key.name][row_slice].take(
                        shingles["owner"].combine_chunks()
                    )
                    yield from shingles.set_column(0, key.name, row_keys).to_batches()

    return texts.mapInArrow(
        process_batches,
        f"{key.name} {key.dataType.simpleString()}, hash bigint, shingle string, width int",
    )


def _find_shingles(
    texts: pa.Array, widths: Sequence[int], bloom_bits: np.ndarray | None
) -> Iterator[pa.Table]:
    vocabulary, word_ids, row_ids = split_words(texts)
    vocabulary = pc.utf8_lower(vocabulary)
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64)[word_ids]
    hashes = word_hashes
    for width in range(1, max(widths, default=0) + 1):
        if width > 1:
            hashes = hashes[:-1] * _ROLLING_HASH_MULTIPLIER + word_hashes[width - 1 :]
        if width not in widths:
            continue
        if bloom_bits is None:
            starts = np.flatnonzero(
                np.minimum(np.bincount(row_ids), max(widths))[row_ids[: len(hashes)]]
                == width
            )
        else:
            starts = probe_bloom_filter(bloom_bits, hashes.view(np.int64))
        starts = starts[row_ids[starts] == row_ids[starts + width - 1]]
        words = (vocabulary.take(word_ids[starts + offset]) for offset in range(width))
        columns = {
            "owner": row_ids[starts],
            "hash": hashes[starts].view(np.int64),
            "shingle": pc.binary_join_element_wise(
                *words, pa.scalar(" ", vocabulary.type)
            ),
            "width": np.full(len(starts), width, np.int32),
        }
        yield pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
