"""Near-duplicate detection with SimHash, using Golay-code keys for candidate generation.

A fingerprint is split into three segments in cyclic order. If two fingerprints differ in at most ``d`` bits, then by the
pigeonhole principle some segment has at most ``(d - 1) // 2`` bit errors and the next at most ``d // 2``. Each pair of
adjacent segments therefore forms a join key. A segment that must match exactly is used as is. One that may contain
errors is indexed by its nearest Golay codeword, and probed with the few codewords that those errors can decode to.
At ``d = 2`` this gives 3 index entries and about 16 lookups per fingerprint, and two unrelated fingerprints collide
with a probability of 1 in 700 million.

There are no false negatives. Fingerprints are deduplicated before the search, and hot buckets avoid pairwise comparison.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from liftwatch.functions import named
from liftwatch.llm import golay
from liftwatch.llm.sieve import apply_verdicts
from liftwatch.llm.texts import TEXT_HASH, text_udf_column
from liftwatch.operators.frames import broadcast_if_small, join_skewed_groups
from liftwatch.operators.graph import connected_components
from liftwatch.scratch import Materializer, scratch_tables, stored

MAX_DISTANCE = 4

# Maximum number of fingerprints in a bucket for pairwise comparison with each lookup. Larger buckets are hot.
BUCKET_SIZE = 32

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15

# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text``: the bitwise strict majority of its shingles' XXH64 hashes, including duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return text_udf_column(
        lambda: partial(_simhash, shingle_words=shingle_words), "bigint"
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    For each row, returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's smallest id),
    ``group_size`` (in rows) and ``leads`` (whether it is the canonical row). ``bucket_size`` never changes the result.

    Null and blank texts share fingerprint 0. Grouping depends only on the text, so duplicate rows fall in the same
    group and get the same result. A row with a null id is canonical only if all ids in its group are null. Ties on id
    are broken by the smallest ``text_hash``.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        key_columns = named(doc_id="doc_id", text_hash=TEXT_HASH)
        rows = materialize(
            documents.select(
                *key_columns, fingerprint(shingle_words).alias("fingerprint")
            )
        )
        min_key = "min(struct(doc_id IS NULL AS nameless, doc_id, text_hash))"
        nodes = materialize(
            rows.groupBy("fingerprint").agg(*named(copies="count(*)", first=min_key))
        )
        edges = fingerprint_edges(
            nodes.select("fingerprint"), max_distance, bucket_size, materialize
        )
        roots = connected_components(edges).selectExpr(
            "user_id AS fingerprint", "component_id AS root"
        )
        duplicates = nodes.join(roots, "fingerprint", "left").filter(
            "root IS NOT NULL OR copies > 1"
        )
        nodes = materialize(
            duplicates.selectExpr(
                "fingerprint", "copies", "first", "nvl(root, fingerprint) AS root"
            )
        )
        groups = materialize(
            nodes.groupBy("root").agg(
                *named(size="count(*)", members="sum(copies)", leader="min(first)")
            )
        )
        grouped = join_skewed_groups(nodes, groups, "root")
        nodes = materialize(
            grouped.selectExpr("fingerprint", "copies AS size", "members", "leader")
        )
        result = join_skewed_groups(rows, nodes, "fingerprint").selectExpr(
            "doc_id",
            "text_hash",
            "fingerprint",
            "nvl(leader.doc_id, doc_id) AS component_id",
            "nvl(members, 1) AS group_size",
            "members IS NULL OR (doc_id <=> leader.doc_id AND text_hash = leader.text_hash) AS leads",
        )
        return stored(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one canonical row, with all its columns, from each :func:`near_duplicates` group."""
    groups = near_duplicates(documents, shingle_words, max_distance)
    return apply_verdicts(
        documents, groups.filter("group_size > 1").withColumnRenamed("leads", "stays")
    )


def fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return edges that connect, directly or transitively, all fingerprints within ``max_distance`` bits of each other.

    Each edge has ``source < target`` and spans at most ``max_distance`` bits. Two nearby fingerprints each probe one of
    the other's buckets. They get a direct edge unless both buckets are hot, in which case both fingerprints go through
    :func:`_edges_via_midpoints`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance lies between 0 and {MAX_DISTANCE}")

    def generate_keys(lookup: bool) -> DataFrame:
        key_fn = partial(_keys, max_distance=max_distance, lookup=lookup)
        return fingerprints.mapInArrow(key_fn, "key bigint, fingerprint bigint")

    entries = materialize(generate_keys(lookup=False))
    hot_keys = materialize(
        entries.groupBy("key").count().filter(f"count > {bucket_size}").select("key")
    )
    hot_keys = broadcast_if_small(hot_keys, hot_keys.count())
    small_buckets = entries.join(hot_keys, "key", "left_anti").selectExpr(
        "key", "fingerprint AS other"
    )
    candidates = (
        generate_keys(lookup=True)
        .join(hot_keys, "key", "left_anti")
        .join(small_buckets, "key")
        .drop("key")
    )
    hot_fingerprints = (
        entries.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
    )
    return (
        candidates.unionByName(_edges_via_midpoints(hot_fingerprints, max_distance))
        .filter(f"bit_count(fingerprint ^ other) BETWEEN 1 AND {max_distance}")
        .selectExpr(
            "least(fingerprint, other) AS source",
            "greatest(fingerprint, other) AS target",
        )
        .distinct()
    )


def _edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect a dense cluster of fingerprints in linear time.

    Any two nearby fingerprints share a midpoint in Hamming space. Every fingerprint that reaches a midpoint is near its
    hub, the smallest fingerprint within half the distance, so edges to the hub give the same connectivity as all pairs.
    """

    def expand_midpoints(radius: int) -> DataFrame:
        masks = ", ".join(f"{mask}L" for mask in golay.flips(64, radius))
        return fingerprints.selectExpr("*", f"explode(array({masks})) mask").selectExpr(
            "*", "fingerprint ^ mask AS midpoint"
        )

    hubs = (
        expand_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(*named(other="min(fingerprint)"))
    )
    return (
        expand_midpoints(max_distance - max_distance // 2)
        .join(hubs, "midpoint")
        .select("fingerprint", "other")
    )


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted)), itertools.repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _keys(
    batches: Iterator[pa.RecordBatch], max_distance: int, lookup: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index keys or, with ``lookup``, the keys to probe for nearby fingerprints."""
    tolerances = max(max_distance - 1, 0) // 2, max_distance // 2

    def get_codes(values: np.ndarray, segment: int, tolerance: int) -> np.ndarray:
        bit_offset, width = _SEGMENTS[segment % len(_SEGMENTS)]
        words = (values[:, None] >> bit_offset) & ((1 << width) - 1)
        return (
            golay.decode(words ^ golay.flips(width, tolerance if lookup else 0))
            if tolerance
            else words
        )

    for batch in batches:
        for values in np.array_split(
            batch["fingerprint"].to_numpy(), len(batch) // 512 + 1
        ):
            for segment in range(len(_SEGMENTS)):
                left, right = (
                    get_codes(values, segment + i, tolerance)
                    for i, tolerance in enumerate(tolerances)
                )
                keys = (
                    ((segment << golay.WORD_BITS) | left[:, :, None]) << golay.WORD_BITS
                ) | right[:, None, :]
                keys = np.sort(
                    keys.reshape(len(values), left.shape[1] * right.shape[1])
                )
                rows, cols = np.nonzero(np.diff(keys, prepend=-1))
                yield pa.record_batch(
                    {"key": keys[rows, cols], "fingerprint": values[rows]}
                )
