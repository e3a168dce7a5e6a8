"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from liftwatch.llm import golay
from liftwatch.llm.simhash import (
    drop_near_duplicates,
    fingerprint_edges,
    near_duplicates,
)
from liftwatch.scratch import scratch_tables
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    corpus,
    make_prose,
    with_clashing_columns,
)

ORIGINAL = make_prose("original", 400).split()
EDITED = [
    (100 + i, " ".join([*ORIGINAL[:i], "EDIT", *ORIGINAL[i + 1 :]]))
    for i in range(0, 400, 4)
]
ROWS = [
    *EDGE_CASE_ROWS,
    *EDITED,
    (10, "one"),
    (11, "One  two"),
    *((doc_id, "the same") for doc_id in range(1000, 1150)),
]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def near_pairs(values, max_distance):
    pairs = itertools.combinations(sorted(set(values)), 2)
    return {
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    }


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[left] | component_by_node[right], merged
            )
    return component_by_node


def test_golay_code_is_perfect():
    words = np.arange(1 << golay.WORD_BITS)
    assert set(np.bincount(golay.decode(words))) == {2048}
    assert not golay.decode(golay.flips(golay.WORD_BITS, 3)).any()


@pytest.mark.parametrize(
    ("distance", "bucket_size"),
    [
        (0, 9999),
        (1, 9999),
        (2, 9999),
        (3, 9999),
        (4, 9999),
        (1, 1),
        (2, 0),
        (2, 3),
        (3, 2),
    ],
)
def test_fingerprint_edges_preserve_components_without_false_positives(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in itertools.count()
    )
    values = {
        to_signed_int64(centre ^ mask)
        for centre in centres
        for mask in [0, *itertools.islice(flip_masks, 12)]
    }
    with scratch_tables(spark) as materialize:
        fingerprints = materialize(
            spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
        )
        edges = set(
            map(
                tuple,
                fingerprint_edges(
                    fingerprints, distance, bucket_size, materialize
                ).collect(),
            )
        )
    expected = near_pairs(values, distance)
    assert edges == expected if bucket_size > len(values) else edges <= expected
    assert components(values, edges) == components(values, expected)


@pytest.fixture(scope="module")
def expected_groups():
    """Return (doc_id, fingerprint, group members) for each row."""
    rows = [(doc_id, simhash(text)) for doc_id, text in ROWS]
    fingerprints = [value for _, value in rows]
    groups = components(fingerprints, near_pairs(fingerprints, 2))
    return [
        (doc_id, value, tuple(row for row in rows if row[1] in groups[value]))
        for doc_id, value in rows
    ]


def min_doc_id(members):
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def test_near_duplicates_groups_edited_duplicate_and_edge_case_texts(
    spark, expected_groups
):
    groups = near_duplicates(with_clashing_columns(corpus(spark, ROWS)), bucket_size=4)
    expected = Counter(
        (doc_id, value, min_doc_id(members), len(members))
        for doc_id, value, members in expected_groups
    )
    assert (
        row_counts(groups, "doc_id", "fingerprint", "component_id", "group_size")
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, expected_groups):
    documents = with_clashing_columns(corpus(spark, ROWS))
    deduped = drop_near_duplicates(documents)
    assert deduped.columns == documents.columns
    assert row_counts(deduped, "doc_id") == Counter(
        (min_doc_id(members),) for members in {row[2] for row in expected_groups}
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()
