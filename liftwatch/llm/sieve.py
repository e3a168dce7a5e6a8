"""Bloom filter pre-filtering, to select documents by key without shuffling the text of all the others."""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct, xxhash64

from liftwatch.functions import named
from liftwatch.llm.texts import TEXT_HASH
from liftwatch.operators.frames import salted_join
from liftwatch.scratch import stored

# Maximum Bloom filter size in 64-bit words. Words are packed into pages, one per row, for a broadcast of up to 34 MB.
SIEVE_WORDS = 3_840_000
_PAGE_WORDS = 128

_HASHES_PER_WORD = 4

# Offsets of the three 6-bit fields in a hash that select which bits to set.
_BIT_FIELDS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    """A size-capped blocked Bloom filter over 64-bit hashes, with no false negatives and about 1% false positives.

    Beyond 15 million hashes the filter stops growing and its false positive rate rises. This affects performance but
    never correctness, because every probe is followed by an exact check.
    """

    pages: DataFrame
    size: int

    @staticmethod
    def needed_for(num_hashes: int) -> int:
        """Return the number of filters needed to hold ``num_hashes`` without exceeding their capacity."""
        return num_hashes // (_HASHES_PER_WORD * SIEVE_WORDS) + 1

    @classmethod
    def of(cls, df: DataFrame, hash_expr: str) -> BloomFilter:
        """Build a Bloom filter from the values of ``hash_expr`` in a materialized DataFrame."""
        size = min(df.count() // _HASHES_PER_WORD + 1024, SIEVE_WORDS)
        zero_words = df.sparkSession.range(0, size, 1, size // 250_000 + 1).selectExpr(
            "id AS word", "0L AS bits"
        )
        words = zero_words.union(
            df.selectExpr(f"pmod({hash_expr}, {size})", _bloom_mask(hash_expr))
        ).groupBy("word")
        pages = words.agg(*named(bits="bit_or(bits)")).groupBy(
            *named(_page=f"word div {_PAGE_WORDS}")
        )
        return cls(
            pages.agg(
                *named(_bits="sort_array(collect_list(struct(word, bits))).bits")
            ),
            size,
        )

    def mark(self, rows: DataFrame, hash_expr: str) -> DataFrame:
        """Add a ``passes`` column that flags possible matches, without shuffling the rows."""
        word_index = f"pmod({hash_expr}, {self.size})"
        joined = rows.join(
            broadcast(self.pages),
            expr(f"_page = {word_index} div {_PAGE_WORDS}"),
            "left",
        )
        passes = f"({_bloom_mask(hash_expr)} & ~nvl(_bits[{word_index} % {_PAGE_WORDS}], 0)) = 0 AS passes"
        return joined.selectExpr("*", passes).drop("_page", "_bits")

    def to_numpy(self) -> np.ndarray:
        """Collect the filter's words into an array for :func:`probe_bloom_filter`."""
        return (
            self.pages.toArrow()
            .sort_by("_page")["_bits"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )


def file_hash_columns(documents: DataFrame) -> list[Column]:
    """Return ``lot``, a file path hash column that lets filters skip whole files, or an empty list if unavailable.

    Rows must come directly from a file scan. After an operator such as ``distinct``, a row's file is nondeterministic.
    """
    plan_nodes = re.findall(
        r"^\W*(\w+)",
        documents._jdf.queryExecution().optimizedPlan().treeString(),
        re.MULTILINE,
    )
    if not set(plan_nodes) <= {"Project", "Filter", "Relation"}:
        return []
    try:
        return [
            xxhash64(documents.metadataColumn("_metadata")["file_path"]).alias("lot")
        ]
    except AnalysisException:
        return []


def _bloom_mask(hash_expr: str) -> str:
    return (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        + ")"
    )


def probe_bloom_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indexes of the signed hashes that may be in the Bloom filter."""
    indexes = np.arange(len(hashes))
    words = bits[hashes % len(bits)]
    for shift in _BIT_FIELDS:
        hits = np.flatnonzero((words >> ((hashes >> shift) & 63)) & 1)
        indexes = indexes[hits]
        words = words[hits]
        hashes = hashes[hits]
    return indexes


def apply_verdicts(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter documents by ``verdicts`` (``doc_id, text_hash, stays``), keeping rows that have no verdict.

    Duplicate rows each have a verdict, and at most one of them is kept. Only candidates for removal are shuffled.
    """
    by_key = verdicts.groupBy(*named(key="struct(doc_id, text_hash)")).agg(
        *named(stays="any(stays)", rows="count(*)")
    )
    flagged_keys = stored(by_key.filter("NOT stays OR rows > 1"), "verdicts")
    rows = documents.selectExpr(
        f"struct(doc_id, {TEXT_HASH} AS text_hash) AS key", "struct(*) AS row"
    )
    rows = BloomFilter.of(flagged_keys, "xxhash64(key)").mark(rows, "xxhash64(key)")
    result = rows.filter("NOT passes").unionByName(
        rows.filter("passes").join(flagged_keys, "key", "left_anti")
    )
    duplicate_keys = flagged_keys.filter("stays")
    if not duplicate_keys.isEmpty():
        result = result.unionByName(
            rows.filter("passes")
            .dropDuplicates(["key"])
            .join(duplicate_keys, "key", "left_semi")
        )
    return result.select("row.*")


def fetch_rows(
    documents: DataFrame, lookups: DataFrame, text_hash: str = TEXT_HASH
) -> DataFrame:
    """Join ``lookups`` to ``documents`` on ``doc_id`` and ``text_hash``, adding the full document as ``row``.

    Only possible matches are shuffled, with duplicates reduced to one copy per task. Lookups for a hot key are salted
    across many tasks, each of which receives the matching row once.
    """
    lookups = stored(
        lookups.withColumn("key", struct("doc_id", "text_hash")).drop(
            "doc_id", "text_hash"
        ),
        "wanted",
    )
    rows = documents.selectExpr(
        f"struct(doc_id, {text_hash} AS text_hash) AS key", "struct(*) AS row"
    )
    rows = (
        BloomFilter.of(lookups, "xxhash64(key)")
        .mark(rows, "xxhash64(key)")
        .filter("passes")
        .drop("passes")
    )
    # Always treat the documents as large: a low row count says nothing about their size in bytes.
    return salted_join(
        lookups, rows.dropDuplicates(["key"]), "key", size=sys.maxsize, keep=stored
    ).drop("key")
