"""Exact text deduplication in three stages: compare by length, then by prefix hash, then by SHA-256.

Each stage processes only the duplicate candidates left by the previous one. Candidate keys are passed on in a Bloom
filter, so texts are never shuffled, and only candidate texts are normalised and hashed in full.

If there are too many candidates for one Bloom filter, the input files are split into partitions, each read with a
filter of its own candidates. This keeps the false positive rate of the last stage equally low at any input size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from liftwatch.functions import named
from liftwatch.llm.sieve import BloomFilter, apply_verdicts, file_hash_columns
from liftwatch.llm.texts import TEXT, TEXT_HASH, ascii_lower
from liftwatch.operators.frames import join_skewed_groups
from liftwatch.scratch import Materializer, scratch_tables, stored


def exact_duplicates(
    documents: DataFrame,
    prefix_length: int = 64,
    carry: Sequence[str] = (),
    checksums: bool = False,
) -> DataFrame:
    """Group texts that are identical after ASCII lower-casing, and mark the largest id in each group as kept.

    Returns one row per input row with ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the lower-cased text. The hash is null for texts that did not need to be hashed in full, unless
    ``checksums`` is set. ``prefix_length`` affects only how many texts are hashed in full.

    Null and empty texts are equal. Every row counts toward ``group_size``, and exactly one row per group is kept,
    even if several share the largest id. A null id is treated as the smallest.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        hashed = _prefilter_and_hash(
            documents, prefix_length, carry, checksums, materialize
        )
        candidates = hashed.filter("survives")
        groups = candidates.groupBy("digest").agg(
            *named(size="count(*)", keeper="max(struct(row.doc_id, serial))")
        )
        grouped = join_skewed_groups(
            candidates, materialize(groups.filter("size > 1")), "digest"
        )
        row = (
            col("row")
            .withField("keep_id", expr("IF(size IS NULL, row.doc_id, keeper.doc_id)"))
            .withField("group_size", expr("nvl(size, 1)"))
            .withField("kept", expr("size IS NULL OR serial = keeper.serial"))
            .withField("text_sha256", expr("lower(hex(digest))"))
        )
        all_rows = grouped.unionByName(
            hashed.filter("NOT survives"), allowMissingColumns=True
        )
        return stored(
            all_rows.select(row.alias("row")).select("row.*"), "exact-duplicates"
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents with :func:`exact_duplicates`, preserving all input columns."""
    groups = exact_duplicates(
        documents.selectExpr("doc_id", "text", f"{TEXT_HASH} AS text_hash"),
        carry=["text_hash"],
    )
    return apply_verdicts(
        documents, groups.filter("group_size > 1").withColumnRenamed("kept", "stays")
    )


def _prefilter_and_hash(
    documents: DataFrame,
    prefix_length: int,
    carry: Sequence[str],
    checksums: bool,
    materialize: Materializer,
) -> DataFrame:
    """Return each ``row`` with a unique ``serial``, a duplicate candidate flag (``survives``) and its ``digest``."""
    rows = documents.select(
        struct("doc_id", *carry).alias("row"),
        *named(text=TEXT),
        *file_hash_columns(documents),
    )
    length_hash = "xxhash64(octet_length(text))"
    prefix = ascii_lower(f"left(text, {prefix_length:d})")
    # One Bloom filter is enough: it would take 100 TB of text to fill it with distinct lengths.
    length_filter = BloomFilter.of(
        materialize(_duplicate_keys(rows.select(*named(key=length_hash, size="1")))),
        "key",
    )
    key = f"IF(passes, xxhash64({length_hash}, {prefix}), NULL) AS key"
    rows = length_filter.mark(rows, length_hash).selectExpr("*", key).drop("passes")
    if "lot" not in rows.columns:
        # Input not read directly from files is partitioned by key instead, and is recomputed for each partition.
        rows = rows.withColumn("lot", xxhash64("key"))
    key_counts = materialize(
        rows.groupBy("key", "lot").agg(*named(size="count(*)"))
    ).filter("key IS NOT NULL")
    candidate_keys = materialize(
        key_counts.join(_duplicate_keys(key_counts), "key", "left_semi")
    )
    num_partitions = BloomFilter.needed_for(candidate_keys.count())
    digest = f"IF({checksums} OR survives, unhex(sha2({ascii_lower('text')}, 256)), NULL) AS digest"

    def hash_partition(partition_id: int) -> DataFrame:
        predicate = (
            f"pmod(lot, {num_partitions}) = {partition_id}"
            if num_partitions > 1
            else "true"
        )
        marked = BloomFilter.of(candidate_keys.filter(predicate), "key").mark(
            rows.filter(predicate), "nvl(key, 0)"
        )
        row_id = f"struct({partition_id} AS part, monotonically_increasing_id() AS row) AS serial"
        marked = marked.selectExpr(
            "row", "text", "passes AND key IS NOT NULL AS survives"
        )
        return materialize(marked.selectExpr("row", row_id, "survives", digest))

    return reduce(DataFrame.union, map(hash_partition, range(num_partitions)))


def _duplicate_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys whose total ``size`` is greater than one."""
    return (
        key_counts.groupBy("key")
        .agg(*named(size="sum(size)"))
        .filter("size > 1")
        .select("key")
    )
