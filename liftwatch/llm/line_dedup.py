"""Corpus-level deduplication of lines shared by many documents, such as menus, footers and syndicated passages.

Duplicate detection shuffles only hashes. They are range-partitioned and sorted by document and position, so a single
pass over each group of equal hashes finds the document that keeps the line. The result is a run-length encoded bitmap
per document, which can be persisted and applied to the texts later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from liftwatch.functions import named
from liftwatch.llm.sieve import BloomFilter
from liftwatch.llm.texts import TEXT, TEXT_HASH, ascii_lower, literal
from liftwatch.scratch import Materializer, scratch_tables, stored

# Maximum number of hot keys to shard, which also bounds the broadcast row count, and minimum lines per shard.
MAX_HOT_KEYS = 100_000
SHARD_LINES = 512

_WHITESPACE = literal(" \t\n\v\f\r")
_LINE_KEY = ["high", "low"]
_SHARD_KEY = [*_LINE_KEY, "shard"]
_SAMPLE_ONE_IN = 32


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Compute which lines to keep. Returns ``doc_id, text_hash, flips`` for each document with dropped lines.

    A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. A key of at least ``min_length``
    characters that appears in at least ``min_documents`` documents is kept only in the document with the largest id,
    which retains all its occurrences. Keys are compared by 128-bit hashes.

    ``flips`` encodes the bitmap: it starts at "keep" and toggles at each listed zero-based line index. For example,
    ``[2, 4, 7, 8]`` drops lines 2, 3 and 7.

    Rows with the same id count as one document, but each of their texts gets its own bitmap. A null id sorts lowest.
    A null or empty text is treated as one empty line.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    partition_clause = f"PARTITION BY {', '.join(_SHARD_KEY)}"
    with scratch_tables(documents.sparkSession) as materialize:
        dropped_lines = (
            _shard_hot_keys(
                materialize(_hash_lines(documents, min_length)),
                min_documents,
                materialize,
            )
            .repartitionByRange(*_SHARD_KEY)
            .sortWithinPartitions(*_SHARD_KEY, desc("doc_id"), "position")
            .selectExpr(
                "*",
                f"dense_rank() OVER ({partition_clause} ORDER BY doc_id DESC) AS holder",
            )
            .selectExpr("*", f"max(holder) OVER ({partition_clause}) AS holders")
            .filter(
                f"holder > 1 AND holders >= {min_documents} AND position IS NOT NULL"
            )
        )
        flips_sql = (
            "array_sort(concat(array_except(gone, after), array_except(after, gone)))"
        )
        bitmaps = (
            dropped_lines.groupBy("doc_id", "text_hash")
            .agg(*named(gone="collect_set(position)"))
            .selectExpr("*", "transform(gone, line -> line + 1) AS after")
            .selectExpr("doc_id", "text_hash", f"{flips_sql} AS flips")
        )
        return stored(bitmaps, "line-bitmaps")


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from each row's ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    A text with no dropped lines, including null, is returned unchanged. A text with all lines dropped becomes empty.

    Only texts that may have a bitmap are shuffled, at the cost of a second scan. ``bitmaps`` should be materialized.
    """
    kept_run_sql = (
        "transform(sequence(edges[at], edges[at + 1] - 1), line -> lines[line])"
    )
    kept_runs_sql = f"transform(sequence(0, size(edges) - 2, 2), at -> IF(edges[at] < edges[at + 1], {kept_run_sql}, array()))"
    rows = documents.selectExpr(
        "struct(*) AS row", "doc_id AS own_id", f"{TEXT_HASH} AS own_hash"
    )
    rows = BloomFilter.of(bitmaps, "xxhash64(doc_id)").mark(rows, "xxhash64(own_id)")
    # Bitmaps grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the texts.
    join_condition = expr("own_id <=> doc_id AND own_hash = text_hash")
    deduplicated = (
        rows.filter("passes")
        .join(bitmaps.hint("shuffle_hash"), join_condition, "left")
        .unionByName(rows.filter("NOT passes"), allowMissingColumns=True)
        .selectExpr("row", "flips", "split(coalesce(row.text, ''), '\n') AS lines")
        .selectExpr("*", "concat(array(0), flips, array(size(lines))) AS edges")
        .selectExpr(
            "row",
            "bigint(size(lines)) AS total",
            f"IF(edges IS NULL, NULL, flatten({kept_runs_sql})) AS kept",
        )
    )
    output_row = (
        col("row")
        .withField("text", expr("coalesce(array_join(kept, '\n'), row.text)"))
        .withField("n_lines", col("total"))
        .withField("n_dropped", expr("IF(kept IS NULL, 0, total - size(kept))"))
    )
    return deduplicated.select(output_row.alias("row")).select("row.*")


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate lines across documents by running :func:`build_keep_bitmaps` and then :func:`apply_bitmaps`."""
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_length, min_documents)
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    return (
        documents.selectExpr(
            "doc_id", f"{TEXT_HASH} AS text_hash", f"split({TEXT}, '\n') AS lines"
        )
        .selectExpr("doc_id", "text_hash", "posexplode(lines) AS (position, line)")
        .withColumn("line", expr(f"btrim(line, {_WHITESPACE})"))
        .filter(f"length(line) >= {min_length}")
        .withColumn("line", expr(ascii_lower("line")))
        .selectExpr(
            "xxhash64(line) AS high",
            "xxhash64(1, line) AS low",
            "doc_id",
            "text_hash",
            "position",
        )
    )


def _shard_hot_keys(
    lines: DataFrame, min_documents: int, materialize: Materializer
) -> DataFrame:
    """Reduce skew by salting each hot key into shards that can be evaluated independently.

    A shard only needs the key's largest document id and whether the threshold is met, so the key's top
    ``min_documents`` ids are replicated to every shard as rows with a null position. Like the range bounds, the shard
    counts are estimated from a sample; they affect task balance but never the result.
    """
    sample_counts = materialize(
        lines.sample(1 / _SAMPLE_ONE_IN, seed=0)
        .groupBy(*_LINE_KEY)
        .agg(*named(seen="count(*)"))
    )
    (sample_size,) = sample_counts.selectExpr("nvl(sum(seen), 0)").first()
    samples_per_shard = max(sample_size // MAX_HOT_KEYS, SHARD_LINES // _SAMPLE_ONE_IN)
    hot_keys = broadcast(
        sample_counts.filter(f"seen > {samples_per_shard}").selectExpr(
            *_LINE_KEY, f"int(ceil(seen / {samples_per_shard})) AS shards"
        )
    )
    replicated_ids = (
        lines.join(hot_keys, _LINE_KEY)
        .select(*_LINE_KEY, "shards", "doc_id")
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY high, low ORDER BY doc_id DESC) AS rank",
        )
        .filter(f"rank <= {min_documents}")
        .distinct()
        .selectExpr(*_LINE_KEY, "explode(sequence(0, shards - 1)) AS shard", "doc_id")
    )
    shard_sql = (
        "int(pmod(xxhash64(doc_id, text_hash, position), nvl(shards, 1))) AS shard"
    )
    sharded_lines = (
        lines.join(hot_keys, _LINE_KEY, "left")
        .selectExpr("*", shard_sql)
        .drop("shards")
    )
    return sharded_lines.unionByName(
        materialize(replicated_ids), allowMissingColumns=True
    )
