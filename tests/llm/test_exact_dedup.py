"""Test exact deduplication against a reference implementation that groups by full text."""

from collections import Counter, defaultdict

import pytest

from liftwatch.llm import sieve
from liftwatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    row_counts,
    corpus,
    nulls_first,
    make_prose,
    with_clashing_columns,
)

OPENING = make_prose("opening", 30)
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            OPENING + "a",
            OPENING + "A",
            OPENING + "b",
            "a" + OPENING,
            "É",
            "é",
            "x ",
            "x",
        ],
        10,
    ),
    *((doc_id, make_prose("popular", 5)) for doc_id in range(100, 400)),
    *((doc_id, make_prose(doc_id % 150, 4)) for doc_id in range(400, 600)),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: nulls_first(row[0]), reverse=True):
        groups[ascii_lower(text)].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), i == 0)
        for ids in groups.values()
        for i, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    "sieve_words", [sieve.SIEVE_WORDS, 1], ids=["roomy sieve", "saturated sieve"]
)
def test_duplicate_groups_match_grouping_by_full_text(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    groups_df = exact_duplicates(
        with_clashing_columns(corpus(spark, ROWS)), carry=["size", "kept"]
    )
    assert row_counts(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == brute_force(ROWS)
    assert row_counts(groups_df, "size") == {("mine",): len(ROWS)}


def get_scan_metric(df, metric_name):
    """Execute the DataFrame and return the named metric from its file scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric_name)
        .value()
    )


@pytest.fixture(scope="module")
def filed(spark, tmp_path_factory):
    """Return a DataFrame backed by 40 Parquet files of equal-length texts, 20% of which have a duplicate."""
    path = str(tmp_path_factory.mktemp("filed") / "documents")
    text_expr = "md5(string(IF(id % 5 = 0, id % 10000, id))) AS text"
    spark.range(0, 20_000, 1, 40).selectExpr("id AS doc_id", text_expr).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    "sieve_words", [sieve.SIEVE_WORDS, 150], ids=["one sieve", "seven sieves"]
)
def test_fully_hashed_fraction_does_not_grow_with_candidate_count(
    filed, monkeypatch, sieve_words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    groups_df = exact_duplicates(filed)
    assert row_counts(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == brute_force(filed.collect())
    assert (
        4000
        <= groups_df.where("text_sha256 IS NOT NULL").count()
        < 4000 + 0.02 * 16_000
    )


def test_file_hash_filter_prunes_files(filed):
    hashed_df = filed.select("text", *sieve.file_hash_columns(filed))
    file_counts = [
        get_scan_metric(hashed_df.where(f"pmod(lot, 3) = {shard}"), "numFiles")
        for shard in range(3)
    ]
    assert sum(file_counts) == 40 and all(file_counts)
    assert sieve.file_hash_columns(
        filed.where("doc_id > 0").select("text")
    ) and not sieve.file_hash_columns(filed.distinct())


def test_bloom_filter_is_compact_and_matches_inserted_keys_in_sql_and_numpy(spark):
    bloom_filter = sieve.BloomFilter.of(spark.range(20_000), "xxhash64(id)")
    marked_pdf = bloom_filter.mark(
        spark.range(40_000).selectExpr("xxhash64(id) AS hash"), "hash"
    ).toPandas()
    assert bloom_filter.pages.count() < bloom_filter.size / 100
    assert (
        marked_pdf.passes[:20_000].all() and marked_pdf.passes[20_000:].mean() < 0.015
    )
    assert (
        sieve.probe_bloom_filter(
            bloom_filter.to_numpy(), marked_pdf.hash.to_numpy()
        ).tolist()
        == marked_pdf.index[marked_pdf.passes].tolist()
    )


def test_deduplication_keeps_one_row_per_text(spark):
    documents_df = with_clashing_columns(corpus(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert row_counts(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in brute_force(ROWS).elements() if row[3]
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(corpus(spark, [])).isEmpty()
