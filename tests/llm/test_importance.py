"""Test importance resampling against a pure Python reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftwatch.llm import jobs
from liftwatch.llm.hashed_ngrams import crc32_of_spans, ngram_buckets
from liftwatch.llm.importance import (
    select_sampled_documents,
    fit_importance,
    importance_ranks,
)
from tests import support
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    ascii_lower,
    row_counts,
    corpus,
    nulls_first,
    make_prose,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def hash_ngrams(text, ngram_sizes=(1, 2), n_buckets=10_000):
    words = split_words(text)
    ngrams = (
        " ".join(words[start : start + size])
        for size in ngram_sizes
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]


def reference_ranks(rows, target_texts, percent=25):
    features = [hash_ngrams(text) for _, text in rows]
    corpus_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    totals = corpus_counts.total() + 10_000, target_counts.total() + 10_000
    ratios = (
        (target_counts[bucket] + 1)
        * totals[0]
        / ((corpus_counts[bucket] + 1) * totals[1])
        for bucket in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    ineligible = []
    eligible = []
    for (doc_id, text), buckets in zip(rows, features):
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        (eligible if len(split_words(text)) >= 20 else ineligible).append(
            (doc_id, len(buckets), weight, score, None)
        )
    eligible.sort(key=lambda row: (-row[3], nulls_first(row[0])))
    sample_size = percent * len(eligible) // 100
    return Counter(
        [
            *ineligible,
            *eligible[sample_size:],
            *((*row[:4], rank) for rank, row in enumerate(eligible[:sample_size], 1)),
        ]
    )


def test_vectorized_crc32_matches_zlib_for_short_and_long_spans():
    data = random.Random(1).randbytes(3_000_000)
    spans = [
        (start, start + length)
        for length in [*range(1, 300), 4096, 2_999_000]
        for start in (0, 7, 1000)
    ]
    checksums = crc32_of_spans(np.frombuffer(data, np.uint8), *np.array(spans).T)
    assert checksums.tolist() == [zlib.crc32(data[start:stop]) for start, stop in spans]


@given(st.lists(st.text("aAb1 _é中\n\x00", max_size=30), min_size=1, max_size=6))
@settings(max_examples=200, deadline=None, database=None)
def test_ngrams_do_not_cross_document_boundaries(texts):
    for size, (buckets, counts) in enumerate(
        ngram_buckets(pa.array(["skipped", *texts])[1:], 3, 97), 1
    ):
        expected = [hash_ngrams(text, [size], 97) for text in texts]
        assert [
            doc_buckets.tolist()
            for doc_buckets in np.split(buckets, np.cumsum(counts)[:-1])
        ] == expected


def test_job_matches_reference_on_sample_data(spark, sample_data):
    documents_df, benchmark_df = (
        spark.read.parquet(f"{sample_data}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = reference_ranks(
        documents_df.select("doc_id", "text").collect(),
        [row.text for row in benchmark_df.collect()],
    )
    with support.settings(spark, support.AS_IF_LARGE):
        result_df = jobs.importance_sample(spark, sample_data)
        assert (
            result_df.dtypes == [(name, "bigint") for name in COLUMNS]
            and row_counts(result_df) == expected
        )


@pytest.mark.parametrize(
    "target",
    [[make_prose("repeated", 30), None, ""], []],
    ids=["odd target", "no target"],
)
def test_edge_case_rows_ties_and_column_name_collisions(spark, target):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "中" * 100_000),
        *[(4, make_prose("repeated", 30))] * 5,
    ]
    documents_df = with_clashing_columns(corpus(spark, rows)).selectExpr(
        "*", "'x' AS weight", "'x' AS rank"
    )
    ranks_df = importance_ranks(
        documents_df,
        fit_importance(documents_df, corpus(spark, enumerate(target))),
        share=0.5,
    )
    assert row_counts(ranks_df, *COLUMNS) == reference_ranks(rows, target, percent=50)
    sampled_df = select_sampled_documents(documents_df, ranks_df)
    assert sampled_df.columns == ["doc_id", "text", *CLASHING_COLUMNS, "weight", "rank"]
    assert row_counts(sampled_df, "doc_id", "rank") == row_counts(
        ranks_df.filter("rank > 0"), "doc_id", "rank"
    )
    assert row_counts(sampled_df, "doc_id", "text") <= Counter(rows)


def test_sample_favors_target_distribution_and_depends_on_seed(spark):
    def make_text(doc_id):
        return " ".join(
            random.Random(doc_id).choices(
                "abcdefgh" if doc_id % 4 == 0 else "efghijkl", k=40
            )
        )

    documents_df = corpus(spark, ((doc_id, make_text(doc_id)) for doc_id in range(400)))
    model = fit_importance(
        documents_df,
        corpus(spark, ((doc_id, make_text(doc_id)) for doc_id in range(400, 2000, 4))),
    )
    sampled_dfs = (
        importance_ranks(documents_df, model, share=0.1, seed=seed).filter("rank > 0")
        for seed in (1, 2)
    )
    first_ids, second_ids = (
        {row.doc_id for row in sampled_df.collect()} for sampled_df in sampled_dfs
    )
    assert (
        len(first_ids) == len(second_ids) == 40
        and first_ids != second_ids
        and sum(doc_id % 4 == 0 for doc_id in first_ids) > 30
    )


def test_empty_input_and_invalid_parameters(spark):
    empty_df = corpus(spark, [])
    model = fit_importance(empty_df, empty_df)
    assert (
        not model.gains.any()
        and select_sampled_documents(
            empty_df, importance_ranks(empty_df, model)
        ).isEmpty()
    )
    with pytest.raises(ValueError, match="share"):
        importance_ranks(empty_df, model, share=25)
    with pytest.raises(ValueError, match="buckets"):
        fit_importance(empty_df, empty_df, buckets=2**31)
