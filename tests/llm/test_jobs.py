"""Test the corpus jobs on realistic sample data against SQL or brute-force reference implementations."""

import runpy
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from liftwatch import cli
from liftwatch.llm import jobs, jobs_sql
from liftwatch.llm.texts import resolve_tokenizer_path
from liftwatch.llm.token_counts import read_vocabulary
from tests.llm import (
    test_decontamination,
    test_packing,
    test_simhash,
    test_token_counts,
)
from tests.llm.support import row_counts
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def texts(spark, sample_data):
    return dict(
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


def ruled_urls(spark, data):
    return jobs.url_verdicts(spark, data).withColumn(
        "verdict", expr("IF(rule IS NULL, NULL, verdict)")
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.line_dedup_report, jobs_sql.LINE_DEDUP_REPORT),
        (jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (ruled_urls, jobs_sql.URL_RULE_VERDICTS),
        (jobs.license_report, jobs_sql.BASE_NOTICE_PLACES),
        (jobs.importance_sample, jobs_sql.IMPORTANCE_SAMPLE),
        (jobs.source_mix, jobs_sql.SOURCE_TARGETS),
    ],
    ids=["lines", "exact", "urls", "licenses", "importance", "mixing"],
)
def test_job_matches_reference_sql(spark, sample_data, job, sql):
    expected = run_sql(sample_data, sql, also=["documents", "pages", "benchmark"])
    assert_same_rows(job(spark, sample_data).select(*expected.column_names), expected)


def test_packed_piece_checksums_match_token_ids(spark, sample_data, texts):
    token_ids = {
        doc_id: np.array([*test_packing.ids_of(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, sample_data).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def test_hex_fingerprints_and_near_duplicate_groups_match_reference(
    spark, sample_data, texts
):
    fingerprints = {
        doc_id: test_simhash.simhash(text) for doc_id, text in texts.items()
    }
    groups = test_simhash.components(
        fingerprints.values(), test_simhash.near_pairs(fingerprints.values(), 2)
    )
    min_doc_ids = {
        groups[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = Counter(
        (doc_id, f"{value % 2**64:016x}", min_doc_ids[groups[value]])
        for doc_id, value in fingerprints.items()
    )
    assert (
        row_counts(
            jobs.near_duplicate_groups(spark, sample_data),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_token_counts_match_wordpiece_tokenizer(spark, sample_data, texts):
    tokenizer = test_token_counts.word_piece_tokenizer(
        read_vocabulary(resolve_tokenizer_path(jobs.COUNTING_VOCABULARY))
    )
    expected = Counter(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in texts.items()
    )
    assert (
        row_counts(jobs.token_counts(spark, sample_data), "doc_id", "n_tokens")
        == expected
    )


def test_contaminations_match_brute_force(spark, sample_data, texts):
    items = (
        spark.read.parquet(f"{sample_data}/benchmark.parquet")
        .select("item_id", "text")
        .collect()
    )
    expected = test_decontamination.brute_force(texts.items(), items, 0.8)
    matches_df = jobs.benchmark_contaminations(spark, sample_data)
    assert (
        expected
        and row_counts(
            matches_df, "doc_id", "item_id", "shared_shingles", "item_shingles"
        )
        == expected
    )


def test_pseudonymization_requires_secret(spark, sample_data, monkeypatch):
    monkeypatch.delenv(jobs.SECRET_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="need a secret"):
        jobs.pseudonymized_documents(spark, sample_data)


def test_cli_runs_job_and_saves_output(spark, sample_data, tmp_path, monkeypatch):
    monkeypatch.setenv(jobs.SECRET_VARIABLE, "made up for the test")
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "",
            "pseudonymized_documents",
            sample_data,
            "--save",
            str(tmp_path / "result"),
        ],
    )
    runpy.run_module("liftwatch.llm", run_name="__main__")
    assert (
        not spark.read.parquet(str(tmp_path / "result"))
        .filter("kinds = 'card'")
        .isEmpty()
    )
