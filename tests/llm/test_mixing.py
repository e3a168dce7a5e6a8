"""Test source mixing against iterative redistribution of excess budget and sequential weighted fair queuing."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from liftwatch.llm import jobs
from liftwatch.llm.mixing import mix_sources, mixed_documents, sampled_word_counts
from liftwatch.llm.sieve import fetch_rows
from liftwatch.llm.texts import TEXT_HASH
from liftwatch.operators import frames
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    row_counts,
    max_partition_share,
    make_prose,
    with_clashing_columns,
)
from tests.support import AS_IF_LARGE, settings

WEIGHTS = {"web": 2.0, "books": 1.5, "code": 0.7, "wiki": 3.0, None: 0.1}
SOURCES = ["web"] * 300 + ["books"] * 120 + ["code"] * 100 + ["wiki"] * 10 + [None] * 50
ROWS = [
    (doc_id, make_prose(doc_id, random.Random(doc_id).randrange(40)), source)
    for doc_id, source in enumerate(SOURCES)
]


def make_documents_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, source string"
    ).coalesce(3)


def weights(spark, pairs):
    return spark.createDataFrame(list(pairs), "source string, weight double")


def count_words(text):
    return len((text or "").encode().split())


def totals(pairs):
    word_counts = Counter()
    for source, n_words in pairs:
        word_counts[source] += n_words
    return word_counts


def reference_targets(sizes, source_weights):
    targets, remaining_budget = {}, Fraction(3, 2) * sizes.total()
    while True:
        uncapped_weights = {
            source: Fraction(source_weights[source])
            for source in sizes
            if source not in targets
        }
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: 2 * sizes[source]
            for source in allocations
            if allocations[source] > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )


def assert_meets_targets(result, rows, source_weights):
    result, sizes = result.collect(), totals(
        (source, count_words(text)) for _, text, source in rows
    )
    targets = reference_targets(sizes, source_weights)
    sampled_counts = totals((row.source, row.taken) for row in result)
    expected = Counter(
        (doc_id, count_words(text), sizes[source]) for doc_id, text, source in rows
    )
    assert (
        Counter((row.doc_id, row.size, row.source_size) for row in result) == expected
    )
    assert all(
        row.target == pytest.approx(targets[row.source])
        and 0 <= row.taken <= 2 * row.size
        for row in result
    )
    assert all(
        abs(sampled_counts[source] - targets[source]) <= len(sizes) / 2 + 1
        for source in sizes
    )
    assert sampled_counts.total() == 3 * sizes.total() // 2


@pytest.fixture(scope="module")
def queue(spark):
    with settings(spark, AS_IF_LARGE):
        return mix_sources(
            make_documents_df(spark, ROWS), weights(spark, WEIGHTS.items())
        )


def test_mix_meets_source_targets_and_total_budget(queue):
    assert_meets_targets(sampled_word_counts(queue), ROWS, WEIGHTS)


def test_stream_is_ordered_by_virtual_finish_time(queue):
    emitted_words, virtual_time = Counter(), 0
    for piece in queue.filter("taken > 0").orderBy("position").collect()[:-1]:
        assert piece.position == emitted_words.total()
        emitted_words[piece.source] += piece.taken
        assert emitted_words[piece.source] / piece.target >= virtual_time
        assert piece.epoch == (emitted_words[piece.source] - 1) // piece.source_size
        virtual_time = emitted_words[piece.source] / piece.target
    assert virtual_time == pytest.approx(1, abs=0.01)


def test_mix_depends_on_seed_but_not_row_order_or_join_strategy(
    spark, queue, monkeypatch
):
    def collect_mix_plan(rows, seed):
        return row_counts(
            mix_sources(
                make_documents_df(spark, rows),
                weights(spark, WEIGHTS.items()),
                seed=seed,
            ).drop("serial")
        )

    assert collect_mix_plan(ROWS, 1) != row_counts(queue.drop("serial"))
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    assert collect_mix_plan(ROWS[::-1], 0) == row_counts(queue.drop("serial"))


def test_mixed_documents_are_in_stream_order(spark, queue):
    n_words = 0
    for row in mixed_documents(make_documents_df(spark, ROWS), queue).collect():
        assert (
            row.position == n_words
            and row.text in ROWS[row.doc_id][1]
            and row.source == SOURCES[row.doc_id]
        )
        n_words += count_words(row.text)
    assert n_words == 3 * sum(count_words(text) for _, text, _ in ROWS) // 2


def test_fetch_rows_spreads_skewed_key_across_partitions(spark):
    documents_df = make_documents_df(
        spark, [*ROWS, *[(None, "the same again", "web")] * 5000]
    )
    with settings(spark, AS_IF_LARGE):
        fetched_df = fetch_rows(
            documents_df, documents_df.selectExpr("doc_id", f"{TEXT_HASH} AS text_hash")
        )
        assert (
            row_counts(fetched_df, "row.*") == row_counts(documents_df)
            and max_partition_share(fetched_df) < 1 / 3
        )


def test_job_assigns_weights_in_code_point_order_with_nulls_last(
    spark, sample_data, tmp_path
):
    rows = (
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .select("doc_id", "text", "source")
        .collect()
    )
    rows += [
        (-i, make_prose(i, 30_000), source)
        for i, source in enumerate([None, "", "Z", "￮", "😀"], 1)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    sorted_sources = [*sorted({source for _, _, source in rows} - {None}), None]
    source_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    assert_meets_targets(jobs.source_mix(spark, str(tmp_path)), rows, source_weights)


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (*row, "blank" if count_words(row[1]) == 0 else None if row[0] == 4 else "web")
        for row in EDGE_CASE_ROWS
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'x' AS weight", "'x' AS position"
    )
    source_weights = {"blank": 1.0, None: 1.0, "web": 1.0}
    plan_df = mix_sources(
        documents_df,
        weights(spark, [*source_weights.items(), ("unused", 9.0), ("web", None)]),
    )
    assert_meets_targets(sampled_word_counts(plan_df), rows, source_weights)
    mixed_df = mixed_documents(documents_df, plan_df)
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        *CLASHING_COLUMNS,
        "weight",
        "position",
    ]
    assert mixed_df.filter("doc_id = 4").count() == 6


def test_source_without_weight_is_not_sampled_even_if_budget_is_unmet(spark):
    documents_df = make_documents_df(
        spark, [(1, "a b c", "web"), (2, "d e f g h i", "spam")]
    )
    word_counts_df = sampled_word_counts(
        mix_sources(documents_df, weights(spark, [("web", 1.0)]), max_epochs=3)
    )
    assert set(row_counts(word_counts_df, "doc_id", "target", "taken")) == {
        (1, 9, 9),
        (2, 0, 0),
    }


def test_empty_input_and_invalid_weights(spark):
    assert sampled_word_counts(
        mix_sources(make_documents_df(spark, []), weights(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="weight"):
        mix_sources(make_documents_df(spark, ROWS[:1]), weights(spark, [("web", -1.0)]))
