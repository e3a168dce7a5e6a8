"""Test the pipeline on a corpus with one synthetic case per stage, and each stage on edge-case input."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from liftwatch import scratch
from liftwatch.llm.jobs import PACKING_TOKENIZER
from liftwatch.llm.texts import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    corpus,
    make_prose,
    with_clashing_columns,
)

# All texts are synthetic, including the insult.
FOOTER = make_prose("footer", 12)
QUESTION = make_prose("question", 25)
CLEAN = {doc_id: make_prose(doc_id, 60) for doc_id in range(100, 250)}
TOXIC = {doc_id: f"{make_prose(doc_id, 60)} grumblorp" for doc_id in range(300, 350)}
WITH_FOOTER = {
    doc_id: f"{make_prose(doc_id, 60)}\n{FOOTER}" for doc_id in range(400, 405)
}
DUPLICATES = {500: CLEAN[100], 501: CLEAN[101].replace(" ", "\t")}
CONTAMINATED = {600: f"{make_prose(600, 200)} {QUESTION} {make_prose(601, 200)}"}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": corpus(
            spark, (CLEAN | TOXIC | WITH_FOOTER | DUPLICATES | CONTAMINATED).items()
        ),
        "labels": spark.createDataFrame(
            [(key, int(key in TOXIC)) for key in CLEAN | TOXIC],
            "doc_id long, toxic int",
        ),
        "benchmark": corpus(
            spark, [(1, QUESTION), (2, CLEAN[100].split()[0])], "item_id"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_packs_only_clean_text_and_removes_intermediate_data(
    spark, data, tmp_path, monkeypatch
):
    # Use an isolated scratch directory: other processes may be writing to the session's checkpoint directory.
    for module in (scratch, corpus_pipeline):
        monkeypatch.setattr(module, "scratch_root", lambda session: str(tmp_path))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    token_ids = {}
    for segment in corpus_pipeline.run(spark, data).orderBy("start").collect():
        token_ids.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    trimmed = {doc_id: make_prose(doc_id, 60) for doc_id in WITH_FOOTER} | {
        404: WITH_FOOTER[404]
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    } == CLEAN | trimmed
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["packing"]


def test_remove_toxic_keeps_all_rows_when_all_labels_are_toxic(spark, tmp_path):
    spark.createDataFrame(
        [(key, 1) for key in TOXIC], "doc_id long, toxic int"
    ).write.parquet(str(tmp_path / "labels"))
    documents = corpus(spark, (CLEAN | TOXIC).items())
    assert row_counts(
        corpus_pipeline.remove_toxic(spark, documents, str(tmp_path))
    ) == row_counts(documents)


def test_remove_repeated_lines_updates_n_chars(spark, data):
    documents = corpus(spark, [*WITH_FOOTER.items(), (1, None)]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    cleaned = corpus_pipeline.remove_repeated_lines(spark, documents, data)
    assert (
        cleaned.dtypes == documents.dtypes
        and cleaned.filter("n_chars <=> length(text)").count() == 6
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_and_empty_input(spark, data, name, stage):
    documents = with_clashing_columns(corpus(spark, EDGE_CASE_ROWS)).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    result = stage(spark, documents, data)
    if name == "packing":
        assert row_counts(result.filter("start = 0"), "doc_id") == row_counts(
            documents, "doc_id"
        )
    elif name == "simhash_near_dedup":
        assert row_counts(result, "doc_id") == Counter(
            (doc_id,) for doc_id in [1, 4, 4, None, -5, 2**62]
        )
    else:
        assert row_counts(result) == row_counts(documents)
    assert name == "packing" or result.dtypes == documents.dtypes
    assert stage(spark, documents.limit(0), data).isEmpty()
