"""Build training sequences from raw documents: ``spark-submit corpus_pipeline.py <tables> <new output folder>``.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of column names. Every stage accepts an empty table and treats null text
as an empty string.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, struct

from liftwatch import Warehouse, get_session
from liftwatch.files import ManagedDirectory
from liftwatch.llm.decontamination import drop_contaminated
from liftwatch.llm.jobs import PACKING_TOKENIZER, training_labels
from liftwatch.llm.line_dedup import drop_repeated_lines
from liftwatch.llm.packing import pack_documents
from liftwatch.llm.simhash import drop_near_duplicates
from liftwatch.llm.texts import set_default_arrow_batch_size, resolve_tokenizer_path
from liftwatch.llm.toxicity import fit_toxicity
from liftwatch.scratch import scratch_root, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled rows and drop rows with a predicted probability of at least 0.5.

    Predictions depend only on the text, so duplicate rows get the same result and ids may be null. If the labelled
    rows do not cover both classes, no model is trained and all rows are kept.
    """
    set_default_arrow_batch_size(spark)
    return fit_toxicity(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines of 40 or more characters that occur in at least five documents, and update ``n_chars``.

    Each such line is kept in one document. No rows are dropped, even if their text becomes empty. Rows with the same
    id, including a null id, count as one document.
    """
    deduped = drop_repeated_lines(
        docs.select("doc_id", "text", struct(*_non_text_columns(docs)).alias("rest"))
    )
    updates = {
        "text": col("text"),
        "n_chars": expr("IF(n_dropped > 0, length(text), rest.n_chars)"),
    }
    return deduped.select(
        *(updates.get(name, col("rest")[name]).alias(name) for name in docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by SimHash and keep one row with the smallest id in each cluster.

    Rows are linked when their SimHashes of 3-word shingles are within Hamming distance 2. Duplicate rows share a
    cluster, as do all texts without words. A null id is kept only if its cluster has no other id.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least 80% of a benchmark item's five-word shingles, regardless of id.

    Items with fewer than five words are too short to indicate contamination. Matching one logs a warning and does not
    drop the document.
    """
    set_default_arrow_batch_size(spark)
    benchmark = Warehouse(spark, sf_dir).unchecked("benchmark")
    return drop_contaminated(
        docs, benchmark, shingle_words=5, threshold=0.8, short_items="warn"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences, returning one row per chunk with its token ids and their checksum."""
    set_default_arrow_batch_size(spark)
    chunks = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet to the checkpoint directory.

    A stage's intermediate tables are deleted when it finishes, and its output is deleted when the next stage finishes,
    so only the final result remains.
    """
    docs = Warehouse(spark, sf_dir).unchecked("documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ManagedDirectory(spark, scratch_root(spark), name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def _non_text_columns(docs: DataFrame) -> list[str]:
    return [
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    ]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data",
        help="folder or catalog database that holds documents, labels and benchmark",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session("corpus pipeline"), options.data).write.parquet(options.output)
