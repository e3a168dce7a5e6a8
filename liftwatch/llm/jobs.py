"""Jobs that run each corpus operator with production settings on the tables in a directory or catalog database.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url). Where an operator returns large text or id columns, most jobs report a checksum instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from liftwatch.llm.decontamination import contaminations
from liftwatch.llm.exact_dedup import exact_duplicates
from liftwatch.llm.importance import fit_importance, importance_ranks
from liftwatch.llm.licenses import scan_licenses
from liftwatch.llm.line_dedup import drop_repeated_lines
from liftwatch.llm.mixing import mix_sources, sampled_word_counts
from liftwatch.llm.packing import pack_documents
from liftwatch.llm.periodic_runs import collapse_runs, run_report
from liftwatch.llm.pseudonyms import pseudonymize
from liftwatch.llm.simhash import near_duplicates
from liftwatch.llm.texts import (
    literal,
    set_default_arrow_batch_size,
    resolve_tokenizer_path,
)
from liftwatch.llm.token_counts import count_tokens, read_vocabulary
from liftwatch.llm.toxicity import fit_toxicity
from liftwatch.llm.url_filter import Rule, classify_urls
from liftwatch.operators.ranking import with_ranks
from liftwatch.sources.tables import Warehouse

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

SECRET_SETTING = "spark.liftwatch.pseudonyms.secret"
SECRET_VARIABLE = "LIFTWATCH_PSEUDONYM_SECRET"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# The notices whose occurrences are counted in the licence report.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)

# Selects the 20% of documents held out from training to evaluate the toxicity model.
HELD_OUT = "nvl(crc32(string(doc_id)) % 5 = 0, false)"


def packed_pieces(
    spark: SparkSession, data: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the position of each chunk."""
    chunks = pack_documents(
        _read_documents(spark, data),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def line_dedup_report(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and report line counts and a checksum per document."""
    cleaned = drop_repeated_lines(_read_documents(spark, data))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(nvl(text, ''), 256) AS kept_sha256"
    )


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking fingerprints within Hamming distance 2."""
    groups = near_duplicates(_read_documents(spark, data))
    fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", fingerprint, "component_id", "group_size")


def pseudonymized_documents(spark: SparkSession, data: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms.

    The secret is read from the Spark config ``spark.liftwatch.pseudonyms.secret``, falling back to the environment
    variable ``LIFTWATCH_PSEUDONYM_SECRET``. Raises ``ValueError`` if neither is set.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or os.environ.get(SECRET_VARIABLE)
    if not secret:
        raise ValueError(
            f"pseudonyms need a secret: set {SECRET_SETTING} or {SECRET_VARIABLE}"
        )
    pseudonymized = pseudonymize(_read_documents(spark, data), secret)
    pii_types = "array_join(array_sort(array_distinct(spans.kind)), ',') AS kinds"
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(spans)) AS n_replaced", pii_types
    )


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its similarity to the URLs that match a rule."""
    classified = classify_urls(
        Warehouse(spark, data).unchecked("pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out labels."""
    documents = _read_documents(spark, data)
    scored = fit_toxicity(documents, training_labels(spark, data)).score(documents)
    return scored.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def token_counts(
    spark: SparkSession, data: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Count the words and greedy word-piece tokens in each document, for budgeting a training run."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizers)
    )
    return count_tokens(_read_documents(spark, data), vocabulary).drop("text")


def exact_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's exact duplicate group, with the id to keep and the checksum of the shared text."""
    groups = exact_duplicates(_read_documents(spark, data), checksums=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def license_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's licences, its openness score and the positions of the base notices."""
    base_matches = f"filter(matches, match -> match.phrase IN ({', '.join(map(literal, BASE_NOTICES))})) AS base"
    return (
        scan_licenses(_read_documents(spark, data))
        .selectExpr("*", base_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(array_sort(array_distinct(flatten(base.labels))), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def benchmark_contaminations(spark: SparkSession, data: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return contaminations(
        _read_documents(spark, data), Warehouse(spark, data).unchecked("benchmark")
    ).drop("text_hash")


def importance_sample(
    spark: SparkSession, data: str, *, share: float = 0.25, seed: int = 7
) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank those selected by weighted sampling."""
    documents = _read_documents(spark, data)
    model = fit_importance(documents, Warehouse(spark, data).unchecked("benchmark"))
    ranks = importance_ranks(documents, model, share, seed=seed)
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def periodic_run_report(spark: SparkSession, data: str) -> DataFrame:
    """Report word sequences repeated four or more times in a row in each document, and the result of collapsing them."""
    return run_report(collapse_runs(_read_documents(spark, data)))


def source_mix(
    spark: SparkSession,
    data: str,
    *,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the number of words sampled from each document for a weighted mixture of the sources."""
    documents = _read_documents(spark, data, "source")
    sources = (
        documents.select("source")
        .distinct()
        .selectExpr("*", "source IS NULL AS last", "1 AS weight", "0 AS list")
    )
    weight_expr = f"array{SOURCE_WEIGHTS}[below % {len(SOURCE_WEIGHTS)}] AS weight"
    weights = with_ranks(sources, ["list"], ["last", "source"]).selectExpr(
        "source", weight_expr
    )
    word_counts = sampled_word_counts(
        mix_sources(documents, weights, budget, max_epochs, seed)
    )
    return word_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def training_labels(spark: SparkSession, data: str) -> DataFrame:
    """Return the toxicity labels for training, excluding the held-out set."""
    return Warehouse(spark, data).unchecked("labels").filter(f"NOT {HELD_OUT}")


def _read_documents(spark: SparkSession, data: str, *also: str) -> DataFrame:
    set_default_arrow_batch_size(spark)
    return Warehouse(spark, data).unchecked("documents").select("doc_id", "text", *also)
