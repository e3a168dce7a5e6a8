"""Select documents that resemble a target corpus by importance resampling (based on Xie et al., 2023).

Each corpus is modelled by its word n-gram frequencies over a fixed number of hash buckets. A document's weight
measures how much more likely its n-grams are in the target. Adding Gumbel noise and taking the top scores gives a
weighted sample without replacement. Texts are read twice, to count and to score, and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from liftwatch.functions import named
from liftwatch.llm.hashed_ngrams import ngram_buckets
from liftwatch.llm.sieve import fetch_rows
from liftwatch.llm.spans import prefix_sums
from liftwatch.llm.texts import TEXT, TEXT_HASH, iter_slices
from liftwatch.operators.ranking import with_ranks
from liftwatch.scratch import stored

# Logarithms are stored as fixed-point integers (thousandths), so sums are exact and order-independent.
_SCALE = 1000

# Each task and the model hold one value per bucket, so this caps each array at 32 MB.
MAX_BUCKETS = 1 << 22

_MEASURES = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed n-gram model. ``gains[bucket]`` is the log ratio of target to source frequency, in thousandths."""

    gains: np.ndarray
    max_words: int

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``, the floored mean log ratio of the features (0 if none)."""
        log_ratios, max_words = self.gains, self.max_words

        def compute_metrics(texts: pa.Array) -> pa.Array:
            counts = np.zeros((max_words, len(texts)), np.int64)
            totals = np.zeros(len(texts), np.int64)
            for rows in iter_slices(texts):
                for i, (bucket_ids, ngram_counts) in enumerate(
                    ngram_buckets(texts[rows], max_words, len(log_ratios))
                ):
                    counts[i, rows] = ngram_counts
                    totals[rows] += np.diff(
                        prefix_sums(log_ratios[bucket_ids])[prefix_sums(ngram_counts)]
                    )
            n_features = counts.sum(axis=0)
            return pa.StructArray.from_arrays(
                [counts[0], n_features, totals // np.maximum(n_features, 1)], _MEASURES
            )

        metrics = arrow_udf(
            compute_metrics, ", ".join(f"{name} bigint" for name in _MEASURES)
        )(expr(TEXT))
        return documents.withColumns({name: metrics[name] for name in _MEASURES})


def fit_importance(
    documents: DataFrame, target: DataFrame, max_words: int = 2, buckets: int = 10_000
) -> ImportanceModel:
    """Fit an importance model on all texts in ``documents`` and ``target``, with add-one smoothing of bucket counts.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lower-cased. Features are
    n-grams of up to ``max_words`` words. Duplicate rows each count, and a corpus without words has a uniform
    distribution.
    """
    if max_words < 1 or not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(
            f"max_words must be at least 1, and buckets between 1 and {MAX_BUCKETS}"
        )
    source_counts, target_counts = (
        _bucket_counts(corpus, max_words, buckets) + 1 for corpus in (documents, target)
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        np.floor(_SCALE * np.log(ratios)).astype(np.int64), max_words
    )


def importance_ranks(
    documents: DataFrame,
    model: ImportanceModel,
    share: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Sample a fraction ``share`` of the rows with at least ``min_words`` words, rounding the sample size down.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``n_words``, ``n_features``, ``weight``, ``score``
    (weight plus Gumbel noise) and a 1-based ``rank``, which is null for unsampled rows. The noise depends only on
    ``seed`` and the id. Ties are broken by ascending id.

    A null text has no words. Null ids get the same noise and sort first. Duplicate rows get the same score but
    distinct ranks. Other columns are dropped, and empty input returns no rows.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    fraction = Fraction(share).limit_denominator(1_000_000)
    id_hash = f"bigint(conv(left(sha2('{seed:d}:' || nvl(string(doc_id), ''), 256), 8), 16, 10))"
    noise = f"floor(-{_SCALE} * ln(-ln(({id_hash} + 0.5D) / {2**32}D)))"
    weighted = model.weigh(documents.select("doc_id", "text"))
    row = f"struct(doc_id, {TEXT_HASH} AS text_hash, {', '.join(_MEASURES)}, weight + {noise} AS score)"
    scored = stored(
        weighted.select(*named(row=row, serial="monotonically_increasing_id()")),
        "importance",
    )
    sort_keys = {
        "lowness": "-row.score",
        "doc_id": "row.doc_id",
        "text_hash": "row.text_hash",
        "serial": "serial",
    }
    keyed = scored.select(
        "row",
        *named(eligible=f"row.n_words >= {min_words:d}", weight="1L", **sort_keys),
    )
    is_sampled = (
        f"eligible AND below < total * {fraction.numerator} div {fraction.denominator}"
    )
    return with_ranks(keyed, ["eligible"], list(sort_keys)).selectExpr(
        "row.*", f"IF({is_sampled}, below + 1, NULL) AS rank"
    )


def select_sampled_documents(documents: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the rows sampled by :func:`importance_ranks`, with all input columns and their ``rank``."""
    sampled = fetch_rows(
        documents,
        ranks.filter("rank IS NOT NULL").select("doc_id", "text_hash", "rank"),
    )
    return sampled.select(
        col("row").withField("rank", col("rank")).alias("row")
    ).select("row.*")


def _bucket_counts(corpus: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """Count features per bucket. Each task pre-aggregates its counts, so it shuffles at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                for bucket_ids, _ in ngram_buckets(
                    batch["text"][rows], max_words, buckets
                ):
                    counts += np.bincount(bucket_ids, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
        )

    partial_counts = corpus.selectExpr(f"{TEXT} AS text").mapInArrow(
        count_partition, "bucket bigint, features bigint"
    )
    table = (
        partial_counts.groupBy("bucket").agg(*named(features="sum(features)")).toArrow()
    )
    totals = np.zeros(buckets, np.int64)
    totals[table["bucket"].to_numpy()] = table["features"].to_numpy()
    return totals
