"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Most features use a lexicon learned from the same labels as the trees. To avoid target leakage through a document's own
rare words, each training document is featurized with an out-of-fold variant of the lexicon.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct, xxhash64
from xxhash import xxh32_intdigest

from liftwatch.functions import double, named
from liftwatch.llm.texts import TEXT, text_udf_column, iter_slices
from liftwatch.llm.toxicity_features import FEATURES, Lexicon, distinct_terms, features
from liftwatch.operators.frames import broadcast_if_small, parameter_grid
from liftwatch.scratch import Materializer, scratch_tables

_log = logging.getLogger(__name__)

# Lexicon variant ``f`` excludes fold ``f``, and the last variant uses all folds. Fold 0 is held out for calibration.
_FOLDS = 5
_GROUP_COLUMNS = ("fold", "label")

# A term's weight is based on the toxic rate of the documents that contain it, minus this many standard errors.
_STANDARD_ERRORS = 3

# Isotonic regression produces many ties; blending in this fraction of the raw score preserves ranking within a step.
_TIE_BREAK = 1e-3

# Use enough bins for the trees to split between any two lexicon weights.
_GBT_PARAMS = {"maxBins": 128, "minInstancesPerNode": 2, "stepSize": 0.2, "seed": 0}
_ROWS_PER_TRAINING_TASK = 100_000


class NullToxicityModel:
    """Fallback model that treats all text as clean, returned by :func:`fit_toxicity` when a class has no examples."""

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` of 0 to every row."""
        return documents.withColumn("score", lit(0.0))

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return all rows, regardless of ``threshold``."""
        return documents


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by :func:`fit_toxicity`."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row is toxic, based only on its text.

        Null text is scored as an empty string, and duplicate rows get the same score.
        """
        featurized = documents.select(
            struct("*").alias("row"), _feature_vector(self.lexicon, lit(_FOLDS))
        )
        scored = self.calibration.transform(_with_raw_score(self.trees, featurized))
        score = expr(f"calibrated + {double(_TIE_BREAK)} * (raw - calibrated)")
        return scored.select(col("row").withField("score", score).alias("row")).select(
            "row.*"
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        scored = self.score(documents.selectExpr("struct(*) AS original", "text"))
        return scored.filter(f"score < {double(threshold)}").select("original.*")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel | NullToxicityModel:
    """Fit a toxicity model to ``documents`` using ``labels``, a DataFrame of ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled documents are sampled by id hash. The lexicon contains each of their words and
    stems that is associated with the toxic label. Null labels and null ids are ignored, and an id with conflicting
    labels is treated as toxic. Duplicate rows, identical texts and most near-duplicates count once.

    If either class has no labelled documents, logs a warning and returns :class:`NullToxicityModel`.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named(label="max(int(toxic))"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with scratch_tables(documents.sparkSession) as materialize:
        labelled = documents.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels, max_examples), "doc_id"
        )
        examples = materialize(_deduplicate_by_minhash(labelled))
        counts = np.zeros((_FOLDS, 2))
        for fold, label, count in examples.groupBy("fold", "label").count().collect():
            counts[fold, label] = count
        if not counts.sum(axis=0).all():
            _log.warning(
                "%d clean and %d toxic examples teach nothing, so every text passes",
                *counts.sum(axis=0),
            )
            return NullToxicityModel()
        lexicon = _learn_lexicon(
            examples, base_rate=float(counts[:, 1].sum() / counts.sum())
        )
        featurized = materialize(
            examples.select(
                "family", "fold", "label", _feature_vector(lexicon, col("fold"))
            )
        )
        # Training takes priority: hold out a calibration fold only if the remaining folds contain both classes.
        is_holdout = "fold = 0" if counts[1:].sum(axis=0).all() else "false"
        # Boosting makes many short passes, so fewer partitions are faster. Sorting makes float rounding deterministic.
        num_partitions = int(counts.sum()) // _ROWS_PER_TRAINING_TASK + 1
        training = (
            featurized.filter(f"NOT {is_holdout}")
            .coalesce(num_partitions)
            .sortWithinPartitions("family", "label")
        )
        gbt = GBTClassifier(maxIter=trees, maxDepth=max_depth, **_GBT_PARAMS).fit(
            training
        )
        return ToxicityModel(
            lexicon,
            gbt,
            calibrate(_with_raw_score(gbt, featurized.filter(is_holdout)), materialize),
        )


def _deduplicate_by_minhash(labelled: DataFrame) -> DataFrame:
    """Keep one example per label and text MinHash, so rare words in heavily duplicated texts are not learned as toxic.

    The shuffle is bounded by the sample size, and avoids writing one small file per input task.
    """

    def compute_minhash(text: str) -> int:
        words = text.encode().lower().split()
        shingles = zip(*(words[offset:] for offset in range(min(len(words), 5))))
        return min(map(xxh32_intdigest, map(b" ".join, shingles)), default=0)

    return (
        labelled.select(
            "label",
            expr(f"{TEXT} AS text"),
            text_udf_column(lambda: compute_minhash, "bigint").alias("family"),
        )
        .groupBy("family", "label")
        .agg(*named(text="min(text)"))
        .selectExpr("*", f"int(pmod(xxhash64(family), {_FOLDS})) AS fold")
    )


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            terms = distinct_terms(batch["text"][rows])
            terms = pa.table(
                {
                    "term": terms["term"],
                    **{
                        name: batch[name][rows].take(terms["owner"])
                        for name in _GROUP_COLUMNS
                    },
                }
            )
            counts = terms.group_by(
                ["term", *_GROUP_COLUMNS], use_threads=False
            ).aggregate([([], "count_all")])
            yield from counts.set_column(
                0, "term", counts["term"].cast(batch["text"].type)
            ).to_batches()


def _learn_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Select terms whose toxic rate significantly exceeds ``base_rate``, weighted by the excess to two decimals."""

    def weight_expr(variant: int) -> str:
        toxic, total = (
            f"sum(IF(fold != {variant}, double({factor} * count_all), 0))"
            for factor in ("label", "1")
        )
        z = _STANDARD_ERRORS
        variance = f"nvl(try_divide({toxic} * ({total} - {toxic}), {total}), 0)"
        wilson_bound = f"({toxic} + {z * z / 2} - {z} * sqrt({variance} + {z * z / 4})) / ({total} + {z * z})"
        return f"greatest(0, round(({wilson_bound} - {double(base_rate)}) / {double(1 - base_rate)}, 2))"

    table = (
        examples.select("text", *_GROUP_COLUMNS)
        .mapInArrow(_term_counts, "term string, fold int, label int, count_all bigint")
        .groupBy("term")
        .agg(
            *named(
                toxic="sum(label * count_all)",
                weights=f"array({', '.join(map(weight_expr, range(_FOLDS + 1)))})",
            )
        )
        .filter("toxic > 1 AND array_max(weights) > 0")
        .toArrow()
    )
    weights = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(-1, _FOLDS + 1)
    )
    return Lexicon(table["term"].combine_chunks(), weights.T.copy())


def _feature_vector(lexicon: Lexicon, variant: Column) -> Column:
    def featurize(texts: pa.Array, variants: pa.Array) -> pa.Array:
        parts = [
            features(texts[rows], lexicon, variants[rows].to_numpy()).ravel()
            for rows in iter_slices(texts)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), np.concatenate([[], *parts])
        )

    return array_to_vector(
        arrow_udf(featurize, "array<double>")(expr(TEXT), variant)
    ).alias("features")


def _with_raw_score(trees: GBTClassificationModel, featurized: DataFrame) -> DataFrame:
    return trees.transform(featurized).withColumn(
        "raw", vector_to_array(col("probability"))[1]
    )


def calibrate(holdout: DataFrame, materialize: Materializer) -> IsotonicRegressionModel:
    """Fit an isotonic regression of ``label`` on ``raw`` scores, smoothed toward the raw score where data is sparse."""
    observed = holdout.selectExpr("raw", "double(label) AS label")
    prior = parameter_grid(
        holdout.sparkSession,
        "raw double, label double",
        [(step / 10, step / 10) for step in range(11)],
    )
    # Most documents share a few scores, so pre-aggregate by score to avoid skewed tasks.
    aggregated = (
        observed.union(prior)
        .groupBy("raw")
        .agg(*named(label="avg(label)", weight="double(count(*))"))
    )
    return IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="calibrated"
    ).fit(materialize(aggregated))
