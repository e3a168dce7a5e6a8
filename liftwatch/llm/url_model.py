"""Variable-order character Markov models for blocked and allowed URLs, with a calibrated likelihood ratio.

Each character is predicted from the longest observed context, and Witten-Bell smoothing backs off to the next shorter
one. The log probability decomposes into a sum: each observed context adds its log backoff weight, and each observed
n-gram adds its gain over the backoff estimate. A URL's log ratio is therefore a sum of substring weights, and scoring
only needs that weight table.

The table holds every n-gram in the training examples and is never pruned. A small table is broadcast so that URLs are
scored without a shuffle. For a larger one, each block of URLs fetches a shard with only the entries it needs.
"""

from __future__ import annotations

from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from liftwatch.functions import double, named
from liftwatch.llm.texts import ascii_lower
from liftwatch.llm.url_substrings import SubstringWeights, keys_of, distinct_lookup_keys
from liftwatch.scratch import Materializer, scratch_tables, stored

URL = "make_valid_utf8(coalesce(url, ''))"
HOST = ascii_lower(f"regexp_extract({URL}, '://([^/?#]*)', 1)")

# Broadcast threshold in model entries (16 bytes each), and target URL bytes per block for sharded scoring.
LOCAL_ENTRIES = 2_000_000
BLOCK_BYTES = 1 << 20

# Hosts are hashed into folds. Version ``f`` of the two models holds out fold ``f``; the last trains on all folds.
_FOLDS = 3
_EDITIONS = range(_FOLDS + 1)

# SQL predicate that selects each model's training examples.
_SIDES = {
    f"{label}_{version}": f"blocked = {label == 'blocked'} AND fold != {version}"
    for label in ("allowed", "blocked")
    for version in _EDITIONS
}

# Start and end markers for a URL, and the alphabet size of the uniform base distribution.
_START, _END = "\x02", "\x03"
_ALPHABET = 256

# Weights are fixed-point integers, so results do not depend on summation order.
_UNITS_PER_NAT = 1 << 30

# Bin width for calibrating per-character log ratios. There can be at most a few thousand bins.
_BIN = 0.01


@dataclass(frozen=True)
class UrlModel:
    """The allowed and blocked models, with a logistic calibration that maps their log ratio to a probability.

    ``counts`` holds the frequency of each ``sequence`` of ``order + 1`` characters in ``allowed`` and ``blocked`` URLs.
    ``weights`` holds each substring's contribution to the log ratio, by hash ``key``.
    """

    counts: DataFrame
    weights: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, pages: DataFrame) -> DataFrame:
        """Add each ``url``'s ``log_ratio`` of blocked to allowed, in nats per character, and its ``block_chance``.

        Null URLs are scored as empty strings. Large models materialize and shuffle the rows, so keep them narrow.
        """
        rows = pages.selectExpr(
            "struct(*) AS row", f"{_padded_url(self.order)} AS padded"
        )
        score_fn = (
            _score_unsharded
            if self.weights.count() <= LOCAL_ENTRIES
            else _score_sharded
        )
        scored = score_fn(rows, self.weights, self.order).selectExpr(
            "row", f"units / {_UNITS_PER_NAT} AS ratio"
        )
        probability = expr(
            f"1 / (1 + exp(-({double(self.slope)} * ratio + {double(self.intercept)})))"
        )
        row = (
            col("row")
            .withField("log_ratio", col("ratio"))
            .withField("block_chance", probability)
        )
        return scored.select(row.alias("row")).select("row.*")


def fit_url_model(examples: DataFrame, order: int = 5) -> UrlModel:
    """Fit a model on the ``url`` column and ``blocked`` label, using contexts of up to ``order`` characters.

    The probabilities are intended for unseen hosts, so calibration uses out-of-fold log ratios with folds grouped by
    host. If there are too few hosts for that, the ratio is left uncalibrated.

    Rows with a null ``blocked`` label are ignored. Unless both classes are present, every probability is 0.5.
    """
    if order < 0:
        raise ValueError("order must not be negative")
    with scratch_tables(examples.sparkSession) as keep:
        fold_expr = f"pmod(xxhash64({HOST}), {_FOLDS}) AS fold"
        examples = keep(
            examples.filter("blocked IS NOT NULL").selectExpr(
                "url", "blocked", fold_expr
            )
        )
        ngram_expr = f"explode(regexp_extract_all({_padded_url(order)}, '(?s)(?=(.{{{order + 1}}})).', 1)) AS sequence"
        count_aggs = named(
            **{
                model_name: f"count_if({condition})"
                for model_name, condition in _SIDES.items()
            }
        )
        counts = (
            examples.selectExpr("blocked", "fold", ngram_expr)
            .groupBy("sequence")
            .agg(*count_aggs)
        )
        counts = stored(counts, "url-sequences")
        weights = stored(_weights(counts, order, keep), "url-weights")
        *fold_models, model = (
            UrlModel(
                counts.selectExpr(
                    "sequence",
                    f"allowed_{version} AS allowed",
                    f"blocked_{version} AS blocked",
                ),
                weights.selectExpr("key", f"weight_{version} AS weight"),
                order,
            )
            for version in _EDITIONS
        )
        slope, intercept = _fit_calibration(examples, fold_models)
    return replace(model, slope=slope, intercept=intercept)


def _fit_calibration(
    examples: DataFrame, trials: Sequence[UrlModel]
) -> tuple[float, float]:
    fold_labels = examples.select("fold", "blocked").distinct().collect()

    def has_both_classes(folds: Container[int]) -> bool:
        return len({blocked for fold, blocked in fold_labels if fold in folds}) == 2

    usable_folds = [
        fold for fold in range(_FOLDS) if has_both_classes(set(_EDITIONS) - {fold})
    ]
    if not has_both_classes(usable_folds):
        return float(has_both_classes(_EDITIONS)), 0.0
    scored = reduce(
        DataFrame.union,
        (
            trials[fold].score(examples.filter(f"fold = {fold}"))
            for fold in usable_folds
        ),
    )
    bin_counts = (
        scored.groupBy(*named(ratio=f"round(log_ratio / {_BIN}) * {_BIN}"), "blocked")
        .count()
        .collect()
    )
    return _fit_platt_scaling(*np.array(sorted(bin_counts), float).T)


def _padded_url(order: int) -> str:
    return f"concat('{_START * order}', regexp_replace(lower({URL}), '[{_START}{_END}]', ' '), '{_END}')"


def _weights(counts: DataFrame, order: int, keep: Materializer) -> DataFrame:
    """Compute the weight of each substring ``key`` per model version, summing its n-gram and context terms.

    Probabilities are computed one n-gram length at a time. The alphabet size bounds how many characters can follow a
    context or precede an n-gram, so none of these windows or joins has a hot key.
    """

    def build_log_ratios(template: str) -> Column:
        """Compute blocked minus allowed per version. The term is null for unseen substrings and counts as 0."""
        scaled = {
            name: f"nvl(bigint(rint({template.format(side=name)} * {_UNITS_PER_NAT})), 0)"
            for name in _SIDES
        }
        ratios = {
            f"weight_{v}": scaled[f"blocked_{v}"] + " - " + scaled[f"allowed_{v}"]
            for v in _EDITIONS
        }
        return struct(*named(**ratios))

    def apply_smoothing(ngrams: DataFrame) -> DataFrame:
        witten_bell = "try_divide({side}.own + {side}.kinds * shorter.{side}, {side}.total + {side}.kinds)"
        probability = struct(
            *_per_model_columns("nvl(" + witten_bell + ", shorter.{side})")
        ).alias("chance")
        gain = build_log_ratios(
            "log1p(try_divide({side}.own, {side}.kinds * shorter.{side}))"
        )
        return ngrams.select(
            "sequence", probability, concat("gains", array(gain)).alias("gains")
        )

    suffix_expr = f"explode(transform(sequence(1, {order + 1}), width -> right(sequence, width))) AS sequence"
    stats_template = """struct({side} AS own, sum({side}) OVER (PARTITION BY context) AS total,
                      count_if({side} > 0) OVER (PARTITION BY context) AS kinds)"""
    ngram_stats = keep(
        counts.selectExpr(suffix_expr, *_SIDES)
        .groupBy("sequence", *named(context="left(sequence, length(sequence) - 1)"))
        .agg(*_per_model_columns("sum({side})"))
        .select("sequence", "context", *_per_model_columns(stats_template))
    )
    uniform_prior = {
        "shorter": struct(*_per_model_columns(double(1 / _ALPHABET))),
        "gains": array(),
    }
    probs = apply_smoothing(
        ngram_stats.filter("length(sequence) = 1").withColumns(uniform_prior)
    )
    for length in range(2, order + 2):
        ngrams = ngram_stats.filter(f"length(sequence) = {length}").selectExpr(
            "*", "substr(sequence, 2) AS suffix"
        )
        probs = apply_smoothing(
            ngrams.join(probs.toDF("suffix", "shorter", "gains"), "suffix")
        )
    gains = probs.selectExpr("sequence", "posexplode(gains)").selectExpr(
        "right(sequence, pos + 1)", "col", "false"
    )
    backoff = build_log_ratios(
        "ln(try_divide({side}.kinds, {side}.total + {side}.kinds))"
    )
    terms = (
        ngram_stats.select("context", backoff, lit(True))
        .union(gains)
        .toDF("substring", "term", "as_context")
    )
    weight_sums = {
        f"weight_{version}": f"sum(term.weight_{version})" for version in _EDITIONS
    }
    key = arrow_udf(keys_of, "bigint")("substring").alias("key")
    return (
        terms.distinct()
        .groupBy("substring")
        .agg(*named(**weight_sums))
        .select(key, *weight_sums)
    )


def _score_unsharded(rows: DataFrame, weights: DataFrame, order: int) -> DataFrame:
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(weights.toArrow())

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            pa.array,
            map(
                SubstringWeights(broadcast_weights.value, order).per_character, batches
            ),
        )

    return rows.withColumn("units", arrow_udf(score_batches, "double")("padded"))


def _score_sharded(rows: DataFrame, weights: DataFrame, order: int) -> DataFrame:
    """Score URLs against weight shards. Keys are deduplicated per block, so even ``https:`` is not a hot key."""

    def get_lookup_keys(urls: pa.Table) -> pa.Table:
        keys = distinct_lookup_keys(urls["padded"].combine_chunks(), order)
        return pa.table({"block": pa.repeat(urls["block"][0], len(keys)), "key": keys})

    def score_block(urls: pa.Table, shard: pa.Table) -> pa.Table:
        scores = SubstringWeights(shard, order).per_character(
            urls["padded"].combine_chunks()
        )
        return pa.table({"serial": urls["serial"], "units": scores})

    rows = stored(rows.withColumn("serial", monotonically_increasing_id()), "urls")
    (num_blocks,) = rows.selectExpr(
        f"nvl(sum(octet_length(padded)), 0) div {BLOCK_BYTES} + 1"
    ).first()
    lookup_blocks, scoring_blocks = (
        rows.selectExpr(
            "serial", "padded", f"pmod(xxhash64(serial), {num_blocks}) AS block"
        ).groupBy("block")
        for _ in range(2)
    )
    shards = (
        lookup_blocks.applyInArrow(get_lookup_keys, "block bigint, key bigint")
        .join(weights.hint("merge"), "key")
        .groupBy("block")
    )
    return rows.join(
        scoring_blocks.cogroup(shards).applyInArrow(
            score_block, "serial bigint, units double"
        ),
        "serial",
    )


def _per_model_columns(template: str) -> list[Column]:
    """Expand a SQL template into one column per model, aliased to the model name."""
    return named(
        **{model_name: template.format(side=model_name) for model_name in _SIDES}
    )


def _fit_platt_scaling(
    ratio: np.ndarray, labels: np.ndarray, url_counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method.

    Weak L2 regularization toward the uncalibrated ratio keeps the fit finite on small or separable samples.
    """
    design = np.column_stack([ratio, np.ones(len(ratio))])
    coefficients = np.zeros(2)
    prior_mean = np.array([1.0, 0.0])
    l2_penalty = np.array([0.01, 0.25])
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (url_counts * (probs - labels)) + l2_penalty * (
            coefficients - prior_mean
        )
        hessian = (design.T * (url_counts * probs * (1 - probs))) @ design + np.diag(
            l2_penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])
