"""Mix sources into one training stream with given proportions, using weighted fair queueing (Demers et al., 1989).

Each source queues its documents in a shuffled order, once per epoch. A document's virtual finish time is the source's
cumulative word count, including that document, divided by the source's target. Sorting all queues by that time
interleaves them so that every part of the stream has the target proportions. The stream is truncated at the budget.

Only ids and sizes are sorted. Both running sums use balanced range partitions, so a large source does not cause task
skew, and the table of sources is never collected to the driver.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from liftwatch.functions import double, named
from liftwatch.llm.sieve import fetch_rows
from liftwatch.llm.spans import word_count
from liftwatch.operators.frames import join_lookup
from liftwatch.operators.ranking import with_ranks
from liftwatch.scratch import scratch_tables

_ROW_HASH = "xxhash64(coalesce(text, ''), source)"
_DOCUMENT_COLUMNS = (
    "serial",
    "doc_id",
    "text_hash",
    "source",
    "size",
    "source_size",
    "target",
)

# Decimal sums, unlike double sums, do not depend on summation order.
_WEIGHT_TYPE = "decimal(28, 14)"


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan a stream of ``budget`` times the corpus word count, split across sources by ``weights`` (source, weight).

    A source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed to the
    other sources. The document that crosses a source's target is split in two, so a long document cannot skew the mix.

    Returns the queue, with at least one piece per input row: the row's ``serial``, ``doc_id``, ``text_hash``,
    ``source`` and ``size``, its ``source_size`` and ``target``, the ``epoch``, the piece's ``start`` in the document
    and ``position`` in the stream, and the number of words ``taken``, which is 0 beyond the budget. The result depends
    on ``seed`` but not on input row order.

    Words are separated by ASCII whitespace, and a null text has none. A null source is treated like any other. A source
    without a weight is not sampled, and multiple weights for one source are summed. Duplicate rows and null ids are
    queued normally. Other columns are dropped, and an empty input returns no rows.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    key_columns = named(
        serial="monotonically_increasing_id()",
        text_hash=_ROW_HASH,
        queue="struct(source)",
    )
    with scratch_tables(documents.sparkSession) as materialize:
        doc_sizes = materialize(
            documents.select("doc_id", *key_columns, word_count().alias("weight"))
        )
        sources = materialize(_aggregate_sources(doc_sizes, weights))
        num_sources, total_words, min_weight = sources.selectExpr(
            "count(*)", "nvl(sum(source_size), 0)", "min(weight)"
        ).first()
        if num_sources and min_weight < 0:
            raise ValueError("a source's weight must not be negative")
        word_budget = Fraction(budget).limit_denominator(1_000_000) * total_words
        shuffled = doc_sizes.withColumn(
            "lot", expr(f"xxhash64({seed:d}L, doc_id, text_hash)")
        )
        ranked_docs = with_ranks(shuffled, ["queue"], ["lot", "serial"])
        targets = _allocate_targets(sources, float(word_budget), max_epochs)
        pieces = materialize(
            _expand_epochs(
                join_lookup(ranked_docs, targets, "queue", num_sources, materialize),
                max_epochs,
            )
        )
        stream = with_ranks(
            pieces, ["stream"], ["finish", "lot", "source", "serial", "epoch", "start"]
        )
    taken_sql = f"IF(target > 0, greatest(0, least(weight, {int(word_budget)}L - below)), 0) AS taken"
    return stream.selectExpr(
        *_DOCUMENT_COLUMNS, "epoch", "start", "below AS position", taken_sql
    )


def sampled_word_counts(queue: DataFrame) -> DataFrame:
    """Sum the words ``taken`` across all epochs for each input row of :func:`mix_sources`."""
    return (
        queue.groupBy(*_DOCUMENT_COLUMNS)
        .agg(*named(taken="sum(taken)"))
        .drop("serial", "text_hash")
    )


def mixed_documents(documents: DataFrame, queue: DataFrame) -> DataFrame:
    """Build the stream planned by :func:`mix_sources`: one full document row per piece, ordered by ``position``.

    For a partially sampled document, ``text`` contains only the sampled words, joined by single spaces.
    """
    pieces = queue.filter("taken > 0").select(
        "doc_id", "text_hash", "size", "start", "taken", "position"
    )
    words_sql = r"slice(regexp_extract_all(row.text, r'[^ \x09-\x0D]+', 0), int(start) + 1, int(taken))"
    sampled_text = expr(f"IF(taken = size, row.text, array_join({words_sql}, ' '))")
    output_row = (
        col("row")
        .withField("text", sampled_text)
        .withField("position", col("position"))
    )
    return (
        fetch_rows(documents, pieces, _ROW_HASH)
        .select(output_row.alias("row"))
        .select("row.*")
        .orderBy("position")
    )


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = doc_sizes.selectExpr("queue", "weight AS size")
    source_weights = weights.selectExpr(
        "struct(source) AS queue", f"CAST(weight AS {_WEIGHT_TYPE}) AS weight"
    )
    by_source = sizes.unionByName(source_weights, allowMissingColumns=True).groupBy(
        "queue"
    )
    return by_source.agg(
        *named(source_size="nvl(sum(size), 0)", weight="nvl(sum(weight), 0)")
    )


def _allocate_targets(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources cover the rest."""
    capacity = f"source_size * {max_epochs:d}"
    words_per_weight = 0.0
    while True:
        is_capped = f"{capacity} <= {double(words_per_weight)} * weight"
        capped_words, uncapped_weight = sources.selectExpr(
            f"nvl(sum({capacity}) FILTER (WHERE {is_capped}), 0)",
            f"double(sum(weight) FILTER (WHERE NOT {is_capped}))",
        ).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.selectExpr(
                "queue",
                f"least(double({capacity}), {double(words_per_weight)} * weight) AS target",
            )
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _expand_epochs(ranked_docs: DataFrame, max_epochs: int) -> DataFrame:
    """Repeat each document per epoch its source can reach, with each piece's words (``weight``) and finish time."""
    last_epoch = (
        f"int(least({max_epochs - 1:d}, nvl(floor(try_divide(target, total)), 0)))"
    )
    single_piece = "named_struct('start', 0L, 'weight', size)"
    split_pieces = "named_struct('start', 0L, 'weight', room), named_struct('start', room, 'weight', size - room)"
    return (
        ranked_docs.withColumnsRenamed({"weight": "size"})
        .selectExpr(
            "*",
            "queue.source",
            "total AS source_size",
            f"explode(sequence(0, {last_epoch})) AS epoch",
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS, "lot", "epoch", "epoch * total + below AS earlier"
        )
        .selectExpr("*", "bigint(rint(target)) - earlier AS room")
        .selectExpr(
            "*",
            f"inline(IF(room > 0 AND room < size, array({split_pieces}), array({single_piece})))",
        )
        .selectExpr(
            "*",
            "nvl(try_divide(earlier + start + weight, target), double('inf')) AS finish",
            "0 AS stream",
        )
        .drop("earlier", "room")
    )
