"""Small corpora. All their texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

_SYLLABLES = "ba de ki lo mu na pe ri so tam vé wö za".split()


def make_prose(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def make_cjk_text(seed: int, num_chars: int) -> str:
    """Generate random CJK text with punctuation and no spaces."""
    return "".join(
        random.Random(seed).choices(
            "的一是不了人我在有他这中大来上国个到说们，。", k=num_chars
        )
    )


# Covers null, blank and very long texts, duplicate rows, and duplicate or null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, make_prose("repeated", 30)),
    (4, make_prose("repeated", 30)),
    (4, make_prose("same id", 30)),
    (None, make_prose("no id", 30)),
    (None, make_prose("repeated", 30)),
    (None, None),
    (-5, "ÀÉ İß \u00a0\u2003 \x00 😀 中文 <|endoftext|> it's  two\r\nlines\n"),
    (2**62, "\n".join(make_prose(line, 20) for line in range(6000))),
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row rest original key passes _page _bits stays size count length start offset ids lines flips kept found between "
    "text_hash fingerprint digest serial features label prediction probability raw calibrated a.b"
).split()


def corpus(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"{id_column} bigint, text string"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def nulls_first(doc_id: int | None) -> tuple:
    return doc_id is not None, doc_id
