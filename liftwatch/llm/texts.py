"""Text helpers for SQL expressions and for processing size-bounded Arrow arrays inside tasks."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

TEXT = "make_valid_utf8(coalesce(text, ''))"

# Forms a composite key with ``doc_id`` to distinguish rows with duplicate or null ids.
TEXT_HASH = "xxhash64(coalesce(text, ''))"

# Target bytes of text that a task processes at a time. A longer document gets its own slice.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_lower(text: str) -> str:
    """Build SQL to lowercase A to Z only. ``translate`` is slow, so pure ASCII text uses the equivalent ``lower``."""
    translate_args = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
    return f"IF(octet_length({text}) = length({text}), lower({text}), translate({text}, {translate_args}))"


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless already configured, since each batch is copied several times."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``target_bytes``, releasing unused Arrow memory after each."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def text_udf_column(
    fn_factory: Callable[[], Callable[[str], object]],
    return_type: str,
    text: str = TEXT,
) -> Column:
    """Return a column that applies a function to each text. ``fn_factory`` builds the function once per task."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fn = fn_factory()
        for texts in batches:
            yield pa.array([fn(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(compute, spark_type)(expr(text))


def with_udf_fields(
    df: DataFrame, fn_factory: Callable[[], Callable[[str], tuple]], schema: str
) -> DataFrame:
    """Add a column for each field in ``schema``, all computed by a single :func:`text_udf_column` UDF."""
    result = text_udf_column(fn_factory, schema)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of :func:`texts_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class Words(NamedTuple):
    """Dictionary-encoded words in order: word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array, extra_chars: str = "") -> Words:
    """Split texts into words made of Unicode letters, marks and digits, and the ASCII characters in ``extra_chars``."""
    word_chars = (string.ascii_letters + string.digits + extra_chars).encode()
    translation_table = bytes(
        byte if byte in word_chars or byte > 127 else ord(" ") for byte in range(256)
    )
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    validity, offsets, data = texts.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(translation_table))
    word_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, cleaned])
    )
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
    )
