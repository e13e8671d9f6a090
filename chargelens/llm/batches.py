"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

# Target bytes of text per chunk. Intermediate arrays use up to 80 times as much memory.
CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(lengths.sum())


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words; return their row indices, vocabulary indices and the vocabulary."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def map_in_arrow_chunked(
    df: DataFrame,
    column: str | int,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on about ``CHUNK_BYTES`` of a string column at a time, in whole rows.

    By default Spark sends batches of up to 64 MB and holds several off-heap copies of each, so
    this lowers the session's batch size limit unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            for start, end in pairwise(run_bounds(offsets(sizes)[:-1] // CHUNK_BYTES)):
                yield batch.slice(start, end - start)

    return df.mapInArrow(lambda batches: func(iter_chunks(batches)), schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by numeric ``keys`` to about ``target_rows`` without splitting groups.

    This processes many small groups per call, whereas ``applyInArrow`` makes one call per group.
    """
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        group_starts = run_bounds(*(buffered[key].to_numpy() for key in keys))[:-1]
        split_points = group_starts[run_bounds(group_starts // target_rows)[:-1]]
        for start, end in pairwise(split_points):
            yield buffered.slice(start, end - start)
        buffered = buffered.slice(split_points[-1]) if len(split_points) else None
    if buffered is not None:
        yield buffered


def map_chunks(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch, pa.Array], Sequence[pa.Array]],
    schema: StructType,
) -> DataFrame:
    """Return the columns ``func`` computes from each chunk and its texts (nulls read as empty)."""
    text_index = [name.lower() for name in df.columns].index(column)

    def compute(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            columns = func(chunk, chunk[text_index].fill_null(""))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    # ``mapInArrow`` treats dots in names as nested field access, so rename columns by position.
    return map_in_arrow_chunked(
        df.toDF(*map(str, range(len(df.columns)))), text_index, compute, schema
    )


def map_texts(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.Array], Sequence],
    new_columns_ddl: str,
    keep_input: bool = True,
) -> DataFrame:
    """Add the columns in ``new_columns_ddl`` by applying ``kernel`` to chunks of a text column.

    Nulls are passed to the kernel as empty strings. Existing columns of the same name are replaced.
    """
    new_fields = StructType.fromDDL(new_columns_ddl).fields
    new_types = [to_arrow_type(field.dataType) for field in new_fields]
    dropped = {field.name for field in new_fields} | (set() if keep_input else {column})
    passthrough = [
        index for index, name in enumerate(df.columns) if name.lower() not in dropped
    ]

    def append_columns(chunk: pa.RecordBatch, texts: pa.Array) -> list[pa.Array]:
        return [
            *chunk.select(passthrough).columns,
            *map(pa.array, kernel(texts), new_types),
        ]

    schema = StructType([*(df.schema[index] for index in passthrough), *new_fields])
    return map_chunks(df, column, append_columns, schema)
