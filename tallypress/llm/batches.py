"""Helpers for processing text in size-bounded Arrow batches and converting arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough that the arrays computed from one block fit in the CPU cache.
SMALL_BLOCK_BYTES = 1 << 20
# Steps that count or skip duplicates benefit more from larger blocks.
LARGE_BLOCK_BYTES = 1 << 24

TextProcessor = Callable[[list[bytes]], pa.Array]


def encode_utf8(text: Column | str = "text") -> Column:
    """Cast text to a binary column named ``text``, replacing null with empty bytes."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b"")).alias("text")


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = SMALL_BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(rows, texts)`` blocks with about ``block_bytes`` of text. Texts are never split."""
    for batch in batches:
        for block_slice in _split_evenly(batch["text"], block_bytes):
            yield batch[block_slice], batch["text"][block_slice].to_pylist()


def apply_text_udf(
    result_type: str, make_processor: Callable[[], TextProcessor], text: Column
) -> Column:
    """Process ``text`` in blocks with an Arrow UDF, creating the processor once per task."""

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = make_processor()
        for texts in batches:
            for block_slice in _split_evenly(texts, SMALL_BLOCK_BYTES):
                yield processor(texts[block_slice].to_pylist())

    return process_batches(encode_utf8(text))


def build_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    return build_list_array(np.concatenate(rows), [len(row) for row in rows])


def iter_list_rows(list_array: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each numeric list as a NumPy array. Null lists become empty arrays."""
    values = list_array.flatten().to_numpy()
    end_offsets = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy())
    return (values[start:end] for start, end in pairwise([0, *end_offsets]))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _split_evenly(texts: pa.Array, block_bytes: int) -> list[slice]:
    if not len(texts):
        return []
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    target_offsets = np.linspace(
        0, end_offsets[-1], -(-end_offsets[-1] // block_bytes) + 1
    )
    boundaries = np.unique(np.searchsorted(end_offsets, target_offsets, side="right"))
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]
