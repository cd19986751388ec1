"""Helpers for processing a task's texts as Arrow and NumPy arrays in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from veilflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Small enough that the arrays derived from one slice fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes`` of text. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``batch_fn`` to slices of a text column as an Arrow UDF, one value per text. Texts must not be null."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[text_slice]) for text_slice in text_slices(texts)]
        )

    # Mark as nondeterministic so Spark doesn't inline the UDF into filters on its result and evaluate it twice.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()(text)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 shifts and multipliers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_long_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split unsigned hashes at ``offsets`` into lists compatible with Spark's ``array<long>``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64))
    )


def from_long_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy().view(np.uint64), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def as_struct(fields: dict[str, pa.Array | np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
