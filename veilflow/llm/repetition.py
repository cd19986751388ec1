"""Quality filter based on repeated word n-grams and duplicate lines within a document."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from veilflow.llm.arrays import (
    as_struct,
    lengths_to_offsets,
    apply_text_udf,
    mix_hash64,
    split_words,
)
from veilflow.llm.corpus import sanitized_text, with_fields
from veilflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum allowed fraction of characters for each metric, from Rae et al., "Scaling Language Models", 2021.
LIMITS = {
    "dup_line_share": 0.20,
    "top_2gram_share": 0.20,
    "top_3gram_share": 0.18,
    "top_4gram_share": 0.16,
    "dup_5gram_share": 0.15,
    "dup_6gram_share": 0.14,
    "dup_7gram_share": 0.13,
    "dup_8gram_share": 0.12,
    "dup_9gram_share": 0.11,
    "dup_10gram_share": 0.10,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MAX_TOP_NGRAM = 4
_REPEAT_WINDOW = 8
_MAX_NGRAM = 10


def score_repetition(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    limits: Mapping[str, float] = LIMITS,
) -> DataFrame:
    """Add repetition metrics and filter results for ``text``. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line; ``dup_line_share``: their fraction of characters
    - ``n_repeat_words``: words covered by any repeated 8-gram, including its first occurrence
    - ``dup_Ngram_share``: fraction of ``word_chars`` covered by N-grams that occurred earlier in the text
    - ``top_Ngram_share``: largest fraction of ``word_chars`` covered by the repeats of a single N-gram
    - ``base_failed``: fewer than ``min_words`` words, or ``n_repeat_words`` above ``max_repeat_percent`` of all words
    - ``exceeded``: the first of ``limits`` that the text exceeds, if any; ``kept``: the text passes all checks

    Each text is scored independently and in full, without a shuffle, so duplicate rows get identical results.
    Null or empty text scores 0 on every metric and is not kept. Existing columns with the same name as an output
    column are overwritten; all others are preserved.
    """
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in LIMITS),
        ]
    )
    scored = with_fields(
        docs,
        apply_text_udf(measure_repetition, schema, sanitized_text()),
        [*COUNT_COLUMNS, *LIMITS],
    )
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    violations = (when(col(name) > limit, name) for name, limit in limits.items())
    exceeded = coalesce(*violations, lit(None).cast("string"))
    return scored.withColumns(
        {
            "base_failed": failed,
            "exceeded": exceeded,
            "kept": ~failed & exceeded.isNull(),
        }
    )


def measure_repetition(texts: pa.Array) -> pa.StructArray:
    words, text_idx = split_words(texts)
    char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())

    def sum_by_text(positions: np.ndarray | slice, weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[positions], weights, len(texts)).astype(np.int64)

    metrics = _measure_lines(texts) | {
        "n_words": np.bincount(text_idx, minlength=len(texts)),
        "word_chars": sum_by_text(slice(None), np.diff(char_offsets)),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64()),
    }
    for n, starts, n_repeats in _find_repeated_ngrams(words, text_idx):
        if n == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_by_text(
                starts, _ends_without_overlap(starts, n) - starts
            )
        if n <= _MAX_TOP_NGRAM:
            name, n_chars = f"top_{n}gram_share", np.zeros(len(texts), dtype=np.int64)
            np.maximum.at(
                n_chars,
                text_idx[starts],
                n_repeats * (char_offsets[starts + n] - char_offsets[starts]),
            )
        else:
            name, dup_idx = f"dup_{n}gram_share", starts[n_repeats == 0]
            n_chars = sum_by_text(
                dup_idx,
                char_offsets[_ends_without_overlap(dup_idx, n)] - char_offsets[dup_idx],
            )
        metrics[name] = np.minimum(n_chars / np.maximum(metrics["word_chars"], 1), 1.0)
    return as_struct({name: metrics[name] for name in (*COUNT_COLUMNS, *LIMITS)})


def _find_repeated_ngrams(
    words: pa.Array, text_idx: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n, yield ``(n, starts, n_repeats)`` for the n-grams that occur more than once within their text.

    ``n_repeats`` holds the number of repeats at an n-gram's first occurrence, and 0 at later occurrences.

    Each n-gram's rolling hash extends the hash of its (n-1)-gram prefix. Unique n-grams are pruned at each step,
    since an n-gram can only repeat if its prefix does.
    """
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    text_ends = np.cumsum(np.bincount(text_idx))[text_idx]
    starts = np.arange(len(word_ids))
    hashes = mix_hash64(text_idx.astype(np.uint64) << np.uint64(32) | word_ids)
    for n in range(2, _MAX_NGRAM + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = mix_hash64(hashes[in_bounds] + word_ids[starts + n - 1])
        _, first_idx, ngram_ids, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        n_repeats = np.zeros(len(starts), dtype=np.int64)
        n_repeats[first_idx] = counts - 1
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, n_repeats[is_repeated]


def _ends_without_overlap(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the end position of each n-gram, clipped to the start of the next one."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(split.flatten()), "")
    lines = split.flatten().filter(has_word)
    text_idx = pc.list_parent_indices(split).filter(has_word).to_numpy()
    _, first_idx = np.unique(
        text_idx << 32 | lines.dictionary_encode().indices.to_numpy(), return_index=True
    )
    dup_idx = np.delete(np.arange(len(lines)), first_idx)
    line_lengths = pc.utf8_length(lines).to_numpy()
    total_chars = np.maximum(np.bincount(text_idx, line_lengths, len(texts)), 1)
    return {
        "n_dup_lines": np.bincount(text_idx[dup_idx], minlength=len(texts)),
        "dup_line_share": np.bincount(
            text_idx[dup_idx], line_lengths[dup_idx], len(texts)
        )
        / total_chars,
    }
