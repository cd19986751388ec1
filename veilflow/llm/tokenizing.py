"""Tokenize text with the tokenizers library, caching results so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from veilflow.llm.arrays import text_slices
from veilflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 4 << 20
_MEMO_BYTES = 96 << 20
_WORDS_PER_CALL = 1_000
_ID_LIST_TYPE = pa.list_(pa.uint32())

# Normalizer and pre-tokenizer steps, matched on their relevant settings, that process the text after a word boundary
# independently of the preceding word. The two splitting steps also end a token at that boundary.
_SPLITTING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_NEUTRAL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_SPACE_OR_PUNCTUATION = _IS_SPACE | np.isin(np.arange(256), list(b".,;:!?"))
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("Give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir, name))


class SharedTokenizer:
    """A tokenizer whose definition is read on the driver and broadcast to the executors.

    Each text is encoded as by the library's ``encode(text, add_special_tokens=False)``, without truncation or
    padding, and followed by ``end_id``. As in the library, a special token's literal string in the text is encoded
    as that token unless ``specials_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._specials_as_text = specials_as_text
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id`` values, token ids and offsets for a few megabytes of ``text`` at a time. Runs in a task."""
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordEncoder(
                worker_state["definition"], self._specials_as_text
            )
        for batch in batches:
            for chunk in text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = worker_state["encoder"].encode(batch["text"][chunk])
                yield batch["doc_id"][chunk], np.insert(
                    ids, offsets[1:], self.end_id
                ), offsets + np.arange(len(offsets))


class WordEncoder:
    """Encodes texts word by word using a size-bounded cache, several times faster than the library alone.

    Falls back to encoding whole texts if the tokenizer isn't known to split at word boundaries.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self.by_word = _splits_at_word_boundaries(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        data, text_offsets = _to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[text_offsets] = True
        if self.by_word:
            is_boundary[_word_ends(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, distinct: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        # Look up the cached words in the smaller input set to avoid building a hash table of the entire cache.
        match_idx = (
            pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(distinct), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        misses = distinct.filter(pa.array(cache_idx < 0))
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL].to_pylist()
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._ask_library, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_idx)

    def _ask_library(self, words: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _ID_LIST_TYPE
        )


def _to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return byte offsets of definite word boundaries: whitespace after non-whitespace, punctuation after a letter."""
    positions = np.flatnonzero(_IS_SPACE_OR_PUNCTUATION.take(data))
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3. C3 starts a letter, except for U+00D7 and U+00F7.
    may_be_space = np.where(
        prev1 < 0x80, prev1 <= 0x20, (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
    )
    is_letter = _IS_LETTER.take(prev1) | (prev2 == 0xC3) & (prev1 != 0x97) & (
        prev1 != 0xB7
    )
    return positions[is_letter | _IS_SPACE.take(data[positions]) & ~may_be_space]


def _splits_at_word_boundaries(definition: dict) -> bool:
    def get_steps(step: dict | None) -> list[dict]:
        return (
            []
            if step is None
            else step.get("normalizers", step.get("pretokenizers", [step]))
        )

    def matches_any(step: dict, known_steps: list[dict]) -> bool:
        return any(
            all(step.get(name) == value for name, value in settings.items())
            for settings in known_steps
        )

    def spans_word_boundary(token: dict) -> bool:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        return (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _IS_SPACE_OR_PUNCTUATION[token_bytes].any()
        )

    steps = get_steps(definition["normalizer"]) + get_steps(definition["pre_tokenizer"])
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _NEUTRAL_STEPS) for step in steps)
        and not any(map(spans_word_boundary, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )
