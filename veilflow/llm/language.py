"""Language identification with a linear softmax classifier over averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016. It is trained on a
bounded sample collected with Spark, and applied to full texts on the executors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract_all,
    size,
)

from veilflow.functions.hashing import draw, seeded_random_int
from veilflow.llm.arrays import as_struct, apply_text_udf
from veilflow.llm.corpus import sanitized_text, with_fields
from veilflow.operators.joins import lookup_join
from veilflow.session import register_pickle_by_value
from veilflow.storage.workspace import materialize_with_stats, scratch_scope

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_BUCKET_BITS = 17
_DIMENSIONS = 16
_MAX_SUBWORD_CHARS = 4
_CHARS_PER_BATCH = 1 << 12
_SPACE = np.uint32(ord(" "))

# Covers code points below the East Asian scripts: lowercases letters and marks, and maps everything else to a space.
_CHAR_NORMALIZATION_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in map(chr, range(0x3040))
    ],
    dtype=np.uint32,
)

# Each sampled document yields one example per length, so that training and calibration also cover short texts.
_EXAMPLE_WORDS = (1, 3, 12, 64)
_EXAMPLE_CHARS = 512
_CALIBRATION_EVERY = 5
_LEARNING_RATE = 0.5
_RANDOM_BOUND = 1 << 52

# A label less likely than all others combined is always rejected. The upper bound is the threshold from Penedo et al.,
# "The RefinedWeb Dataset", 2023. Without it, noisy labels could get a text rejected over a foreign-language quote.
_THRESHOLD_RANGE = (0.5, 0.65)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose size, about 8 MB, is independent of the training data.

    Calibration multiplies the logits of a text with n subwords by ``scale * min(n, longest) ** growth``, since an
    average over more subwords is more reliable.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    growth: float = 0.0
    longest: int = 1
    threshold: float = _THRESHOLD_RANGE[0]

    def logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count of each text. Long texts are processed in chunks."""
        embedding_sums = np.zeros((len(texts), _DIMENSIONS))
        subword_counts = np.zeros(len(texts))
        for i, text in enumerate(texts):
            for start in range(0, len(text), _CHARS_PER_BATCH):
                vectors = self.embeddings.take(
                    subword_buckets(text[start : start + _CHARS_PER_BATCH]), axis=0
                )
                embedding_sums[i] += np.ones(len(vectors), dtype=np.float32) @ vectors
                subword_counts[i] += len(vectors)
        subword_counts = np.maximum(subword_counts, 1)
        return embedding_sums / subword_counts[:, None] @ self.weights, subword_counts

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits
            * self.scale
            * np.minimum(subword_counts, self.longest)[:, None] ** self.growth
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            probs = self.probabilities(
                *self.logits(texts.filter(has_letter).to_pylist())
            )
            labels[has_letter] = np.array(self.languages, dtype=object)[
                probs.argmax(axis=1)
            ]
            scores[has_letter] = probs.max(axis=1)
        rejected = scores < self.threshold
        return as_struct(
            {
                "lang_pred": pa.array(labels, pa.string()),
                "score": scores,
                "rejected": rejected,
            }
        )


def train_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 4_000,
    epochs: int = 3,
    max_error_rate: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` using stochastic gradient descent.

    Training uses at most ``sample_rows`` distinct texts, roughly balanced across languages. Each text contributes
    four passages of up to 512 characters, taken at random offsets. A fifth of the texts is held out to calibrate the
    probabilities and to select the threshold, between 0.5 and 0.65, above which the error rate is at most
    ``max_error_rate``.

    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model has no languages.
    """
    sample = _sample_training_rows(labelled_df, sample_rows, seed)
    languages = tuple(sorted({row.lang for row in sample}))
    train_set, calibration_set = [], []
    for label, language in enumerate(languages):
        for i, row in enumerate((row for row in sample if row.lang == language), 1):
            (train_set if i % _CALIBRATION_EVERY else calibration_set).extend(
                (text, label) for text in row.examples
            )
    model = _fit_sgd(languages, train_set, epochs, np.random.default_rng(seed))
    return (
        _calibrate(model, calibration_set, max_error_rate) if calibration_set else model
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    Predictions use the full ``text`` and no other column, so duplicate rows get identical results. A text that is
    null or has no letters is labelled ``und``, scored 0 and rejected, as is every text if the model has no languages.
    Ties go to the language that sorts first. Existing output columns are overwritten; all others are preserved.
    """
    return with_fields(
        docs, _predict_language(docs, model), ["lang_pred", "score", "rejected"]
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, leaving the rest unchanged."""
    return docs.where(~_predict_language(docs, model)["rejected"])


def subword_buckets(text: str) -> np.ndarray:
    """Return the hash bucket of each character n-gram (n = 1 to 4) within a word, including its surrounding spaces."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), dtype="<u4")
    code_points = np.where(
        code_points < len(_CHAR_NORMALIZATION_TABLE),
        _CHAR_NORMALIZATION_TABLE.take(code_points, mode="clip"),
        code_points,
    )
    is_letter = code_points != _SPACE
    multiplier = np.uint32(0x9E3779B1)
    hashes = code_points * multiplier
    ngram_hashes = [hashes[is_letter]]
    within_word = is_letter[:-1] | is_letter[1:]
    for length in range(2, _MAX_SUBWORD_CHARS + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * multiplier
        ngram_hashes.append(hashes[within_word])
        within_word = within_word[:-1] & is_letter[length - 1 : -1]
    return np.concatenate(ngram_hashes) >> np.uint32(32 - _BUCKET_BITS)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(**broadcast_params.value).predict(texts)

    return apply_text_udf(
        predict, "lang_pred string, score double, rejected boolean", sanitized_text()
    )


def _sample_training_rows(
    labelled_df: DataFrame, sample_rows: int, seed: int
) -> list[Row]:
    """Sample up to ``sample_rows`` rows with ``lang`` and ``examples``, independent of the input partitioning."""
    valid_df = (
        labelled_df.select(
            col("lang").cast("string").alias("lang"), sanitized_text().alias("text")
        )
        .where(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
        .withColumn(
            "draw",
            seeded_random_int(_RANDOM_BOUND, seed, "sample", col("text"))
            / _RANDOM_BOUND,
        )
    )

    def sample_passage(n_words: int) -> Column:
        n_starts = greatest(size("words") - n_words + 1, lit(1))
        start = pmod(draw(seed, f"passage of {n_words}", col("draw")), n_starts).cast(
            "int"
        )
        return left(
            array_join(F.slice("words", start + 1, n_words), " "), lit(_EXAMPLE_CHARS)
        )

    with scratch_scope(labelled_df.sparkSession):
        lang_stats = materialize_with_stats(
            valid_df.groupBy("lang").agg(
                count("*").alias("n_rows"), F.min("draw").alias("first_draw")
            )
        )
        # Approximate zero-based rank of the row within its language, ordered by the random draw.
        approx_rank = (col("draw") - col("first_draw")) * col("n_rows")
        return (
            lookup_join(valid_df, lang_stats, ["lang"], "inner")
            .withColumn("turn", approx_rank)
            .where(col("turn") * lang_stats.n_rows < sample_rows)
            .withColumn(
                "words", regexp_extract_all("text", lit(r"[\p{L}\p{M}]{1,40}"), 0)
            )
            .select(
                "turn",
                "lang",
                array(*map(sample_passage, _EXAMPLE_WORDS)).alias("examples"),
            )
            .distinct()
            .orderBy("turn", "lang")
            .limit(sample_rows)
            .collect()
        )


def _fit_sgd(
    languages: tuple[str, ...],
    examples: list[tuple[str, int]],
    epochs: int,
    rng: np.random.Generator,
) -> LanguageModel:
    # Initialize embeddings to zero so that unseen subwords don't bias predictions towards any language.
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), dtype=np.float32)
    weights = rng.standard_normal((_DIMENSIONS, len(languages)), dtype=np.float32)
    subword_bags = []
    for text, label in examples:
        buckets, counts = np.unique(subword_buckets(text), return_counts=True)
        subword_bags.append(
            (buckets, (counts / max(1, counts.sum())).astype(np.float32), label)
        )

    shuffled_indices = np.concatenate(
        [rng.permutation(len(subword_bags)) for _ in range(epochs)]
    )
    for step, index in enumerate(shuffled_indices):
        buckets, frequencies, label = subword_bags[index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        gradient = _softmax(mean_embedding @ weights)
        gradient[label] -= 1
        gradient *= _LEARNING_RATE * (1 - step / len(shuffled_indices))
        embeddings[buckets] = vectors - frequencies[:, None] * (weights @ gradient)
        weights -= mean_embedding[:, None] * gradient
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, examples: list[tuple[str, int]], max_error_rate: float
) -> LanguageModel:
    """Grid-search the logit scaling that minimizes log loss, then select the rejection threshold."""
    texts, labels = zip(*examples)
    logits, subword_counts = model.logits(texts)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-3
        ).mean()

    candidates = (
        replace(
            model,
            scale=float(factor / np.median(subword_counts) ** growth),
            growth=growth,
            longest=int(subword_counts.max()),
        )
        for factor, growth in product(np.geomspace(0.25, 4, 17), (0.0, 0.25, 0.5, 0.75))
    )
    model = min(candidates, key=log_loss)
    probs = model.probabilities(logits, subword_counts)
    scores = probs.max(axis=1)
    is_misclassified = probs.argmax(axis=1) != labels
    for threshold in np.linspace(*_THRESHOLD_RANGE, 16):
        accepted = scores >= threshold
        if is_misclassified[accepted].sum() <= max_error_rate * accepted.sum():
            break
    return replace(model, threshold=float(threshold))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
