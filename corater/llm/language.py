"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with FTRL-Proximal (McMahan et al., 2013). Shards are trained in parallel and their states are
averaged after each pass. Scores are calibrated by temperature scaling on a held-out set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from corater.functions.arithmetic import hash_bucket
from corater.functions.vectors import vectors_to_matrix, matrix_to_vectors
from corater.llm.corpus import (
    fold,
    map_texts,
    iter_text_slices,
    select_texts,
    sanitized_text,
)
from corater.llm.frames import sample_texts, checkpoint
from corater.llm.ragged import owners, find_run_offsets
from corater.operators.partitioning import lookup_join, spread

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_CALIBRATION_FOLDS = 10
_EXAMPLES_PER_SHARD = 2000
_MINI_BATCH_SIZE = 8


@dataclass(frozen=True)
class Ftrl:
    """FTRL settings: per-coordinate learning rate `alpha / (beta + sqrt(n))`, elastic-net penalties and pass count."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 1.0
    passes: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sum `z` and the squared gradient sum `n`."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class LanguageClassifier:
    """Linear classifier with an IDF value per hashed n-gram and a weight row per entry in `features`."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def inputs(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, weight rows and TF-IDF values of the batch's n-grams that have weights."""
        text_idx, feature_idx, values = _compute_tf_idf(strings, self.idf)
        has_weights = (weight_idx := self._rows[feature_idx]) >= 0
        return text_idx[has_weights], weight_idx[has_weights], values[has_weights]

    def logits(self, strings: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits with one row per text and one column per language."""
        text_idx, weight_idx, values = self.inputs(strings)
        scores = [
            np.bincount(text_idx, weights[weight_idx] * values, len(strings))
            for weights in self.weights.T
        ]
        return np.stack(scores, axis=1) / self.temperature

    @cached_property
    def _rows(self) -> np.ndarray:
        feature_to_row = np.full(_NUM_FEATURES, -1)
        feature_to_row[self.features] = np.arange(len(self.features))
        return feature_to_row


def train_language_classifier(
    docs: DataFrame,
    *,
    max_examples: int = 16_000,
    max_weights: int = 1 << 25,
    ftrl: Ftrl = Ftrl(),
) -> LanguageClassifier:
    """Train a classifier to predict `lang` from `text`. Rows with a null language or no letters are ignored.

    Document frequencies are computed over all remaining rows. Weights and temperature are fitted on at most
    `max_examples` documents, sampled evenly across languages by a hash of `doc_id`. Duplicate ids are sampled at most
    once. Null ids and ids with conflicting languages are never sampled.

    Any number of languages is supported. Each has one weight per hashed n-gram in the sample, up to 131,072. Every
    task holds all weights in memory, so training raises `ValueError` if their count would exceed `max_weights`. The
    default allows 128 MiB of weights, which is always enough for 256 languages.
    """
    labelled = docs.select("doc_id", "lang", sanitized_text().alias("text")).filter(
        "lang IS NOT NULL"
    )
    doc_langs = labelled.groupBy("doc_id").agg(
        F.min("lang").alias("lang"), F.max("lang").alias("other")
    )
    doc_langs = doc_langs.filter("lang = other AND doc_id IS NOT NULL").drop("other")
    doc_langs = lookup_join(
        doc_langs,
        checkpoint(doc_langs.groupBy("lang").count(), "languages"),
        ["lang"],
        ["doc_id"],
    )
    labelled = labelled.filter(col("text").rlike(_LETTER_PATTERN))
    sample = checkpoint(
        sample_texts(labelled, doc_langs, max_examples, col("count")), "examples"
    )
    if not (
        languages := sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
    ):
        return LanguageClassifier(
            [], np.ones(_NUM_FEATURES), np.zeros(0, np.int64), np.zeros((0, 0))
        )
    features = np.flatnonzero(_count_document_frequencies(sample.select("text"))[0])
    if len(features) * len(languages) > max_weights:
        raise ValueError(
            f"{len(languages)} languages with {len(features)} n-grams need over {max_weights} weights."
        )

    frequencies, n_texts = _count_document_frequencies(labelled.select("text"))
    idf = 1 + np.log((1 + n_texts) / (1 + frequencies))
    label = array_position(lit(languages), col("lang")) - 1
    sample = sample.select(
        xxhash64("doc_id", "lang").alias("draw"), label.alias("label"), "text"
    )
    is_held_out = hash_bucket(_CALIBRATION_FOLDS, "text") == 0
    untrained = LanguageClassifier(
        languages, idf, features, np.zeros((0, len(languages)), np.float32)
    )
    classifier = replace(
        untrained, weights=_fit(sample.filter(~is_held_out), untrained, ftrl)
    )
    return replace(
        classifier, temperature=_fit_temperature(sample.filter(is_held_out), classifier)
    )


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return `doc_id`, the most likely language `lang_pred` and its calibrated probability `score` per document.

    Predictions use only the text and require no shuffle. Null texts and texts without letters get `und` with a score
    of 0, as do all texts if the classifier has no languages. Ties are broken alphabetically. Each input row produces
    one output row, including duplicates and null ids, so empty input gives empty output. Long texts are not truncated.
    Other columns are ignored.
    """
    return map_texts(
        select_texts(docs),
        partial(_predict, classifier=classifier),
        "lang_pred string, score double",
    )


def _predict(strings: pa.Array, classifier: LanguageClassifier) -> dict:
    probabilities = np.zeros((len(strings), len(classifier.languages) + 1))
    if classifier.languages:
        has_letter = pc.match_substring_regex(strings, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        probabilities[:, 1:] = (
            np.exp(_log_softmax(classifier.logits(strings))) * has_letter[:, None]
        )
    labels = pa.array([UNDETERMINED, *classifier.languages])
    return {
        "lang_pred": labels.take(probabilities.argmax(axis=1)),
        "score": probabilities.max(axis=1),
    }


def _count_ngrams(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, feature indices and counts of the hashed n-grams in a batch of texts."""
    symbols, offsets, _ = fold(strings)
    text_keys = owners(np.diff(offsets), np.uint32) << _FEATURE_BITS
    hashes = np.zeros(len(symbols), np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        last_symbols = symbols[shift:]
        hashes = (hashes[: len(last_symbols)] + last_symbols) * _HASH_MULTIPLIER
        in_same_text = text_keys[shift:] == text_keys[: len(last_symbols)]
        keys.append((text_keys[shift:] | hashes >> (32 - _FEATURE_BITS))[in_same_text])
    keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(keys)
    return *np.divmod(keys[run_offsets[:-1]].astype(np.int64), _NUM_FEATURES), np.diff(
        run_offsets
    )


def _compute_tf_idf(
    strings: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalised TF-IDF vectors with sublinear TF, as text indices, feature indices and values."""
    text_idx, feature_idx, counts = _count_ngrams(strings)
    values = (1 + np.log(counts)) * idf[feature_idx]
    return (
        text_idx,
        feature_idx,
        values / np.sqrt(np.bincount(text_idx, values * values))[text_idx],
    )


def _count_document_frequencies(texts: DataFrame) -> tuple[np.ndarray, float]:
    """Return the document frequency of each hashed n-gram and the total number of texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra entry after the last feature stores the number of texts.
        totals = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in iter_text_slices(batches):
            np.add.at(totals, _count_ngrams(batch["text"])[1], 1)
            totals[-1] += len(batch)
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n_texts": totals[totals > 0]}
        )

    counts = (
        texts.mapInArrow(count_partition, "feature bigint, n_texts bigint")
        .groupBy("feature")
        .sum("n_texts")
        .toArrow()
    )
    frequencies = np.zeros(_NUM_FEATURES + 1)
    frequencies[counts[0].to_numpy()] = counts[1].to_numpy()
    return frequencies[:-1], frequencies[-1]


def _fit(examples: DataFrame, model: LanguageClassifier, ftrl: Ftrl) -> np.ndarray:
    n_shards = max(math.ceil(examples.count() / _EXAMPLES_PER_SHARD), 1)
    shards = spread(
        examples.withColumn("shard", pmod("draw", lit(n_shards))), "shard"
    ).groupBy("shard")
    state = np.zeros((2, len(model.features), len(model.languages)), np.float32)

    def train_shard(shard: pa.Table) -> pa.Table:
        delta = (
            _run_ftrl_pass(shard.sort_by("draw"), state.copy(), model, ftrl) - state
        ).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    for _ in range(ftrl.passes):
        deltas = (
            shards.applyInArrow(train_shard, "cell bigint, change float")
            .groupBy("cell")
            .sum("change")
            .toArrow()
        )
        state.ravel()[deltas[0].to_numpy()] += deltas[1].to_numpy() / n_shards
    return ftrl.weights(*state)


def _run_ftrl_pass(
    examples: pa.Table, state: np.ndarray, model: LanguageClassifier, ftrl: Ftrl
) -> np.ndarray:
    """Update `state` in place, one mini-batch at a time. Each step updates only the features present in its batch."""
    z, n = state
    for batch in examples.combine_chunks().to_batches(_MINI_BATCH_SIZE):
        text_idx, weight_idx, values = model.inputs(batch["text"])
        active, column_idx = np.unique(weight_idx, return_inverse=True)
        inputs = np.zeros((len(batch), len(active)), np.float32)
        inputs[text_idx, column_idx] = values
        weights = ftrl.weights(z[active], n[active])
        errors = np.exp(_log_softmax(inputs @ weights))
        errors[np.arange(len(batch)), batch["label"].to_numpy()] -= 1
        gradient = inputs.T @ errors
        updated_n = n[active] + gradient**2
        z[active] += (
            gradient - (np.sqrt(updated_n) - np.sqrt(n[active])) / ftrl.alpha * weights
        )
        n[active] = updated_n
    return state


def _fit_temperature(examples: DataFrame, classifier: LanguageClassifier) -> float:
    """Return the temperature that minimises log loss.

    Platt's label smoothing prevents overconfidence when every example is classified correctly.
    """

    def compute_logits(strings: pa.Array) -> dict:
        return {"logits": matrix_to_vectors(classifier.logits(strings))}

    scored = map_texts(examples, compute_logits, "logits array<double>").toArrow()
    n_languages = len(classifier.languages)
    if not len(scored):
        return 1.0
    logits = vectors_to_matrix(scored["logits"].combine_chunks(), n_languages)
    targets = (len(scored) * np.eye(n_languages)[scored["label"].to_numpy()] + 1) / (
        len(scored) + n_languages
    )
    return float(
        min(
            np.geomspace(1 / 64, 64, 193),
            key=lambda t: -(targets * _log_softmax(logits / t)).sum(),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
