"""Language identification by sparse multinomial logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all training documents. Weights are fitted on a bounded sample using
follow-the-regularized-leader (FTRL) with an elastic-net penalty, followed by temperature scaling on held-out examples.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import run_start_mask
from flowlens.llm.documents import (
    Columns,
    broadcast_model,
    map_texts,
    stored,
    slice_text_batches,
    sanitized_text,
)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_CALIBRATION_STEP = 5

# A sparse training example: (feature indices, feature values, label index).
Example = tuple[np.ndarray, np.ndarray, int]


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed character n-grams and their counts for each lowercased text."""
    for text in pc.utf8_lower(texts).to_pylist():
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        ngrams = [code_points * 0x9E3779B1]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append((ngrams[-1][:-1] + code_points[offset:]) * 0x9E3779B1)
        features = np.sort(np.concatenate(ngrams) >> (32 - _FEATURE_BITS))
        run_starts = np.flatnonzero(run_start_mask(features))
        yield features[run_starts].view(np.int32), np.diff(
            run_starts, append=len(features)
        ).astype(np.int32)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.sqrt(counts, dtype=np.float32) * idf
    return values / (np.sqrt(np.square(values).sum()) or 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer (McMahan et al.) with per-coordinate learning rates. ``l1`` zeroes small weights."""

    rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.smoothing + sqrt_n) / self.rate + self.l2)

    def fit(self, examples: Sequence[Example], num_classes: int) -> np.ndarray:
        """Fit and return a weight matrix of shape (features, classes)."""
        z, sqrt_n = np.zeros((2, 2**_FEATURE_BITS, num_classes), np.float32)
        for features, values, label in list(examples) * self.epochs:
            prev_z = z[features]
            prev_sqrt_n = sqrt_n[features]
            weights = self._weights(prev_z, prev_sqrt_n)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_sqrt_n = np.sqrt(prev_sqrt_n * prev_sqrt_n + gradient * gradient)
            z[features], sqrt_n[features] = (
                prev_z + gradient - (new_sqrt_n - prev_sqrt_n) / self.rate * weights,
                new_sqrt_n,
            )
        return self._weights(z, sqrt_n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes cross-entropy.

    Label smoothing assumes one label may be wrong; otherwise an error-free sample would drive the temperature to zero.
    """
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1 / num_classes) / (
        num_examples + 1
    )
    temperatures = np.geomspace(0.05, 20, 241)
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Uses 1 MB per language, regardless of corpus size."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the temperature-scaled logit for each language."""
        return (values @ self.weights[features]).astype(float) / self.temperature


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(2**_FEATURE_BITS, np.int64)
    for batch in slice_text_batches(batches):
        for features, _ in _count_ngrams(batch["text"]):
            doc_freqs[features] += 1
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
    )


def _compute_idf(labeled_df: DataFrame, num_docs: int) -> np.ndarray:
    """Compute each feature's smoothed IDF. Features unseen in training get zero so they don't affect normalization."""
    counts_df = labeled_df.select("text").mapInArrow(
        _count_document_frequencies, "feature bigint, documents bigint"
    )
    features, doc_freqs = (
        counts_df.groupBy("feature").sum("documents").toArrow().columns
    )
    idf = np.zeros(2**_FEATURE_BITS, np.float32)
    idf[features.to_numpy()] = np.log((1 + num_docs) / (1 + doc_freqs.to_numpy())) + 1
    return idf


def _extract_ngram_features(batch: pa.RecordBatch) -> Columns:
    return dict(zip(("features", "counts"), zip(*_count_ngrams(batch["text"]))))


def _sample_balanced_examples(
    labeled_df: DataFrame,
    lang_counts: dict[str, int],
    idf: np.ndarray,
    max_examples: int,
    max_features: int,
) -> list[Example]:
    """Return a roughly class-balanced sample, selected and ordered deterministically by text hash."""
    rates = F.create_map(
        *(
            F.lit(item)
            for lang, count in lang_counts.items()
            for item in (lang, max_examples / count)
        )
    )
    sample_key = (
        F.pmod(F.xxhash64("text", "lang"), 2**53) / 2**53 / rates[F.col("lang")]
    )
    sampled_df = labeled_df.withColumn("draw", sample_key).filter(
        F.col("draw") < 1 / len(lang_counts)
    )
    with stored(
        map_texts(
            sampled_df,
            _extract_ngram_features,
            "features array<int>, counts array<int>",
            ["draw", "lang"],
        )
    ) as table:
        candidates = (
            table.frame.select("draw", F.size("features"))
            .distinct()
            .orderBy("draw")
            .take(max_examples)
        )
        within_budget = candidates[
            : np.searchsorted(
                np.cumsum([size for _, size in candidates]), max_features, "right"
            )
        ]
        selected_df = table.frame.filter(
            F.col("draw") <= (within_budget[-1].draw if within_budget else -1)
        )
        sample = selected_df.dropDuplicates(["draw"]).toArrow().sort_by("draw")
    label_ids = {lang: idx for idx, lang in enumerate(lang_counts)}
    return [
        (
            features.values.to_numpy(),
            _tf_idf(counts.values.to_numpy(), idf[features.values]),
            label_ids[lang.as_py()],
        )
        for features, counts, lang in zip(
            sample["features"], sample["counts"], sample["lang"]
        )
    ]


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 5000,
    max_features: int = 10**7,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text`` alone.

    The weights and temperature are fitted on a deduplicated sample of at most ``max_examples`` full documents, with at
    most ``max_features`` non-zero features in total. One fifth of the sample is held out for calibration.
    Rows with a null ``lang`` or no letters are excluded. If no rows remain, the model has no languages.
    """
    labeled_df = docs.select(sanitized_text(), F.col("lang").cast("string")).filter(
        F.isnotnull("lang")
    )
    labeled_df = labeled_df.filter(F.col("text").rlike(_LETTER_PATTERN))
    lang_counts = dict(sorted(labeled_df.groupBy("lang").count().collect()))
    idf = _compute_idf(labeled_df, sum(lang_counts.values()))
    examples = (
        _sample_balanced_examples(
            labeled_df, lang_counts, idf, max_examples, max_features
        )
        if lang_counts
        else []
    )
    holdout = examples[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]
    del examples[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]
    model = LanguageModel(
        tuple(lang_counts), idf, optimizer.fit(examples, len(lang_counts))
    )
    if not holdout:
        return model
    logits = np.array(
        [model.logits(features, values) for features, values, _ in holdout]
    )
    return replace(
        model,
        temperature=fit_temperature(logits, np.array([label for *_, label in holdout])),
    )


def _predict(batch: pa.RecordBatch, shared: Broadcast) -> Columns:
    model, predictions = shared.value, []
    has_letter_mask = pc.match_substring_regex(
        batch["text"], _LETTER_PATTERN
    ).to_pylist()
    for has_letter, (features, counts) in zip(
        has_letter_mask, _count_ngrams(batch["text"])
    ):
        if has_letter and model.languages:
            probabilities = _softmax(
                model.logits(features, _tf_idf(counts, model.idf[features]))
            )
            predictions.append(
                (model.languages[probabilities.argmax()], probabilities.max())
            )
        else:
            predictions.append((UNDETERMINED, 0.0))
    return dict(zip(("lang_pred", "score"), zip(*predictions)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text and return ``doc_id``, the language ``lang_pred`` and its probability ``score``.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    Ties are broken by language name. Duplicate rows get identical results, other columns are ignored, and empty input
    produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_texts(
        docs,
        partial(_predict, shared=model_broadcast),
        "lang_pred string, score double",
    )
