"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A text's strength is a weighted sum of its features, and text A is preferred to text B with
probability ``sigmoid(strength_a - strength_b)``. A corpus is filtered at a quantile of its strengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, exp, floor, xxhash64

from skytill.llm.frames import deduplicate_by_id
from skytill.llm.quality_features import WORD_BUCKETS, extract_text_features
from skytill.llm.texts import byte_lengths, batch_slices
from skytill.session import materialize

_BATCH_BYTES = 1 << 20
# Minimum standard deviation for feature scaling, and the magnitude at which scaled features are clipped.
_LEAST_DEVIATION, _MOST_DEVIATIONS = 0.05, 4.0
# Resolution and maximum magnitude of the strength histogram: at most 51,201 bins.
_BINS_PER_UNIT, _MAX_STRENGTH = 256, 100.0
_MAX_NEWTON_STEPS = 30


@dataclass(frozen=True)
class QualityModel:
    """A linear model over scaled features. ``boundary`` is the strength that best separates the two classes."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    boundary: float

    def strength(self, text: Column) -> Column:
        """Return the Bradley-Terry strength of each text."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            strengths = np.zeros(len(texts))
            for rows in batch_slices(byte_lengths(texts), _BATCH_BYTES):
                strengths[rows] = (
                    _scale_features(
                        extract_text_features(texts[rows]), self.centre, self.scale
                    )
                    * self.weights
                ).sum(1)
            return pa.array(strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH))

        return arrow_udf(compute_strengths, "double")(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 8_000,
    pairs: int = 32_000,
    ridge: float = 1e-3,
) -> QualityModel:
    """Train a model to rank documents labelled 1 above those labelled 0, using only their text.

    Samples up to ``max_examples`` documents per class by id hash and draws ``pairs`` preference pairs
    from them. Null labels, conflicting labels and labels with no matching document are ignored.
    If either class is missing, the model gives every text the same strength.
    """
    texts = deduplicate_by_id(
        docs.select(id_col, text_col).toDF("id", "text"), "id", "text"
    )
    valid_labels = (
        labels.select(id_col, col(label_col).cast("int"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )
    mean_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "left_semi")
    )
    sample_key = xxhash64("id").alias("lot")
    negatives, positives = (
        mean_labels.filter(col("label") == label)
        .orderBy(sample_key)
        .limit(max_examples)
        for label in (0, 1)
    )
    sample = texts.join(broadcast(negatives.union(positives)), "id").select(
        sample_key, "label", "text"
    )
    examples = (
        sample.mapInArrow(
            _extract_feature_batches, "lot long, label double, features array<float>"
        )
        .toArrow()
        .sort_by("lot")
    )
    num_features = extract_text_features(pa.array([""])).shape[1]
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return fit_preferences(features, examples["label"].to_numpy() == 1, pairs, ridge)


def fit_preferences(
    features: np.ndarray, is_positive: np.ndarray, pairs: int, ridge: float
) -> QualityModel:
    """Minimise the logistic loss on feature differences between positive and negative examples with Newton's method."""
    num_features = features.shape[1]
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            np.zeros(num_features), np.ones(num_features), np.zeros(num_features), 0.0
        )
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _LEAST_DEVIATION)
    # Leave word frequencies unscaled, so they only gain weight when many examples support it.
    scale[-WORD_BUCKETS:] = 1
    scaled = _scale_features(features, centre, scale)

    shuffle = np.random.default_rng(0).permutation
    positives, negatives = (
        shuffle(np.resize(np.flatnonzero(mask), pairs))
        for mask in (is_positive, ~is_positive)
    )
    weights = np.zeros(num_features)
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = ridge * weights
        hessian = ridge * np.eye(num_features)
        for chunk in batch_slices(np.full(pairs, 8 * num_features), 8 * _BATCH_BYTES):
            differences = (scaled[positives[chunk]] - scaled[negatives[chunk]]).astype(
                np.float64
            )
            misrank_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
            gradient -= misrank_prob @ differences / pairs
            hessian += (
                (differences.T * (misrank_prob * (1 - misrank_prob)))
                @ differences
                / pairs
            )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return QualityModel(
        centre, scale, weights, _find_decision_boundary(scaled @ weights, is_positive)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    reject_share: float | None = None,
) -> DataFrame:
    """Return each row's id, ``score``, ``predicted`` and ``strength``.

    ``score`` is the probability that the text is preferred to one at the ``quantile_threshold``,
    and ``predicted`` is 1 when the score is at least 0.5. Every row is scored on its full text,
    regardless of its id and without deduplication; null text is treated as empty. Empty input
    returns no rows. Other columns are ignored, regardless of their names.
    """
    strengths = materialize(
        docs.select(id_col, model.strength(col(text_col))).toDF("id", "strength")
    )
    score = 1 / (
        1 + exp(quantile_threshold(strengths, model, reject_share) - col("strength"))
    )
    scored = strengths.select("id", score, (score >= 0.5).cast("int"), "strength")
    return scored.toDF(id_col, "score", "predicted", "strength")


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_col: str = "text",
    reject_share: float | None = None,
) -> DataFrame:
    """Keep the rows that ``score_quality`` predicts as 1, with all their columns. No text is shuffled."""
    strength = model.strength(col(text_col))
    return docs.filter(
        strength
        >= quantile_threshold(
            docs.select(strength.alias("strength")), model, reject_share
        )
    )


def quantile_threshold(
    strengths: DataFrame, model: QualityModel, reject_share: float | None
) -> float:
    """Return the ``strength`` threshold that rejects at most ``reject_share`` of the rows.

    The share defaults to the fraction of the corpus below the model's decision boundary, so nothing is dropped
    from a clean corpus. Strengths in the same bin of width 1/256 are tied, and ties at the quantile are kept.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")
    histogram = sorted(
        strengths.groupBy(floor(col("strength") * _BINS_PER_UNIT)).count().collect()
    )
    bins, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    lower_edges = bins / _BINS_PER_UNIT
    upper_edges = (bins + 1) / _BINS_PER_UNIT
    total = max(counts.sum(), 1)
    if reject_share is None:
        reject_share = counts[upper_edges <= model.boundary].sum() / total
    is_rejected = np.cumsum(counts) / total <= reject_share
    # Any value between the rejected and kept bins is valid; the one nearest the boundary keeps scores comparable.
    lower_bound = upper_edges[is_rejected].max(initial=-np.inf)
    upper_bound = lower_edges[~is_rejected].min(initial=np.inf)
    return float(np.clip(model.boundary, lower_bound, upper_bound))


def _scale_features(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return ((features - centre) / scale).clip(-_MOST_DEVIATIONS, _MOST_DEVIATIONS)


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch_slices(byte_lengths(batch["text"]), _BATCH_BYTES):
            features = pa.array(
                list(extract_text_features(batch["text"][rows]).astype(np.float32))
            )
            yield batch[rows].drop_columns("text").append_column("features", features)


def _find_decision_boundary(strengths: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the midpoint of the widest gap among the splits with the fewest misclassified examples."""
    order = np.argsort(strengths)
    strengths = strengths[order]
    errors = np.cumsum(np.where(is_positive[order], 1, -1))[:-1]
    gaps = np.diff(strengths)
    best_split = np.lexsort((-gaps, errors, gaps == 0))[0]
    return float(strengths[best_split] + gaps[best_split] / 2)
