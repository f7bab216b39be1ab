"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's *strength* is a weighted sum of its features. The probability that one document is
preferred to another is the sigmoid of their difference in strength. The weights minimise the
logistic loss on the feature differences of preference pairs. Training uses a bounded sample, while
scoring and the quantile threshold cover every document. Scores depend only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.llm.arrays import lists_from_offsets, iter_text_chunks
from airside.llm.documents import doc_id, doc_text
from airside.llm.quality_features import FEATURES, extract_features
from airside.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000
PAIRS_PER_DOC = 4
LOW_SCORE_THRESHOLD = 0.3
SCORE_BUCKETS = 100_000

_RIDGE = 1.0
_CALIBRATION_RIDGE = 0.01
_TOLERANCE = 1e-9


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    chunks = iter_text_chunks([pa.record_batch({"text": texts})])
    return np.vstack(
        [
            np.empty((0, len(FEATURES))),
            *(extract_features(chunk["text"]) for chunk in chunks),
        ]
    )


def _has_words(features: np.ndarray) -> np.ndarray:
    return features[:, FEATURES.index("log_words")] > 0


@dataclass(frozen=True)
class QualityModel:
    """Scores a text as ``sigmoid(slope * strength + intercept)``, or 0 if it has no words."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    slope: float = 1.0
    intercept: float = 0.0

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1)

    def score(self, text: Column) -> Column:
        """Return the quality score of a text, from 0 to 1. Identical texts get the same score."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _build_feature_matrix(texts)
            logits = self.slope * self.strengths(features) + self.intercept
            return pa.array(_sigmoid(logits) * _has_words(features))

        return F.arrow_udf(score_batch, "double")(F.coalesce(text, F.lit("")))


def _fit_logistic(signed_features: np.ndarray, ridge: float) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method with backtracking.

    Return the ``w`` minimising ``sum(log(1 + exp(-signed_features @ w))) + ridge * |w|^2 / 2``.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signed_features @ weights).sum()
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        error_probs = _sigmoid(-signed_features @ weights)
        neg_gradient = signed_features.T @ error_probs - ridge * weights
        hessian = (
            signed_features.T * (error_probs * (1 - error_probs))
        ) @ signed_features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, neg_gradient)
        prev_loss = loss(weights)
        while loss(weights + step) > prev_loss:
            step /= 2
        weights = weights + step
        if prev_loss - loss(weights) < _TOLERANCE:
            return weights


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> QualityModel:
    """Fit a model that scores the probability of being preferred to the mean training document."""
    scale = features.std(axis=0) + 0.01
    weights = (
        _fit_logistic((features[winners] - features[losers]) / scale, _RIDGE) / scale
    )
    return QualityModel(
        tuple(weights.tolist()), 1.0, float(-features.mean(axis=0) @ weights)
    )


def _collect_training_features(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted subset of ``ids`` whose text has words, along with their features.

    The result is collected to the driver, so ``ids`` must be bounded in size.
    """

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return lists_from_offsets(
            _build_feature_matrix(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )

    training_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(ids)})
    )
    feature_table = (
        docs.select(doc_id(), doc_text())
        .join(F.broadcast(training_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            F.arrow_udf(featurize_batch, "array<double>")("text").alias("features"),
        )
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    has_words = _has_words(features)
    return feature_table["doc_id"].to_numpy()[has_words], features[has_words]


def _collect_hash_sample(df: DataFrame, max_rows: int) -> list[np.ndarray]:
    """Sample up to ``max_rows`` distinct, null-free rows by hash, as one array per column."""
    column_names = df.columns
    sample = (
        df.dropna()
        .distinct()
        .orderBy(F.xxhash64(*column_names), *column_names)
        .limit(max_rows)
    )
    return [column.to_numpy() for column in sample.toArrow().columns]


def fit_on_pairs(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model on at most ``max_pairs`` rows of (winner_id, loser_id).

    A pair is skipped if either id is null, is unknown or refers to a text without words. If no
    pairs remain, every text with words scores 0.5.
    """
    pair_columns = _collect_hash_sample(
        pairs.selectExpr("bigint(winner_id) AS a", "bigint(loser_id) AS b"), max_pairs
    )
    ids, features = _collect_training_features(docs, np.concatenate(pair_columns))
    is_valid = np.isin(pair_columns, ids).all(axis=0)
    if not is_valid.any():
        return QualityModel()
    return _fit_bradley_terry(
        features, *(np.searchsorted(ids, column[is_valid]) for column in pair_columns)
    )


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    pairs_per_doc: int = PAIRS_PER_DOC,
) -> QualityModel:
    """Fit a model on at most ``max_rows`` rows of (doc_id, quality), where 1 is preferred to 0.

    Each sampled document is paired with the other class at least ``pairs_per_doc`` times, so the
    pair count is linear in the sample size. Strengths are then calibrated so that a score is the
    probability of label 1. Labels other than 0 and 1 are skipped, as are unknown documents and
    those without words. Unless both classes remain, every text with words scores 0.5.
    """
    binary_labels = labels.select(doc_id(), F.col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    sampled_ids, classes = _collect_hash_sample(binary_labels, max_rows)
    ids, features = _collect_training_features(docs, sampled_ids)
    is_valid = np.isin(sampled_ids, ids)
    features = features[np.searchsorted(ids, sampled_ids[is_valid])]
    is_positive = classes[is_valid] == 1
    if is_positive.all() or not is_positive.any():
        return QualityModel()

    shuffle = np.random.default_rng(0).permutation
    num_pairs = pairs_per_doc * max(is_positive.sum(), (~is_positive).sum())
    pair_indices = (
        shuffle(np.resize(np.flatnonzero(mask), num_pairs))
        for mask in (is_positive, ~is_positive)
    )
    model = _fit_bradley_terry(features, *pair_indices)
    design_matrix = np.column_stack(
        [model.strengths(features) + model.intercept, np.ones(len(is_positive))]
    )
    slope, bias = _fit_logistic(
        np.where(is_positive[:, None], design_matrix, -design_matrix),
        _CALIBRATION_RIDGE,
    )
    return replace(
        model, slope=float(slope), intercept=float(slope * model.intercept + bias)
    )


def _score_bucket(score: Column) -> Column:
    return F.floor(score * SCORE_BUCKETS)


def _reaches_quantile(
    scored: DataFrame, score: Column, quantile: float | None
) -> Column:
    """Return whether ``score`` reaches the quantile of an exact ``SCORE_BUCKETS`` histogram."""
    histogram = (
        scored.groupBy(_score_bucket(F.col("score")).alias("step")).count().toArrow()
    )
    buckets, counts = (
        column.to_numpy() for column in histogram.sort_by("step").columns
    )
    total = int(counts.sum())
    if quantile is None:
        reject_fraction = Fraction(
            int(counts[buckets < round(LOW_SCORE_THRESHOLD * SCORE_BUCKETS)].sum()),
            total or 1,
        )
    else:
        reject_fraction = Fraction(str(quantile))
    passing_buckets = buckets[np.cumsum(counts) > int(reject_fraction * total)]
    return _score_bucket(score) >= int(passing_buckets.min(initial=SCORE_BUCKETS + 1))


def classify(
    docs: DataFrame, model: QualityModel, quantile: float | None = None
) -> DataFrame:
    """Return doc_id, score and kept for every input row, including duplicates.

    At most a fraction ``quantile`` of the rows is rejected, lowest scores first; ties at the
    threshold are all kept. The default is the fraction of the corpus that scores below
    ``LOW_SCORE_THRESHOLD``, so a clean corpus loses no rows. A null, empty or blank text scores 0.
    Long texts are not truncated.
    """
    scored = materialize(docs.select(doc_id(), model.score(doc_text()).alias("score")))
    return scored.withColumn(
        "kept", _reaches_quantile(scored, F.col("score"), quantile)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, quantile: float | None = None
) -> DataFrame:
    """Return the rows that ``classify`` keeps. Texts are scored twice to avoid shuffling them."""
    score = model.score(doc_text())
    return docs.where(
        _reaches_quantile(docs.select(score.alias("score")), score, quantile)
    )
