"""Quality classifier: a support vector machine on Naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between the two classes, and each document
vector is L2-normalised. A linear hinge-loss model is fitted to these vectors by dual coordinate
descent, and logistic calibration (Platt scaling) converts its margin to a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.batches import apply_text_kernel, slice_texts
from meterline.llm.frames import text_or_empty
from meterline.llm.ngrams import NUM_FEATURES, ngram_indicators
from meterline.operators.joins import BROADCAST_IDS

MAX_ROWS = 10_000
MAX_INDICATORS = 8_000_000

# One of this many folds is held out from the n-gram counts and the fit, and used for calibration.
_CALIBRATION_FOLDS = 8
_DEFAULT_CALIBRATION = np.array([2.0, 0.0])
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class QualityModel:
    """Per-n-gram log-count ratios and weights, a bias, and a calibration curve (slope, offset)."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    curve: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text has label 1.

        Null and empty texts are scored from the bias alone.
        """
        broadcast_params = SparkSession.active().sparkContext.broadcast(vars(self))
        return apply_text_kernel(
            text,
            lambda: QualityModel(**broadcast_params.value).probabilities,
            pa.float64(),
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for an Arrow array of texts."""
        slope, offset = self.curve
        return pa.array(
            _sigmoid(slope * self.margins(ngram_indicators(texts)) + offset)
        )

    def margins(self, indicators: pa.ListArray) -> np.ndarray:
        """Return the linear model's margin for each list of n-gram feature indices."""
        features = indicators.flatten().to_numpy()
        doc_indices = np.repeat(
            np.arange(len(indicators)), pc.list_value_length(indicators).to_numpy()
        )
        scaled = self.ratios[features]
        norms = np.sqrt(np.bincount(doc_indices, scaled * scaled, len(indicators)))
        dot_products = np.bincount(
            doc_indices, scaled * self.weights[features], len(indicators)
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def join_labels(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (``key``, ``text``, ``label``) for the documents labelled 0 or 1.

    Null keys never match. Labels are deduplicated by key, and conflicts resolve to 0. The labels
    are broadcast if their row count is small enough; otherwise the join shuffles the documents.
    """
    valid_labels = labels.filter(F.col(label).isin(0, 1)).groupBy(
        F.col(key).alias("key")
    )
    valid_labels = valid_labels.agg(F.min(label).alias("label"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.join(
        (
            F.broadcast(valid_labels)
            if valid_labels.count() <= BROADCAST_IDS
            else valid_labels
        ),
        "key",
    )


def fit_quality(
    examples: DataFrame,
    cost: float = 1.0,
    smoothing: float = 1.0,
    min_documents: int = 3,
    max_rows: int = MAX_ROWS,
    max_indicators: int = MAX_INDICATORS,
) -> QualityModel:
    """Fit the classifier to the output of ``join_labels`` in two passes.

    The result is independent of partitioning. N-gram counting is distributed and has no row limit.
    Coordinate descent is sequential, so it runs on a hash-based sample of at most ``max_rows``
    rows, or fewer if they would be expected to contain more than ``max_indicators`` n-grams. With
    no examples every score is 0.5; with a single class, all scores are biased towards that class.
    """
    text = text_or_empty("text")
    rows = examples.select(
        text.alias("text"),
        F.col("label").cast("int"),
        (F.pmod(F.xxhash64(text), F.lit(_CALIBRATION_FOLDS)) == 0).alias("calibrates"),
        F.pmod(F.xxhash64("key", text), F.lit(_SAMPLING_BUCKETS)).alias("draw"),
    )
    counts = _count_ngrams_by_class(rows.filter("NOT calibrates"))
    n_rows = counts[:, NUM_FEATURES].sum()
    counts = counts[:, :NUM_FEATURES]
    ratios = log_count_ratios(counts, smoothing, min_documents)

    sample_fraction = min(
        max_rows / max(n_rows, 1), max_indicators / max(counts.sum(), 1)
    )
    indicators = apply_text_kernel(
        "text", lambda: ngram_indicators, pa.list_(pa.int32())
    )
    sample = (
        rows.filter(
            F.col("draw")
            < float(sample_fraction * (1 - 1 / _CALIBRATION_FOLDS) * _SAMPLING_BUCKETS)
        )
        .select("draw", "label", "calibrates", indicators.alias("indicators"))
        .orderBy("draw", "label")
        .limit(max_rows)
    )

    def fit(table: pa.Table) -> pa.Table:
        return _fit_sample(table, ratios, cost)

    schema = "weights binary, bias double, curve array<double>"
    for weights, bias, curve in sample.groupBy().applyInArrow(fit, schema).collect():
        return QualityModel(
            ratios, np.frombuffer(weights, np.float32), bias, np.array(curve)
        )
    return QualityModel(ratios, np.zeros_like(ratios), 0.0, _DEFAULT_CALIBRATION)


def _fit_sample(sample: pa.Table, ratios: np.ndarray, cost: float) -> pa.Table:
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    train_set, calibration_set = (
        sample.filter(pc.field("calibrates") == flag) for flag in (False, True)
    )
    documents = [row.values.to_numpy() for row in train_set["indicators"]]
    weights, bias = dual_coordinate_descent(
        documents, 2 * train_set["label"].to_numpy() - 1, ratios, cost
    )
    uncalibrated = QualityModel(
        ratios, weights.astype(np.float32), bias, _DEFAULT_CALIBRATION
    )
    margins = uncalibrated.margins(calibration_set["indicators"].combine_chunks())
    curve = _fit_calibration(margins, calibration_set["label"].to_numpy())
    return pa.table(
        {"weights": [uncalibrated.weights.tobytes()], "bias": [bias], "curve": [curve]}
    )


def _count_ngrams_by_class(rows: DataFrame) -> np.ndarray:
    """Return n-gram document frequencies per label, with the document total in the last column."""
    slots_per_class = NUM_FEATURES + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * slots_per_class, np.int64)
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                indicators = ngram_indicators(batch["text"][row_slice])
                class_offsets = batch["label"][row_slice].to_numpy() * slots_per_class
                ngram_slots = (
                    np.repeat(class_offsets, np.diff(indicators.offsets))
                    + indicators.values.to_numpy()
                )
                np.add.at(
                    totals,
                    np.concatenate([ngram_slots, class_offsets + NUM_FEATURES]),
                    1,
                )
        nonzero_slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": nonzero_slots, "n": totals[nonzero_slots]})

    partial_counts = rows.select("text", "label").mapInArrow(
        count_partition, "slot long, n long"
    )
    merged_counts = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * slots_per_class, np.int64)
    counts[merged_counts["slot"].to_numpy()] = merged_counts["n"].to_numpy()
    return counts.reshape(2, slots_per_class)


def log_count_ratios(
    counts: np.ndarray, smoothing: float, min_documents: int = 1
) -> np.ndarray:
    """Return each n-gram's log ratio of smoothed relative frequencies, label 1 over label 0.

    N-grams that occur in fewer than ``min_documents`` documents get 0, to avoid overfitting.
    """
    is_frequent = counts.sum(axis=0) >= min_documents
    smoothed = counts[:, is_frequent] + smoothing
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1], np.float32)
    ratios[is_frequent] = np.log(frequencies[1] / frequencies[0])
    return ratios


def dual_coordinate_descent(
    documents: Sequence[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|w|^2 + b^2) / 2 + cost * total hinge loss``.

    Each step solves for one document's dual variable. Training stops early once no projected
    gradient in an epoch exceeds ``tolerance``.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(documents))
    vectors = [ratios[features] for features in documents]
    for vector in vectors:
        vector /= np.linalg.norm(vector) or 1
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(documents)):
            gradient = (
                signs[row] * (weights.take(documents[row]) @ vectors[row] + bias) - 1
            )
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if dual != duals[row]:
                step = (dual - duals[row]) * signs[row]
                weights[documents[row]] += step * vectors[row]
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= tolerance:
            break
    return weights, float(bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on the margins, regularised towards the default calibration.

    The default dominates when there are few rows.
    """
    design = np.column_stack([margins, np.ones(len(margins))])
    # Using an upper bound on the Hessian instead of the exact one makes every step reduce the loss.
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    curve = _DEFAULT_CALIBRATION
    for _ in range(1000):
        gradient = (
            design.T @ (_sigmoid(design @ curve) - labels)
            + curve
            - _DEFAULT_CALIBRATION
        )
        curve = curve - inv_hessian_bound @ gradient
    return curve
