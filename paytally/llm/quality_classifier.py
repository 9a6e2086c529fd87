"""Document quality classifier using an SVM with Naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (2012): binary n-gram features are scaled by their
log-count ratio between the two classes and used to train a linear model with hinge loss. Training
uses dual coordinate descent (Hsieh et al., 2008), and Platt scaling converts the margins to
probabilities.

The features are word unigrams and bigrams, plus word-shape n-grams up to length three. Word shapes
let the model detect all-caps text, symbols and repetition even in out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.arrays import (
    to_byte_buffer,
    iter_chunk_slices,
    combine_hashes,
    hash_strings,
    lengths_to_segment_ids,
    sorted_distinct,
    split_words,
)
from paytally.llm.frames import broadcast_if_small
from paytally.llm.tasks import WorkerCachedObject, map_texts, sanitize_utf8
from paytally.sources.workspace import stage

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS

# A word's shape is the set of byte classes it contains. Unlisted bytes share one extra class.
_BYTE_CLASSES = (
    bytes([*range(0x61, 0x7B), *range(0x80, 0x100)]),
    bytes(range(0x41, 0x5B)),
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ``ratios`` and ``weights`` indexed by n-gram hash, plus a ``bias`` in log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        features, offsets = ngram_indicators(texts)
        row_ids = lengths_to_segment_ids(np.diff(offsets))
        terms = (
            _l2_normalize_ratios(self.ratios, features, row_ids)
            * self.weights[features]
        )
        return _sigmoid(np.bincount(row_ids, terms, len(texts)) + self.bias)


def with_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join documents to the binary labels in ``label_col``, returning ``doc_id``, ``text`` and ``label``.

    Duplicate labels are resolved by majority vote, with ties going to 1. Nulls and values other
    than 0 or 1 are ignored, and unlabelled documents are dropped.
    """
    labels_by_doc = labels.where(F.col(label_col).cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    majority_labels = stage(
        labels_by_doc.agg(
            (F.avg(F.col(label_col).cast("int")) >= 0.5).cast("int").alias("label")
        )
    )
    return docs.select("doc_id", "text").join(
        broadcast_if_small(majority_labels, 24), "doc_id"
    )


def fit_quality_model(
    labelled_docs: DataFrame,
    cost: float = 1.0,
    max_fit_rows: int = 20_000,
    max_fit_indicators: int = 6_000_000,
) -> QualityModel:
    """Train a model on ``doc_id``, ``text`` and ``label``, ignoring rows not labelled 0 or 1.

    Log-count ratios are computed over all rows. The weights are fitted on the driver, using a
    hash-based sample of at most ``max_fit_rows`` rows and about ``max_fit_indicators`` n-grams in
    total. If the sample lacks either class, the model predicts the smoothed prior of label 1 for
    every text.
    """
    train_df = labelled_docs.where(F.col("label").cast("int").isin(0, 1)).select(
        F.xxhash64("doc_id", "text").alias("lot"),
        sanitize_utf8().alias("text"),
        F.col("label").cast("int"),
    )
    counts, (num_neg, num_pos) = _count_ngrams(train_df)
    smoothed_freqs = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    ratios = np.where(
        counts.any(axis=0), np.log(smoothed_freqs[1] / smoothed_freqs[0]), 0
    ).astype(np.float32)

    fraction = min(
        1,
        max_fit_rows / max(num_neg + num_pos, 1),
        max_fit_indicators / max(counts.sum(), 1),
    )
    sampled_df = train_df.where(F.col("lot") / 2.0**64 + 0.5 <= fraction)
    sample = sampled_df.select(
        "lot", "label", map_texts(_build_ngram_lists, "array<int>").alias("features")
    )
    sample = stage(sample).orderBy("lot", "label").limit(max_fit_rows).toArrow()
    if len(sample["label"].unique()) < 2:
        return QualityModel(
            ratios, np.zeros_like(ratios), float(np.log((num_pos + 1) / (num_neg + 1)))
        )
    signed_labels = 2.0 * sample["label"].to_numpy() - 1
    feature_ids = (features.values.to_numpy() for features in sample["features"])
    examples = [
        (indices, _l2_normalize_ratios(ratios, indices, np.zeros_like(indices)))
        for indices in feature_ids
    ]
    weights, bias = dual_coordinate_descent(examples, signed_labels, cost)
    margins = (
        np.array([weights[indices] @ values for indices, values in examples]) + bias
    )
    slope, intercept = _fit_sigmoid(margins, signed_labels > 0)
    return QualityModel(
        ratios, (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the full ``text``.

    Null or empty text has no n-grams, so its score depends only on the bias. Identical texts get
    identical scores. Duplicate rows and other columns are preserved.
    """
    cached_model = WorkerCachedObject(docs.sparkSession, model)
    score = map_texts(
        lambda texts: pa.array(cached_model.value.probabilities(texts)), "double"
    )
    return docs.withColumn("score", score)


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes in CSR layout: flat feature indices and row offsets."""
    words = split_words(texts)
    row_ids = words.owners()
    hashes = hash_strings(words.distinct)[words.codes]
    same_row = row_ids[1:] == row_ids[:-1]
    shapes = _encode_word_shapes(words.distinct)[words.codes]
    shapes[1:] += same_row & (words.codes[1:] == words.codes[:-1])
    shape_bigrams = shapes[:-1] << 8 | shapes[1:]
    ngrams = (
        (hashes, slice(None)),
        (combine_hashes(hashes[:-1], hashes[1:]), same_row),
        (shapes, slice(None)),
        (shape_bigrams, same_row),
        (combine_hashes(shape_bigrams[:-1], shapes[2:]), same_row[:-1] & same_row[1:]),
    )
    row_bits = row_ids << FEATURE_BITS
    feature_mask = NUM_FEATURES - 1
    keys = [
        (row_bits[: len(grams)] | grams.view(np.int64) & feature_mask)[valid]
        for grams, valid in ngrams
    ]
    distinct_keys = sorted_distinct(np.concatenate(keys))
    offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (distinct_keys & feature_mask).astype(np.int32), offsets


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 40,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM and return its weights and bias.

    Minimizes half the squared norm of the weights and bias plus ``cost`` times the hinge loss. Each
    example is a sparse vector given as ``(indices, values)``.
    """
    hessian_diag = [values @ values + 1 for _, values in examples]
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    alphas = np.zeros(len(signed_labels))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(signed_labels)):
            indices, values = examples[i]
            gradient = signed_labels[i] * (weights.take(indices) @ values + bias) - 1
            alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0), cost)
            if step := (alpha - alphas[i]) * signed_labels[i]:
                weights[indices] += step * values
                bias, alphas[i], max_violation = (
                    bias + step,
                    alpha,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < tolerance:
            break
    return weights, bias


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word as a bitmask of its byte classes; bit 0 is reserved to flag consecutive repeats."""
    class_bits = np.full(256, 2 << len(_BYTE_CLASSES), np.uint8)
    for class_index, class_bytes in enumerate(_BYTE_CLASSES):
        class_bits[list(class_bytes)] = 2 << class_index
    data, offsets = to_byte_buffer(words)
    return np.bitwise_or.reduceat(class_bits[data], offsets[:-1]).astype(np.uint64)


def _build_ngram_lists(texts: pa.Array) -> pa.ListArray:
    features, offsets = ngram_indicators(texts)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), features)


def _count_ngrams(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-class document frequency of each n-gram and the per-class document count."""
    width = NUM_FEATURES + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * width, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                features, offsets = ngram_indicators(batch["text"][chunk])
                class_offsets = batch["label"][chunk].to_numpy() * width
                np.add.at(
                    totals, np.repeat(class_offsets, np.diff(offsets)) + features, 1
                )
                np.add.at(totals, class_offsets + NUM_FEATURES, 1)
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_indices, "texts": totals[flat_indices]})

    counts_df = (
        train_df.mapInArrow(count_partition, "cell bigint, texts bigint")
        .groupBy("cell")
        .sum("texts")
    )
    flat_indices, doc_counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    count_matrix = np.bincount(flat_indices, doc_counts, 2 * width).reshape(2, width)
    return count_matrix[:, :NUM_FEATURES], count_matrix[:, NUM_FEATURES]


def _l2_normalize_ratios(
    ratios: np.ndarray, features: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """L2-normalize each text's log-count ratios so that long texts do not dominate."""
    values = ratios[features]
    norms = np.sqrt(np.bincount(row_ids, values * values)).astype(np.float32)
    return values / np.maximum(norms, 1e-9)[row_ids]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept that map margins to log odds, using Newton's method."""
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    targets = np.where(is_positive, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(25):
        probs = _sigmoid(params @ inputs)
        hessian = inputs * probs * (1 - probs) @ inputs.T + 1e-6 * np.eye(2)
        params -= np.linalg.solve(hessian, inputs @ (probs - targets))
    return params
