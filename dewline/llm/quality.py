"""A supervised text classifier for document quality filtering.

Implements NBSVM from Wang and Manning, "Baselines and Bigrams" (2012): a linear SVM over binary
n-gram features, each scaled by its naive Bayes log-count ratio. It uses both word and word-shape
n-grams, so all-caps text, symbol noise and repeated words are detected even for unseen words.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.expressions import aliased_exprs
from dewline.llm.blocks import make_arrow_table_builder
from dewline.llm.documents import make_chunked_udf, iter_column_chunks, text
from dewline.llm.kernels.arrays import (
    from_binary,
    from_lists,
    offsets_to_sequence_ids,
    find_run_starts,
    to_binary,
    to_lists,
)
from dewline.llm.kernels.hashing import Words, mix64, hash_ngrams, split_words
from dewline.llm.kernels.svm import SparseRow, fit_linear_svm, fit_sigmoid, sigmoid
from dewline.llm.staging import (
    get_block_bytes,
    get_broadcast_row_limit,
    materialize_to_parquet,
)
from dewline.operators.joins import lookup_join
from dewline.sources.scratch import discarding_materialized

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
# Constant feature present in every text. Its weight is the bias term.
_BIAS_FEATURE = 0
_NUM_COUNT_RANGES = 64
_NUM_FOLDS = 3
_MODEL_SCHEMA = "ratios binary, weights binary, slope double, intercept double"

# For word shapes, map each byte to the first byte of its character class, or to itself if none.
_BYTE_CLASSES = np.minimum(np.arange(256, dtype=np.uint64), 0x80)
for _first, _last in (b"09", b"AZ", b"az"):
    _BYTE_CLASSES[_first : _last + 1] = _first


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per hashed n-gram, plus the margin's sigmoid calibration."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 1.0,
    max_fit_rows: int = 10_000,
    max_fit_ngrams: int = 10_000_000,
) -> QualityModel:
    """Train a classifier to predict the 0/1 column ``label`` of ``labels`` from text alone.

    Log-count ratios are computed over all labelled documents. A single task fits the weights and
    the sigmoid on a hash-based sample of at most ``max_fit_rows`` documents and about
    ``max_fit_ngrams`` nonzero features. ``cost`` trades off hinge loss against regularization.

    Labels with a null id, a value other than 0 or 1, or conflicting values are ignored. Null text
    is treated as empty. If the sample has no labelled documents, the model scores every text 0.5.
    """
    spark = docs.sparkSession
    to_table = make_arrow_table_builder(_MODEL_SCHEMA)

    def fit(sample, feature_counts):
        if not len(sample):
            return to_table({field.name: [] for field in fields(QualityModel)})
        counts = from_binary(feature_counts.sort_by("part")["counts"], np.int64)[0]
        return to_table(_fit(sample, counts.reshape(2, _NUM_FEATURES), cost))

    with discarding_materialized(spark):
        examples = _join_labels(docs, labels, label)
        feature_counts = materialize_to_parquet(_count_features_by_class(examples))
        (total_ngrams,) = feature_counts.selectExpr(
            "coalesce(sum(indicators), 1)"
        ).first()
        sample_fraction = min(
            max_fit_rows / max(examples.count(), 1), max_fit_ngrams / total_ngrams
        )
        features_udf = make_chunked_udf(
            lambda texts: to_lists(*_extract_binary_features(texts)),
            "array<int>",
            get_block_bytes(spark),
        )
        sample = (
            examples.withColumn(
                "draw", F.expr("xxhash64(doc_id, text) / pow(2, 64) + 0.5")
            )
            .filter(F.col("draw") <= sample_fraction)
            .select("draw", "label", features_udf("text").alias("features"))
            .orderBy("draw")
            .limit(max_fit_rows)
        )
        model = (
            sample.groupBy()
            .cogroup(feature_counts.groupBy())
            .applyInArrow(fit, _MODEL_SCHEMA)
            .first()
        )
    if model is None:
        return QualityModel(
            np.ones(_NUM_FEATURES), np.zeros(_NUM_FEATURES), slope=0.0, intercept=0.0
        )
    ratios, weights = (
        np.frombuffer(model[name], np.float32) for name in ("ratios", "weights")
    )
    return QualityModel(ratios, weights, model.slope, model.intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite ``score``, the predicted probability of label 1, for every row.

    The score depends only on the row's full text. Null text is treated as empty.
    """
    spark = docs.sparkSession
    slope = model.slope
    intercept = model.intercept
    coefficients = np.stack([model.ratios * model.weights, np.square(model.ratios)])
    coefficients_broadcast = spark.sparkContext.broadcast(coefficients)

    def score_batch(texts: pa.Array) -> pa.Array:
        features, offsets = _extract_binary_features(texts)
        active_coefficients = coefficients_broadcast.value.take(
            features, axis=1
        ).astype(float)
        dot_products, squared_norms = np.add.reduceat(
            active_coefficients, offsets[:-1], axis=1
        )
        return pa.array(
            sigmoid(slope * dot_products / np.sqrt(squared_norms) + intercept)
        )

    return docs.withColumn(
        "score", make_chunked_udf(score_batch, "double", get_block_bytes(spark))(text())
    )


def _join_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    valid_labels = materialize_to_parquet(
        labels.select("doc_id", F.col(label).try_cast("double").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_exprs(least="min(label)", most="max(label)"))
        .filter("least = most")
        .selectExpr("doc_id", "most = 1 AS label")
    )
    texts = docs.select("doc_id", text())
    if valid_labels.count() <= get_broadcast_row_limit(docs.sparkSession):
        return texts.join(F.broadcast(valid_labels), "doc_id")
    return materialize_to_parquet(
        lookup_join(texts, valid_labels, ["doc_id"], "inner", spread_by="text")
    )


def _extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, including a length bucket, and their offsets."""
    words = split_words(texts)
    row_ids = np.arange(len(texts))
    length_buckets = np.frexp(np.diff(words.offsets))[1].astype(np.uint64)
    groups = [
        (row_ids, np.full(len(texts), _BIAS_FEATURE, np.uint64)),
        (row_ids, mix64(~length_buckets)),
    ]
    for symbols in (words.hashes, _compute_word_shapes(words)):
        for n in (1, 2):
            hashes, offsets, _ = hash_ngrams(symbols, words.offsets, n)
            groups.append((offsets_to_sequence_ids(offsets), hashes))
    pairs = np.concatenate(
        [
            (rows << _FEATURE_BITS) | (keys.view(np.int64) & (_NUM_FEATURES - 1))
            for rows, keys in groups
        ]
    )
    pairs.sort()
    pairs = pairs[find_run_starts(pairs)]
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (pairs & (_NUM_FEATURES - 1)).astype(np.int32), offsets


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Encode each word's first, middle and last byte class, and whether it repeats the prior word."""
    shapes = np.zeros(len(words.hashes), np.uint64)
    shapes[1:] = words.hashes[1:] == words.hashes[:-1]
    shapes[words.offsets[words.offsets < len(shapes)]] = 0
    for positions in (words.starts, (words.starts + words.ends) >> 1, words.ends - 1):
        shapes = (shapes << 8) | _BYTE_CLASSES.take(words.data[positions])
    return shapes


def _count_features_by_class(examples: DataFrame) -> DataFrame:
    """Compute the per-class document frequency of each feature as one fixed-size array.

    Each row holds one slice: its index in ``part``, its ``counts``, and their sum in ``indicators``.
    """
    block_bytes = get_block_bytes(examples.sparkSession)
    schema = "part long, counts binary"

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _NUM_FEATURES, np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for chunk in iter_column_chunks(batch["text"], block_bytes):
                features, offsets = _extract_binary_features(batch["text"][chunk])
                np.add.at(
                    counts,
                    features
                    + _NUM_FEATURES * labels[chunk][offsets_to_sequence_ids(offsets)],
                    1,
                )
        if counts.any():
            range_ids = np.arange(_NUM_COUNT_RANGES + 1)
            packed = to_binary(counts, range_ids * len(counts) // _NUM_COUNT_RANGES)
            yield pa.record_batch({"part": range_ids[:-1], "counts": packed})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                from_binary(batch["counts"], np.int64)[0]
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        sums = {"counts": [total.tobytes()], "indicators": [total.sum()]}
        yield pa.record_batch({"part": batch["part"][:1], **sums})

    partial_counts = examples.select("label", "text").mapInArrow(count_features, schema)
    return partial_counts.groupBy("part").applyInArrow(
        merge_counts, f"{schema}, indicators long"
    )


def _log_count_ratios(
    counts: np.ndarray, leave_out: tuple[int, int] = (0, 0)
) -> np.ndarray:
    """Compute log-count ratios after subtracting ``leave_out`` from each feature's class counts.

    Smoothing is proportional to class size, so an unseen feature has a ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1.0
    frequencies = (
        np.maximum(counts - np.array(leave_out)[:, None], 0) / totals + 1 / totals.min()
    )
    ratios = np.log(frequencies[1] / frequencies[0]).astype(np.float32)
    ratios[_BIAS_FEATURE] = 1
    return ratios


def _fit(sample: pa.Table, counts: np.ndarray, cost: float) -> dict:
    """Fit the SVM weights and calibrate the sigmoid on out-of-fold margins.

    Each row is scaled by leave-one-out ratios. Otherwise its rare n-grams would leak its label,
    a signal that is not available for unseen text.
    """
    labels = sample["label"].to_numpy().astype(bool)
    features, offsets = from_lists(sample["features"])
    ratios_by_label = _log_count_ratios(counts, (1, 0)), _log_count_ratios(
        counts, (0, 1)
    )
    rows: list[SparseRow] = []
    for i, label in enumerate(labels.tolist()):
        cols = features[offsets[i] : offsets[i + 1]]
        values = ratios_by_label[label][cols]
        rows.append((cols, values / np.linalg.norm(values)))

    margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        weights = fit_linear_svm(
            [rows[i] for i in train_indices], labels[train_indices], _NUM_FEATURES, cost
        )
        margins[fold::_NUM_FOLDS] = [
            weights[cols] @ values for cols, values in rows[fold::_NUM_FOLDS]
        ]
    slope, intercept = fit_sigmoid(margins, labels)
    return {
        "ratios": [_log_count_ratios(counts).tobytes()],
        "weights": [fit_linear_svm(rows, labels, _NUM_FEATURES, cost).tobytes()],
        "slope": [slope],
        "intercept": [intercept],
    }
