"""Language identification from averaged hashed subword embeddings (Joulin et al. 2017).

The model is trained with NumPy on a bounded sample, and its probabilities are calibrated on a
held-out split of that sample. Inference runs on full texts without a shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    sliding_uint64,
    ragged_ranges,
    iter_windows,
)
from gableworks.llm.corpus import unwrap_rows, wrap_rows
from gableworks.llm.tasks import map_texts
from gableworks.operators.frames import top_n_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_DIMENSIONS = 16
_COUNT_BITS = 32 - _BUCKET_BITS
_MAX_COUNT_PER_ENTRY = (1 << _COUNT_BITS) - 1
_BATCH_SIZE = 32
_MIN_STEPS = 200
_EXCERPTS = 5
_FIXED_POINT = 1 << 16
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class Calibration:
    """Length-dependent logit scaling. The factor approaches ``sharpness`` and is half at ``half_evidence`` subwords."""

    sharpness: float = 1.0
    half_evidence: float = 0.0

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        length_factor = n_subwords / np.maximum(n_subwords + self.half_evidence, 1)
        return _softmax(logits * self.sharpness * length_factor[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters learned by :func:`train`. Model size is independent of corpus size."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration
    threshold: float


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _iter_subword_buckets(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the hash buckets of all byte n-grams within each text's lowercased words, including word boundaries.

    The batch is processed one window at a time, so a long text can span multiple results.
    """
    data = as_ragged_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    in_word = ((data.values >= ord("a")) & (data.values <= ord("z"))) | (
        data.values >= 0x80
    )
    lookahead, in_word = (
        sliding_uint64(np.where(in_word, data.values, np.uint8(0x20))),
        np.r_[in_word, False, False],
    )
    for window in iter_windows(len(data.values)):
        first, second, third = (in_word[offset:][window] for offset in range(3))
        ngram_mask, ngrams = np.column_stack(
            [first | second, second, second & third]
        ), lookahead[window].astype(np.uint32)
        # Knuth's multiplicative hash of the first n bytes.
        buckets = [
            (ngrams & (1 << 8 * n) - 1) * np.uint32(2654435761) >> 32 - _BUCKET_BITS
            for n in _NGRAM_ORDERS
        ]
        bounds = (data.bounds - window.start) * len(_NGRAM_ORDERS)
        yield RaggedArray(np.column_stack(buckets).ravel(), bounds).select(
            ngram_mask.ravel()
        )


def _count_subwords(texts: pa.Array) -> pa.Array:
    """Count buckets per text as packed 32-bit (bucket, count) entries. Large counts are split across entries."""
    key_dtype = np.min_scalar_type(len(texts) << _BUCKET_BITS)
    partial_counts = []
    for subwords in _iter_subword_buckets(texts):
        partial_counts.append(
            np.unique(
                subwords.owners.astype(key_dtype) << _BUCKET_BITS | subwords.values,
                return_counts=True,
            )
        )
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    keys = keys[order[group_starts]]
    counts = np.add.reduceat(counts[order], group_starts)
    remaining = ragged_ranges(
        counts, -(-counts // _MAX_COUNT_PER_ENTRY), -_MAX_COUNT_PER_ENTRY
    )
    keys = np.repeat(keys, remaining.sizes)
    entries = (
        keys << _COUNT_BITS | np.minimum(remaining.values, _MAX_COUNT_PER_ENTRY)
    ).astype(np.uint32)
    return RaggedArray(
        entries, np.searchsorted(keys >> _BUCKET_BITS, np.arange(len(texts) + 1))
    ).to_binary()


def _unpack_counts(
    packed_counts: Sequence[np.ndarray],
) -> tuple[RaggedArray, np.ndarray]:
    """Decode each text's packed subword counts into bucket ids and counts."""
    entries = np.concatenate(packed_counts).view(np.uint32).astype(np.int64)
    return (
        RaggedArray(
            entries >> _COUNT_BITS, np.cumsum([0, *map(len, packed_counts)]) // 4
        ),
        entries & _MAX_COUNT_PER_ENTRY,
    )


def _to_fixed_point(
    embeddings: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-point embedding columns and the weights that project their per-text means to logits.

    Integer sums are exact, so a score does not depend on which batch its text is in. The model
    is linear, so with few languages it is cheaper to apply the weights before averaging.
    """
    if weights.shape[1] < _DIMENSIONS:
        embeddings = embeddings @ weights
        weights = np.eye(weights.shape[1])
    return (
        np.rint(embeddings.T * _FIXED_POINT).astype(np.int64, order="C"),
        weights / _FIXED_POINT,
    )


def _sum_embeddings(
    texts: pa.Array, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sums of the embedding ``columns`` over each text's subwords, and each text's subword count."""
    sums = np.zeros((len(texts), len(columns)), np.int64)
    counts = np.zeros(len(texts), np.int64)
    for subwords in _iter_subword_buckets(texts):
        buckets = subwords.values.astype(np.intp)
        non_empty = subwords.sizes > 0
        counts += subwords.sizes
        for dim, column in enumerate(columns):
            sums[non_empty, dim] += np.add.reduceat(
                column.take(buckets), subwords.bounds[:-1][non_empty]
            )
    return sums, counts


def _sample_training_data(
    docs: DataFrame, max_rows: int, seed: int
) -> tuple[list[str], list[np.ndarray]]:
    """Return labels and packed counts for up to ``max_rows`` distinct texts, balanced by language where possible."""
    labelled = docs.select(
        "lang", "text", F.xxhash64("text", F.lit(seed)).alias("lot")
    ).filter("lang IS NOT NULL")
    has_letter = F.col("text").rlike(_LETTER_PATTERN)
    counts = (
        labelled.filter(has_letter)
        .groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > min(MAX_LANGUAGES, max_rows):
        raise ValueError(
            f"there are more than {min(MAX_LANGUAGES, max_rows)} different labels"
        )
    quota = max_rows // max(len(counts), 1)
    # Sample slightly more than the quota because the distinct counts are approximate.
    sampling_rates = F.map_from_arrays(
        F.lit([lang for lang, _ in counts]).cast("array<string>"),
        F.lit([1.25 * quota / count for _, count in counts]).cast("array<double>"),
    )
    sampled = labelled.filter(
        F.pmod("lot", F.lit(1 << 40)) < sampling_rates[F.col("lang")] * (1 << 40)
    ).filter(has_letter)
    counts_col = map_texts(F.make_valid_utf8("text"), _count_subwords, "binary")
    examples = sampled.select("lang", "lot", counts_col.alias("tally")).dropDuplicates(
        ["lang", "lot"]
    )
    sample_table = top_n_per_key(examples, ["lang"], "xxhash64(lot)", quota).toArrow()
    order = pc.sort_indices(sample_table, [("lot", "ascending"), ("lang", "ascending")])
    packed_counts = [
        packed
        for chunk in sample_table["tally"].chunks
        for packed in as_ragged_bytes(chunk).lists()
    ]
    return sample_table["lang"].take(order).to_pylist(), [
        packed_counts[row] for row in order.to_pylist()
    ]


def _bucket_frequencies(
    buckets: RaggedArray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets in a batch and their relative frequencies in each text."""
    encoded = pa.array(buckets.values).dictionary_encode()
    freqs = np.zeros((len(buckets.sizes), len(encoded.dictionary)), np.float32)
    entry_freqs = counts / np.repeat(
        np.add.reduceat(counts, buckets.bounds[:-1]), buckets.sizes
    )
    np.add.at(
        freqs.reshape(-1),
        buckets.owners * freqs.shape[1] + encoded.indices.to_numpy(),
        entry_freqs.astype(np.float32),
    )
    return encoded.dictionary.to_numpy(), freqs


def _fit_sgd(
    packed_counts: list[np.ndarray],
    labels: np.ndarray,
    n_labels: int,
    epochs: int,
    seed: int,
) -> list[np.ndarray]:
    """Fit embeddings and output weights by mini-batch SGD on cross-entropy loss with linear learning rate decay.

    Each text is used once with all its subwords, then augmented with a few random subsamples
    of them so that the model also handles short texts.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, n_labels)).astype(
        np.float32
    )

    def sgd_step(
        buckets: np.ndarray,
        freqs: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
    ) -> None:
        hidden = freqs @ (vectors := embeddings[buckets])
        error = _softmax(hidden @ weights)
        error[np.arange(len(targets)), targets] -= 1
        embeddings[buckets] = vectors - freqs.T @ (
            error @ weights.T * (8 * learning_rate)
        )
        weights[:] -= hidden.T @ error * (learning_rate / _BATCH_SIZE)

    n_steps = (
        max(-(-epochs * len(labels) // _BATCH_SIZE), _MIN_STEPS) if len(labels) else 0
    )
    for step, learning_rate in enumerate(
        np.linspace(1, 0, n_steps, endpoint=False, dtype=np.float32)
    ):
        rows = (step * _BATCH_SIZE + np.arange(_BATCH_SIZE)) % len(labels)
        buckets, counts = _unpack_counts([packed_counts[row] for row in rows])
        sgd_step(*_bucket_frequencies(buckets, counts), labels[rows], learning_rate)
        cum_counts = np.cumulative_sum(counts, include_initial=True)
        low = cum_counts[buckets.bounds[:-1], None]
        high = cum_counts[buckets.bounds[1:], None]
        for size in rng.integers(8, 96, _EXCERPTS):
            sample_idx = (
                np.searchsorted(
                    cum_counts,
                    rng.integers(low, high, (_BATCH_SIZE, size)).ravel(),
                    "right",
                )
                - 1
            )
            subsamples = RaggedArray(
                buckets.values[sample_idx], np.arange(_BATCH_SIZE + 1) * size
            )
            sgd_step(
                *_bucket_frequencies(subsamples, np.ones(len(sample_idx))),
                labels[rows],
                learning_rate,
            )
    return [embeddings, weights]


def _whole_text_logits(
    packed_counts: list[np.ndarray], embeddings: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Compute each text's logits and subword count from its packed counts, matching :func:`identify`."""
    columns, projection = _to_fixed_point(embeddings, weights)
    unpacked = (_unpack_counts([packed]) for packed in packed_counts)
    sums = np.array(
        [
            [*(columns[:, buckets.values] @ counts), counts.sum()]
            for buckets, counts in unpacked
        ]
    )
    return [sums[:, :-1] / sums[:, -1:] @ projection, sums[:, -1]]


def _calibrate(
    logits: np.ndarray, n_subwords: np.ndarray, labels: np.ndarray
) -> Calibration:
    """Fit temperature scaling (Guo et al. 2017), with label smoothing to avoid overconfidence on a finite sample."""
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing

    def loss(calibration: Calibration) -> float:
        return -np.sum(
            targets * np.log(calibration.probabilities(logits, n_subwords) + 1e-300)
        )

    grid = itertools.product(
        np.geomspace(0.1, 10, 25).tolist(), (0.0, 10.0, 30.0, 100.0)
    )
    return min(itertools.starmap(Calibration, grid), key=loss)


def train(
    docs: DataFrame,
    max_rows: int = 8_000,
    min_confidence: float = 0.7,
    max_false_rejection: float = 0.01,
    epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of at most ``max_rows`` rows, sampled by text hash.

    Rows with no label or no letters are skipped, and duplicates count once. Each row is collected as its
    subword counts: typically a few kilobytes, and at most about 512 kB regardless of text length. A fifth of
    the sample is held out. Its logits, identical to those from :func:`identify`, are used to calibrate scores
    and set the rejection threshold: ``min_confidence``, lowered if it would reject more than
    ``max_false_rejection`` of the correctly classified texts. Training is deterministic for the same rows.
    """
    lang_names, packed_counts = _sample_training_data(docs, max_rows, seed)
    languages, labels = np.unique(np.array(lang_names, object), return_inverse=True)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[np.flatnonzero(labels == label)[4::5]] = True
    train_set, holdout_set = (
        list(itertools.compress(packed_counts, mask))
        for mask in (~is_holdout, is_holdout)
    )
    embeddings, weights = _fit_sgd(
        train_set, labels[~is_holdout], len(languages), epochs, seed
    )

    calibration = Calibration()
    threshold = min_confidence
    if is_holdout.any():
        logits, n_subwords = _whole_text_logits(holdout_set, embeddings, weights)
        calibration = _calibrate(logits, n_subwords, labels[is_holdout])
        scores = calibration.probabilities(logits, n_subwords).max(axis=1)
        if (is_correct := logits.argmax(axis=1) == labels[is_holdout]).any():
            threshold = min(
                threshold,
                float(
                    np.quantile(scores[is_correct], max_false_rejection, method="lower")
                ),
            )
    return LanguageModel(tuple(languages), embeddings, weights, calibration, threshold)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score`` from 0 to 1, and a ``rejected`` flag to every row.

    Predictions use only the text, without truncation. Null texts, texts without letters, and all texts if the
    model has no languages are rejected as ``und`` with score 0. Other texts get the most likely language, with
    ties broken by name, and are rejected if the score is below the model's threshold. Duplicate rows get the
    same prediction. Other columns pass through unless they share a name with an output column. Empty input
    returns no rows.
    """
    lang_names = pa.array([*model.languages, UNDETERMINED], pa.string())
    calibration = model.calibration
    threshold = model.threshold
    columns, projection = _to_fixed_point(model.embeddings, model.weights)
    broadcast_columns = docs.sparkSession.sparkContext.broadcast(columns)

    def predict(texts: pa.Array) -> pa.Array:
        sums, counts = _sum_embeddings(texts, broadcast_columns.value)
        scorable = (counts > 0) & (len(lang_names) > 1)
        pred_idx = np.full(len(texts), len(lang_names) - 1)
        score = np.zeros(len(texts))
        if scorable.any():
            probabilities = calibration.probabilities(
                sums[scorable] / counts[scorable, None] @ projection, counts[scorable]
            )
            pred_idx[scorable], score[scorable] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        results = [lang_names.take(pred_idx), score, ~scorable | (score < threshold)]
        return pa.StructArray.from_arrays(results, ["lang_pred", "score", "rejected"])

    text = F.when(
        F.col("row.text").rlike(_LETTER_PATTERN), F.make_valid_utf8("row.text")
    )
    rows = wrap_rows(docs).withColumn(
        "guess",
        map_texts(text, predict, "lang_pred string, score double, rejected boolean"),
    )
    return unwrap_rows(
        rows,
        **{name: F.col("guess")[name] for name in ("lang_pred", "score", "rejected")},
    )
