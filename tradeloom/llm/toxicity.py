"""Score toxicity with logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

Per-coordinate learning rates let the weights of rare words converge quickly, and L1 regularization keeps nearly all
weights at exactly zero. See McMahan et al., "Ad click prediction: a view from the trenches" (2013).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tradeloom.llm.arrays import (
    ALPHANUMERIC,
    RaggedArray,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    row_hashes,
    split_words,
)
from tradeloom.llm.documents import sanitize_text
from tradeloom.llm.tasks import broadcast_object, make_text_udf, text_slices
from tradeloom.llm.training import SampleLimit, collect_labelled_sample

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=12_000, text_bytes=32 * 2**20)
# In addition to unigrams, word pairs at these distances are features: bigrams and 1-skip bigrams.
PAIR_DISTANCES = (1, 2)
# This many distinct words sharing a stem (their first STEM_BYTES bytes) also form a skip-gram, at any distance.
STEM_FAMILY_SIZES = (2, 3)
STEM_BYTES = (4, 6)

_COUNTER_BITS = 25
_FILTER_BITS = 20


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A coordinate's learning rate is ``alpha / (beta + sqrt(sum of its squared gradients))``.

    Each update drops a ``dropout`` fraction of the text's features, so that each insult becomes predictive on its own.
    The dropout rate decays to zero by the last epoch, which recalibrates the scores on complete texts.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    epochs: int = 4
    min_documents: int = 3
    dropout: float = 0.5
    seed: int = 0


DEFAULT_FTRL_CONFIG = FtrlConfig()


class ToxicityModel:
    """Sparse linear model: the sorted 32-bit feature hashes with nonzero weight, their weights, and the bias."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features = features
        self.weights = weights
        self.bias = bias
        self._may_weigh = np.zeros(2**_FILTER_BITS, bool)
        self._may_weigh[features >> (32 - _FILTER_BITS)] = True

    def scores(self, texts: pa.Array) -> np.ndarray:
        feature_sets = _extract_feature_sets(texts, self._may_weigh)
        idx = np.searchsorted(self.features, feature_sets.values).clip(
            max=len(self.features) - 1
        )
        weights = np.where(
            self.features[idx] == feature_sets.values, self.weights[idx], 0
        )
        return _sigmoid(
            self.bias + np.bincount(feature_sets.owners(), weights, len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    sample: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    fit: FtrlConfig = DEFAULT_FTRL_CONFIG,
) -> ToxicityModel:
    """Train on a sample of the documents labelled 0 or 1 in ``labels``. ``sample`` bounds the sample and model size.

    Rows with a null id or label are ignored. If no documents are labelled, the model scores every text as 0.
    """
    return fit_toxicity(*collect_labelled_sample(docs, labels, label, sample), fit)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, output: str = "score"
) -> DataFrame:
    """Add or overwrite the ``output`` column with the probability that each full text is toxic, without a shuffle.

    The score depends only on the text: null and empty texts get the bias-only score, and duplicate rows score the same.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return docs.withColumn(output, score_udf(sanitize_text("text")))


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, fit: FtrlConfig = DEFAULT_FTRL_CONFIG
) -> ToxicityModel:
    """Fit a model on in-memory texts, with one update per text per epoch."""
    if not len(texts):
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), -np.inf)
    is_toxic = labels == 1
    rng = np.random.default_rng(fit.seed)
    features, examples = _frequent_features(texts, fit.min_documents)
    bias_idx = len(features)
    feature_values = np.append(_feature_values(examples, is_toxic, len(features)), 1.0)
    prior_logit = np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 0.5))
    z = np.zeros(bias_idx + 1)
    sqrt_n = np.zeros(bias_idx + 1)

    def compute_weights(idx: np.ndarray | slice) -> np.ndarray:
        active_z = z[idx]
        return (active_z.clip(-fit.l1, fit.l1) - active_z) / (
            (fit.beta + sqrt_n[idx]) / fit.alpha + fit.l2
        )

    for dropout, row in product(
        np.linspace(fit.dropout, 0, fit.epochs), range(len(examples))
    ):
        idx = np.append(
            examples[row][rng.random(len(examples[row])) >= dropout], bias_idx
        )
        weights = compute_weights(idx)
        x = feature_values[idx]
        old_sqrt_n = sqrt_n[idx]
        gradient = (_sigmoid(prior_logit + weights @ x) - is_toxic[row]) * x
        sqrt_n[idx] = new_sqrt_n = np.sqrt(
            old_sqrt_n * old_sqrt_n + gradient * gradient
        )
        z[idx] += gradient - (new_sqrt_n - old_sqrt_n) / fit.alpha * weights

    weights = compute_weights(slice(None)) * feature_values
    nonzero_idx = np.flatnonzero(weights[:bias_idx])
    nonzero_idx = nonzero_idx[np.argsort(features[nonzero_idx])]
    return ToxicityModel(
        features[nonzero_idx], weights[nonzero_idx], prior_logit + weights[bias_idx]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_feature_sets(
    texts: pa.Array, prefix_filter: np.ndarray | None = None
) -> RaggedArray:
    """Return each text's distinct feature hashes, limited to those whose high bits pass ``prefix_filter`` if given."""
    word_bytes, offsets = split_words(
        RaggedArray.of_texts(pc.utf8_lower(texts)), ALPHANUMERIC
    )
    word_hashes = RaggedArray(row_hashes(word_bytes), offsets)
    keys = []
    for row, hashes in chain(
        _ngram_features(word_hashes), _stem_family_features(word_hashes, word_bytes)
    ):
        if prefix_filter is not None:
            selected = np.flatnonzero(
                prefix_filter[hashes >> (65 - len(prefix_filter).bit_length())]
            )
            row, hashes = row[selected], hashes[selected]
        keys.append(_pack_sort_keys(row, hashes))
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    return RaggedArray(
        keys.astype(np.uint32), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    )


def _pack_sort_keys(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack the row index (upper half) and the hash's high 32 bits (lower half) into 64-bit sort keys."""
    return row << 32 | (hashes >> 32).view(np.int64)


def _ngram_features(
    word_hashes: RaggedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    row = word_hashes.owners()
    yield row, word_hashes.values
    for distance in PAIR_DISTANCES:
        same_row = row[distance:] == row[:-distance]
        pair_hashes = mix64(
            word_hashes.values[:-distance] * np.uint64(2 * distance + 1)
            + word_hashes.values[distance:]
        )
        yield row[distance:][same_row], pair_hashes[same_row]


def _stem_family_features(
    word_hashes: RaggedArray, word_bytes: RaggedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield features for stems that occur in several distinct word forms within a text.

    An inflected insult has too many forms to learn individually. The stem alone is not used as a feature because
    harmless words may share the prefix.
    """
    row = word_hashes.owners()
    distinct_idx = np.unique(
        _pack_sort_keys(row, word_hashes.values), return_index=True
    )[1]
    for stem_len in STEM_BYTES:
        inflected_idx = distinct_idx[
            word_bytes.lengths[distinct_idx] > stem_len + len(" ")
        ]
        stem_hashes = row_hashes(
            word_bytes.cut(
                word_bytes.offsets[inflected_idx], np.full(len(inflected_idx), stem_len)
            )
        )
        keys, form_counts = np.unique(
            _pack_sort_keys(row[inflected_idx], stem_hashes), return_counts=True
        )
        for min_forms in STEM_FAMILY_SIZES:
            family_keys = keys[form_counts >= min_forms]
            yield family_keys >> 32, mix64(
                (family_keys << 32 | min_forms).view(np.uint64)
            )


def _frequent_features(
    texts: pa.Array, min_documents: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the features a counting filter finds in at least ``min_documents`` texts, and each text's feature indices."""
    counters = np.zeros(2**_COUNTER_BITS, np.uint8)
    for rows in text_slices(texts):
        buckets, counts = np.unique(
            _extract_feature_sets(texts[rows]).values >> (32 - _COUNTER_BITS),
            return_counts=True,
        )
        counters[buckets] = np.minimum(counters[buckets] + counts, 255)
    is_frequent = np.greater_equal(counters, min_documents, out=counters.view(bool))
    batches = [
        _extract_feature_sets(texts[rows], is_frequent) for rows in text_slices(texts)
    ]
    encoded = (
        pa.chunked_array([batch.values for batch in batches])
        .dictionary_encode()
        .combine_chunks()
    )
    offsets = lengths_to_offsets(np.concatenate([batch.lengths for batch in batches]))
    return encoded.dictionary.to_numpy(), RaggedArray(
        encoded.indices.to_numpy(), offsets
    )


def _feature_values(
    examples: RaggedArray, is_toxic: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute each feature's value: its toxic-to-clean log-count ratio minus two standard errors.

    A toxic text differs from a clean one in only a few words out of thousands. Scaling by the log-count ratio (Wang and
    Manning, 2012) prevents overfitting to the many incidental words. Words that are more likely in clean texts get a
    near-zero value, so they cannot offset an insult.
    """
    toxic_counts = np.bincount(
        examples.values[np.repeat(is_toxic, examples.lengths)], minlength=n_features
    )
    total_counts = np.bincount(examples.values, minlength=n_features)
    base_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    log_ratio = np.log(
        (toxic_counts + 4 * base_rate)
        / (total_counts - toxic_counts + 4 * (1 - base_rate))
        * (1 - base_rate)
        / base_rate
    )
    std_error = np.sqrt(1 / (toxic_counts + 1) + 1 / (total_counts - toxic_counts + 4))
    return np.maximum(log_ratio - 2 * std_error, 0.01)
