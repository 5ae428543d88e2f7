"""Document quality scoring with supervised subword embeddings (fastText-style).

Word unigrams, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A document
is represented by the mean of its feature embeddings and classified by a softmax layer. The embeddings and the layer
are trained with stochastic gradient descent. See Joulin et al., "Bag of tricks for efficient text classification"
(2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.llm.arrays import (
    RaggedArray,
    code_points,
    ngram_buckets,
    softmax,
    word_hashes,
)
from tradeloom.llm.documents import sanitize_text
from tradeloom.llm.tasks import broadcast_object, make_text_udf, text_slices
from tradeloom.llm.training import SampleLimit, collect_labelled_sample

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=6_000, text_bytes=16 * 2**20)
CHAR_NGRAM_SIZES = (3, 4)
BUCKET_BITS = 18

# Reserved buckets after the hash range: end of text, any immediately repeated word, and n-grams spanning two texts.
_END, _DOUBLED, _NO_FEATURE = range(2**BUCKET_BITS, 2**BUCKET_BITS + 3)


@dataclass(frozen=True)
class SgdConfig:
    """SGD hyperparameters. The learning rate decays linearly to zero over ``steps`` single-document updates."""

    dimensions: int = 8
    rate: float = 4.0
    steps: int = 10_000
    seed: int = 0


DEFAULT_SGD_CONFIG = SgdConfig()


class QualityModel:
    """Binary classifier with one embedding per bucket and a softmax layer over the labels 0 and 1."""

    def __init__(self, vectors: np.ndarray, layer: np.ndarray):
        self.vectors, self.layer = vectors, layer
        # Mean pooling and the output layer are both linear, so precompute each bucket's log-odds contribution.
        self._log_odds = vectors @ (layer[:, 1] - layer[:, 0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        log_odds_sums = np.zeros(len(texts))
        feature_counts = np.zeros(len(texts))
        for buckets, valid_counts in _extract_features(texts):
            non_empty_rows = np.flatnonzero(buckets.lengths)
            log_odds = self._log_odds[buckets.values]
            log_odds_sums[non_empty_rows] += np.add.reduceat(
                log_odds, buckets.offsets[non_empty_rows], dtype=np.float64
            )
            feature_counts += valid_counts
        return softmax(
            np.column_stack([np.zeros(len(texts)), log_odds_sums / feature_counts])
        )[:, 1]


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    sample: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    fit: SgdConfig = DEFAULT_SGD_CONFIG,
) -> QualityModel:
    """Train on a sample, capped by ``sample``, of the documents labelled 0 or 1 in ``labels``.

    Rows with a null id or label are ignored. If there are no labelled documents, the model scores every text 0.5.
    """
    return fit_quality(*collect_labelled_sample(docs, labels, label, sample), fit)


def score_quality(
    docs: DataFrame, model: QualityModel, *, output: str = "score"
) -> DataFrame:
    """Add the probability that each full text is high quality as ``output``, overwriting any existing column.

    No shuffle is needed. The score depends only on the text: null and empty texts are scored from the end-of-text
    embedding, and duplicate rows get the same score.
    """
    bc_model = broadcast_object(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(bc_model.value.scores(texts)), "double"
    )
    return docs.withColumn(output, score_udf(sanitize_text("text")))


def fit_quality(
    texts: pa.Array, labels: np.ndarray, fit: SgdConfig = DEFAULT_SGD_CONFIG
) -> QualityModel:
    """Fit the model on in-memory texts."""
    rng = np.random.default_rng(fit.seed)
    embeddings = np.zeros((_NO_FEATURE + 1, fit.dimensions), np.float32)
    output_layer = rng.normal(size=(fit.dimensions, 2)).astype(np.float32)
    bags = [
        bag for rows in text_slices(texts) for bag in _bags_of_features(texts[rows])
    ]
    row_view = embeddings.view(f"V{embeddings.strides[0]}").ravel()
    for step in range(fit.steps if bags else 0):
        row = rng.integers(len(bags))
        buckets, frequencies = bags[row]
        feature_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ feature_embeddings
        d_logits = softmax(doc_embedding @ output_layer)
        d_logits[int(labels[row] == 1)] -= 1
        d_logits *= fit.rate * (1 - step / fit.steps)
        feature_embeddings -= frequencies[:, None] @ (output_layer @ d_logits)[None, :]
        row_view.put(buckets, feature_embeddings.view(row_view.dtype))
        output_layer -= np.outer(doc_embedding, d_logits)
    return QualityModel(embeddings, output_layer)


def _extract_features(texts: pa.Array) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    """For each feature type, yield the per-text bucket ids and feature counts. Counts exclude ``_NO_FEATURE``."""

    def build_ngrams(
        tokens: RaggedArray,
        n: int,
        hashes: np.ndarray,
        is_repeat: np.ndarray | None = None,
    ) -> tuple:
        buckets = np.full(len(tokens.values), _NO_FEATURE, np.int32)
        buckets[: len(hashes)] = hashes
        if is_repeat is not None:
            buckets[np.flatnonzero(is_repeat)] = _DOUBLED
        for offset_from_end in range(1, n):
            buckets[
                tokens.offsets[1:][tokens.lengths >= offset_from_end] - offset_from_end
            ] = _NO_FEATURE
        return RaggedArray(buckets, tokens.offsets), np.maximum(
            tokens.lengths - n + 1, 0
        )

    yield RaggedArray(np.full(len(texts), _END), np.arange(len(texts) + 1)), np.ones(
        len(texts)
    )
    words = word_hashes(RaggedArray.of_texts(texts))
    yield build_ngrams(words, 1, words.values >> (64 - BUCKET_BITS))
    yield build_ngrams(
        words,
        2,
        ngram_buckets(words.values, 2, BUCKET_BITS),
        words.values[1:] == words.values[:-1],
    )
    characters = code_points(texts)
    for n in CHAR_NGRAM_SIZES:
        yield build_ngrams(
            characters, n, ngram_buckets(characters.values, n, BUCKET_BITS)
        )


def _bags_of_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct bucket ids and their relative frequencies."""
    buckets_by_type = [buckets for buckets, _ in _extract_features(texts)]
    for row in range(len(texts)):
        buckets = np.concatenate(
            [type_buckets[row] for type_buckets in buckets_by_type], dtype=np.int32
        )
        buckets, counts = np.unique(buckets[buckets != _NO_FEATURE], return_counts=True)
        yield buckets, (counts / counts.sum()).astype(np.float32)
