"""Language identification with a small byte-level convolutional neural network.

The network embeds a fixed-length window of bytes, applies convolution filters of several widths, max-pools each
filter, and predicts the language with a softmax layer. Each text is split into as many windows as needed, and their
predictions are averaged, weighted by window length.
See Kim, "Convolutional neural networks for sentence classification" (2014).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tradeloom.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges, softmax
from tradeloom.llm.documents import sanitize_text
from tradeloom.llm.tasks import broadcast_object, make_text_udf
from tradeloom.llm.training import SampleLimit, collect_labelled_sample

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=6_000, text_bytes=16 * 2**20)
UNDETERMINED = "und"

_PADDING = 256
_WINDOW_BATCH_SIZE = 32


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and Adam training hyperparameters."""

    window_bytes: int = 128
    embedding: int = 8
    widths: Sequence[int] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 600
    batch_windows: int = 64
    rate: float = 0.02
    seed: int = 0


DEFAULT_NETWORK_CONFIG = NetworkConfig()


class LanguageModel:
    """CNN language classifier. Filters of all widths share one weight matrix, with narrower filters zero-padded."""

    def __init__(self, languages: Sequence[str], network: NetworkConfig):
        self.languages = list(languages)
        self.network = network
        rng = np.random.default_rng(network.seed)
        fan_in = (
            np.repeat(network.widths, network.filters_per_width) * network.embedding
        )
        self._reach = np.arange(fan_in.max())[:, None] < fan_in
        self.embedding = (
            rng.normal(size=(_PADDING + 1, network.embedding)).astype(np.float32) / 2
        )
        self.filters = (
            rng.normal(size=self._reach.shape) * self._reach / np.sqrt(fan_in)
        ).astype(np.float32)
        self.filter_bias = np.zeros(len(fan_in), np.float32)
        self.layer = np.zeros((len(fan_in), len(languages)), np.float32)
        self.layer_bias = np.zeros(len(languages), np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.layer,
            self.layer_bias,
        ]

    def windows(
        self, texts: RaggedArray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the given byte ranges as padded windows of shape (positions, windows, max filter width)."""
        max_width = max(self.network.widths)
        padded_length = self.network.window_bytes + max_width - 1
        byte_ids = sliding_window_view(
            np.pad(texts.values, (0, padded_length)), padded_length
        )[starts].astype(np.int16)
        byte_ids[np.arange(padded_length) >= lengths[:, None]] = _PADDING
        return sliding_window_view(byte_ids.T, max_width, axis=0)

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*windows.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, softmax(hidden @ self.layer + self.layer_bias)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in ``weights``."""
        feature_maps = self._convolve(windows)
        window_idx = np.arange(len(targets))
        hidden, d_logits = self._classify(feature_maps.max(axis=0))
        d_logits[window_idx, targets] -= 1
        d_logits /= len(targets)
        d_pooled = d_logits @ self.layer.T * (hidden > 0)
        # Max pooling only propagates gradients to the bytes at each filter's argmax position.
        argmax_bytes = windows[feature_maps.argmax(axis=0), window_idx[:, None]]
        d_filters = np.einsum(
            "wfi,wf->if",
            self.embedding[argmax_bytes].reshape(*hidden.shape, -1),
            d_pooled,
        )
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(
            argmax_bytes.size, -1
        )
        d_embedding = np.column_stack(
            [
                np.bincount(argmax_bytes.ravel(), grad, _PADDING + 1)
                for grad in d_inputs.T
            ]
        )
        return [
            d_embedding,
            d_filters * self._reach,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Return each text's language probabilities as the length-weighted mean over its windows."""
        texts = RaggedArray.of_texts(column)
        window_size = self.network.window_bytes
        window_counts = np.maximum(-(-texts.lengths // window_size), 1)
        starts = np.repeat(
            texts.offsets[:-1], window_counts
        ) + window_size * concat_ranges(0, window_counts)
        remaining = np.repeat(texts.offsets[1:], window_counts) - starts
        windows = self.windows(texts, starts, remaining)
        batches = (
            windows[:, i : i + _WINDOW_BATCH_SIZE]
            for i in range(0, len(starts), _WINDOW_BATCH_SIZE)
        )
        _, probs = self._classify(
            np.concatenate([self._convolve(batch).max(axis=0) for batch in batches])
        )
        sums = np.add.reduceat(
            probs * remaining.clip(1, window_size)[:, None],
            lengths_to_offsets(window_counts)[:-1],
        )
        return sums / sums.sum(axis=1, keepdims=True)


def train_language_id(
    docs: DataFrame,
    *,
    label: str = "lang",
    sample: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    network: NetworkConfig = DEFAULT_NETWORK_CONFIG,
) -> LanguageModel:
    """Train on a sample, capped by ``sample``, of the documents that have an id, text and language label.

    If there are no such documents, the model predicts ``und`` for every text.
    """
    return fit_language_id(*collect_labelled_sample(docs, docs, label, sample), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred`` and its probability as ``score``.

    Existing columns with those names are overwritten, and no shuffle is needed. Null texts and texts without letters
    get ``und`` with score 0. Ties are broken by language name, and duplicate rows get the same prediction.
    """
    bc_model = broadcast_object(docs.sparkSession, model)

    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        probabilities = bc_model.value.probabilities(texts)
        top_language = np.array(bc_model.value.languages)[probabilities.argmax(axis=1)]
        language = np.where(
            has_letter.to_numpy(zero_copy_only=False), top_language, UNDETERMINED
        )
        score = np.where(language == UNDETERMINED, 0.0, probabilities.max(axis=1))
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])

    text = sanitize_text("text")
    prediction = make_text_udf(predict, "lang_pred string, score double")(
        text, text.rlike(r"\p{L}")
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def fit_language_id(
    column: pa.Array,
    labels: np.ndarray,
    network: NetworkConfig = DEFAULT_NETWORK_CONFIG,
) -> LanguageModel:
    """Fit on random windows of in-memory texts. About half are truncated to mimic the last window of a text."""
    texts = RaggedArray.of_texts(column)
    rng = np.random.default_rng(network.seed)
    non_empty_rows = np.flatnonzero(texts.lengths)
    if not len(non_empty_rows):
        return LanguageModel([UNDETERMINED], network)
    languages, targets = np.unique(labels[non_empty_rows], return_inverse=True)
    model = LanguageModel(languages, network)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model.weights] for _ in range(2)
    )
    for step in range(1, network.steps + 1):
        batch_idx = rng.integers(len(non_empty_rows), size=network.batch_windows)
        rows = non_empty_rows[batch_idx]
        lengths = np.minimum(
            texts.lengths[rows], rng.integers(4, 2 * network.window_bytes, len(rows))
        )
        starts = texts.offsets[rows] + rng.integers(texts.lengths[rows] - lengths + 1)
        gradients = model.gradients(
            model.windows(texts, starts, lengths), targets[batch_idx]
        )
        step_size = (
            network.rate
            * (1 - (step - 1) / network.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            model.weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return model
