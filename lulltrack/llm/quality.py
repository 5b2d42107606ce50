"""Quality scoring with a byte-level convolutional neural network.

Each document is split into overlapping chunks. Each chunk passes through a 1D convolution over its
bytes, max pooling and a hidden layer. The hidden activations are mean- and max-pooled across chunks
and combined into one probability, so the score reflects both document-wide and local defects.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.llm.documents import apply_arrow_udf, repartition_if_small, text_bytes
from lulltrack.llm.sampling import sample_by_label

register_pickle_by_value(__name__)

SAMPLE_ROWS = 3_000
SAMPLE_CHARS = 8_000

_CHUNK_BYTES, _CHUNK_STRIDE = 192, 176
_FILTER_BYTES, _FILTERS, _HIDDEN = 4, 48, 24
# Symbol ID used to pad texts shorter than one chunk.
_PADDING_ID = 256
_CHUNK_BATCH_SIZE = 32

_STEPS = 600
_BATCH_TEXTS = 32
_CHUNKS_PER_TEXT = 4
_RATE, _DECAY = 0.01, 0.05


class QualityModel(NamedTuple):
    """Fitted network parameters, about 200 kB regardless of the training set size."""

    # Shape (kernel offset, symbol, filter): convolving one-hot bytes reduces to a table lookup.
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    # Row 0 weights the mean-pooled activations and row 1 the max-pooled activations.
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: bytes) -> float:
        """Return the probability that a text is high quality, using the full text."""
        symbols = _encode_symbols(text)
        starts = chunk_starts(len(symbols))
        activation_sum = np.zeros(_HIDDEN)
        activation_max = np.zeros(_HIDDEN)
        for batch_start in range(0, len(starts), _CHUNK_BATCH_SIZE):
            chunks = _extract_chunks(
                symbols, starts[batch_start : batch_start + _CHUNK_BATCH_SIZE]
            )
            activations = self.units(
                self.responses(chunks).max(axis=0) + self.filter_bias
            )
            activation_sum += activations.sum(axis=0)
            activation_max = np.maximum(activation_max, activations.max(axis=0))
        return float(
            _sigmoid(self.logit(activation_sum / len(starts), activation_max))[0]
        )

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (position, chunk, filter)."""
        num_positions = _CHUNK_BYTES - _FILTER_BYTES + 1
        feature_maps = self.filters[0].take(chunks[:num_positions], axis=0)
        for offset in range(1, _FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                chunks[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def units(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def logit(
        self, activation_mean: np.ndarray, activation_max: np.ndarray
    ) -> np.ndarray:
        return (
            activation_mean @ self.output[0]
            + activation_max @ self.output[1]
            + self.output_bias
        )


def fit_quality_model(
    docs: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
) -> QualityModel:
    """Fit a model on ``text`` and a binary ``label_col`` (1 is good), ignoring other label values.

    Training uses at most ``sample_rows`` texts of at most ``sample_chars`` characters each. Batches
    are class-balanced, and the output bias is then corrected to the full table's class prior.
    If either class is missing, every text scores the smoothed fraction of positive labels.
    """
    labelled_df = docs.filter(docs[label_col].isin(0, 1))
    sample = sample_by_label(labelled_df, label_col, sample_rows, sample_chars)
    texts_by_class = [
        [
            _encode_symbols(text.encode())
            for text, label in zip(sample.texts, sample.labels)
            if label == class_id
        ]
        for class_id in (0, 1)
    ]
    rng = np.random.default_rng(0)
    model = _init_model(rng)
    if all(texts_by_class):
        _train(model, texts_by_class, rng)
    model.output_bias[:] += np.log(
        (sample.counts.get(1, 0) + 1) / (sample.counts.get(0, 0) + 1)
    )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality_score`` column between 0 and 1 to a batch or streaming DataFrame.

    Identical texts get the same score. Null or empty text is scored as a single chunk of padding.
    """
    return repartition_if_small(docs).withColumn(
        "quality_score", apply_arrow_udf(model.score, "DOUBLE", text_bytes())
    )


def chunk_starts(length: int) -> np.ndarray:
    """Return the start offset of each chunk, aligning the last chunk with the end of the text."""
    last_start = max(0, length - _CHUNK_BYTES)
    return np.append(np.arange(0, last_start, _CHUNK_STRIDE), last_start)


def _encode_symbols(text: bytes) -> np.ndarray:
    symbols = np.full(max(len(text), _CHUNK_BYTES), _PADDING_ID, np.int16)
    symbols[: len(text)] = np.frombuffer(text, np.uint8)
    return symbols


def _extract_chunks(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return symbol IDs with shape (position, chunk)."""
    return symbols[np.arange(_CHUNK_BYTES)[:, None] + starts].astype(np.intp)


def _init_model(rng: np.random.Generator) -> QualityModel:
    params = (
        rng.normal(0, 0.25, (_FILTER_BYTES, _PADDING_ID + 1, _FILTERS)),
        np.zeros(_FILTERS),
        rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
        np.zeros(_HIDDEN),
        np.zeros((2, _HIDDEN)),
        np.zeros(1),
    )
    return QualityModel(*[param.astype(np.float32) for param in params])


def _train(
    model: QualityModel,
    texts_by_class: list[list[np.ndarray]],
    rng: np.random.Generator,
) -> None:
    """Train the model in place with AdamW, sampling chunks at random offsets in each step."""
    labels = np.arange(_BATCH_TEXTS) % 2
    first_moments = [np.zeros_like(param) for param in model]
    second_moments = [np.zeros_like(param) for param in model]
    num_steps = min(_STEPS, 10 * sum(map(len, texts_by_class)))
    for step in range(1, num_steps + 1):
        texts = [
            texts_by_class[label][rng.integers(len(texts_by_class[label]))]
            for label in labels
        ]
        chunks = np.hstack(
            [
                _extract_chunks(
                    text,
                    rng.integers(len(text) - _CHUNK_BYTES + 1, size=_CHUNKS_PER_TEXT),
                )
                for text in texts
            ]
        )
        if step == 1:
            model.filter_bias[:] = -model.responses(chunks).max(axis=0).mean(axis=0)
        learning_rate = _RATE * min(1, 2 * (1 - step / (num_steps + 1)))
        grads = compute_gradients(model, chunks, labels)
        for param, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            param -= learning_rate * (update + _DECAY * param)


def compute_gradients(
    model: QualityModel, chunks: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Return the gradients of the mean log loss with respect to the model parameters.

    Every text must contribute the same number of consecutive chunks.
    """
    feature_maps = model.responses(chunks)
    max_positions = feature_maps.argmax(axis=0)
    pooled = (
        np.take_along_axis(feature_maps, max_positions[None], axis=0)[0]
        + model.filter_bias
    )
    activations = model.units(pooled).reshape(len(labels), -1, _HIDDEN)
    activation_mean = activations.mean(axis=1)
    activation_max = activations.max(axis=1)
    grad_logits = (
        _sigmoid(model.logit(activation_mean, activation_max)) - labels
    ) / len(labels)

    is_max = (
        np.arange(activations.shape[1])[:, None] == activations.argmax(axis=1)[:, None]
    )
    effective_weights = (
        model.output[0] / activations.shape[1] + is_max * model.output[1]
    )
    grad_hidden = (
        grad_logits[:, None, None] * effective_weights * (activations > 0)
    ).reshape(-1, _HIDDEN)
    grad_pooled = grad_hidden @ model.hidden.T
    grad_filters = np.zeros(model.filters.shape)
    for offset in range(_FILTER_BYTES):
        symbols = chunks[max_positions + offset, np.arange(chunks.shape[1])[:, None]]
        np.add.at(grad_filters[offset], (symbols, np.arange(_FILTERS)), grad_pooled)
    return QualityModel(
        grad_filters,
        grad_pooled.sum(axis=0),
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        np.stack([grad_logits @ activation_mean, grad_logits @ activation_max]),
        grad_logits.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
