"""Language identification with a linear softmax classifier on averaged hashed subword embeddings."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.llm.documents import (
    apply_arrow_udf,
    repartition_if_small,
    text_bytes,
    expand_struct,
)
from lulltrack.llm.sampling import sample_by_label

register_pickle_by_value(__name__)

UNDETERMINED = "und"
SAMPLE_ROWS = 4_000
SAMPLE_CHARS = 2_000
MIN_CONFIDENCE = 0.5

_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
_MAX_SUBWORD_CHARS = 4
_CHARS_PER_BATCH = 32_768
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_TRAINING_STEPS = 16_000
_EMBEDDING_RATE, _OUTPUT_RATE = 30.0, 0.02
_SNIPPET_CHARS = (8, 512)
_CALIBRATION_FOLDS = 5
_CALIBRATION_SNIPPETS = 2_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with a fixed size of about 17 MB plus 64 bytes per language."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    # Lookup tables by code point: whether it is a letter, and whether it was seen in training.
    is_letter: np.ndarray
    is_known: np.ndarray
    # Temperature scaling: logits are multiplied by ``sharpness * n / (n + doubt)`` for n subwords.
    sharpness: float = 1.0
    doubt: float = 0.0

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most likely language of the full text and its calibrated probability.

        The probability is scaled by the fraction of letters seen in training, so an unknown
        script scores near 0.
        """
        code_points = _letters(text, self.is_letter)
        letters = code_points[code_points > 0]
        if not len(letters) or not self.languages:
            return UNDETERMINED, 0.0
        logits, num_subwords = self.logits(code_points)
        probs = _softmax(
            logits * self.sharpness * num_subwords / (num_subwords + self.doubt)
        )
        best_index = int(probs.argmax())
        return self.languages[best_index], float(
            probs[best_index] * self.is_known[letters].mean()
        )

    def logits(self, code_points: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the uncalibrated logits of a text's mean embedding and its subword count."""
        embedding_sum = np.zeros(_EMBEDDING_DIM)
        num_subwords = 0
        for buckets in _hash_subwords(code_points):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            num_subwords += len(buckets)
        return embedding_sum @ self.output / num_subwords, num_subwords


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
) -> LanguageModel:
    """Train a classifier with SGD, using only ``text`` and the non-null values of ``label_col``.

    The sample contains at most ``sample_rows`` texts of at most ``sample_chars`` characters. A
    fifth of each language's texts is held out to calibrate the probabilities. If no labelled text
    contains a letter, the returned model has no languages.
    """
    sample = sample_by_label(docs, label_col, sample_rows, sample_chars)
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    is_known = np.zeros_like(is_letter)
    texts_by_lang: dict[str, list[np.ndarray]] = {}
    for text, language in zip(sample.texts, sample.labels):
        if (code_points := _letters(text, is_letter)).any():
            texts_by_lang.setdefault(language, []).append(code_points)
            is_known[code_points] = True

    languages = sorted(texts_by_lang)
    rng = np.random.default_rng(0)
    # Initialize embeddings to zero so that subwords unseen in training favour no language.
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, len(languages))
    ).astype(np.float32)
    model = LanguageModel(languages, embeddings, output_weights, is_letter, is_known)
    if not languages:
        return model
    splits = [
        (texts_by_lang[lang], len(texts_by_lang[lang]) // _CALIBRATION_FOLDS)
        for lang in languages
    ]
    _train(model, [texts[num_held_out:] for texts, num_held_out in splits], rng)
    return _calibrate_temperature(
        model, [texts[:num_held_out] or texts for texts, num_held_out in splits], rng
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``lang_score``, and ``rejected``.

    A document is rejected unless its score exceeds ``min_confidence``. Rejected documents still get
    their most likely language, with ties broken by sort order. Text that is null or has no letters
    is labelled ``und`` with score 0 and is therefore rejected. A model with no languages labels
    every text ``und`` but rejects only those without letters. Supports streaming DataFrames.
    """

    def predict(raw_text: bytes) -> dict:
        text = raw_text.decode(errors="replace")
        language, score = model.identify(text)
        skip_threshold = not model.languages and any(map(str.isalpha, text))
        rejected = score <= min_confidence and not skip_threshold
        return {"lang_pred": language, "lang_score": score, "rejected": rejected}

    result_schema = "STRUCT<lang_pred: STRING, lang_score: DOUBLE, rejected: BOOLEAN>"
    return expand_struct(
        repartition_if_small(docs),
        apply_arrow_udf(predict, result_schema, text_bytes()),
    )


def _letters(text: str, is_letter: np.ndarray) -> np.ndarray:
    """Return the lowercased code points, with non-letters set to 0 and a 0 added at each end."""
    code_points = np.frombuffer(
        f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32
    )
    return code_points * is_letter[code_points]


def _hash_subwords(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hash buckets for each word's character 1- to 4-grams, including word boundaries."""
    for start in range(0, len(code_points), _CHARS_PER_BATCH):
        batch = code_points[start : start + _CHARS_PER_BATCH + _MAX_SUBWORD_CHARS - 1]
        in_word = batch > 0
        hashes = (batch + np.uint32(1)) * _HASH_MULTIPLIER
        ngram_hashes = [hashes[:_CHARS_PER_BATCH][in_word[:_CHARS_PER_BATCH]]]
        for offset in range(1, _MAX_SUBWORD_CHARS):
            hashes = (
                (hashes[:-1] >> np.uint32(15)) ^ hashes[:-1] ^ batch[offset:]
            ) * _HASH_MULTIPLIER
            if offset == 1:
                is_valid = in_word[:-1] | in_word[1:]
            else:
                is_valid = is_valid[:-1] & in_word[offset - 1 : -1]
            ngram_hashes.append(hashes[:_CHARS_PER_BATCH][is_valid[:_CHARS_PER_BATCH]])
        yield np.concatenate(ngram_hashes) >> np.uint32(32 - _BUCKET_BITS)


def _sample_snippets(
    texts_by_lang: list[list[np.ndarray]], num_snippets: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield random ``(snippet, language index)`` pairs of varying length, cycling the languages."""
    lengths = (
        np.exp(rng.uniform(*np.log(_SNIPPET_CHARS), num_snippets)).astype(int).tolist()
    )
    for step, (length, (text_draw, start_draw)) in enumerate(
        zip(lengths, rng.random((num_snippets, 2)))
    ):
        lang_index = step % len(texts_by_lang)
        code_points = texts_by_lang[lang_index][
            int(text_draw * len(texts_by_lang[lang_index]))
        ]
        start = int(start_draw * max(1, len(code_points) - length))
        snippet = code_points[start : start + length]
        yield (snippet if snippet.any() else code_points), lang_index


def _train(
    model: LanguageModel,
    texts_by_lang: list[list[np.ndarray]],
    rng: np.random.Generator,
) -> None:
    embeddings = model.embeddings
    output_weights = model.output
    num_steps = min(_TRAINING_STEPS, 100 * sum(map(len, texts_by_lang))) * max(
        1, len(texts_by_lang) // 16
    )
    for step, (snippet, lang_index) in enumerate(
        _sample_snippets(texts_by_lang, num_steps, rng)
    ):
        buckets, counts = np.unique(
            np.concatenate(list(_hash_subwords(snippet))), return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        mean_embedding = frequencies @ embeddings[buckets]
        gradient = _softmax(mean_embedding @ output_weights)
        gradient[lang_index] -= 1
        gradient *= 1 - step / num_steps
        embeddings[buckets] -= np.outer(
            _EMBEDDING_RATE * frequencies, output_weights @ gradient
        )
        output_weights -= np.outer(_OUTPUT_RATE * mean_embedding, gradient)


def _calibrate_temperature(
    model: LanguageModel,
    texts_by_lang: list[list[np.ndarray]],
    rng: np.random.Generator,
) -> LanguageModel:
    """Return the model with the length-dependent temperature that minimizes cross-entropy."""
    snippets, labels = zip(*_sample_snippets(texts_by_lang, _CALIBRATION_SNIPPETS, rng))
    logits, counts = map(np.array, zip(*map(model.logits, snippets)))
    # Label smoothing stops a perfectly classified calibration set from driving confidence to 1.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(texts_by_lang))[list(labels)] * (
        1 - smoothing
    ) + smoothing / len(texts_by_lang)

    def cross_entropy(params: tuple[float, float]) -> float:
        logit_scale, shrinkage = params
        probs = _softmax(
            logits * (logit_scale * counts / (counts + shrinkage))[:, None]
        )
        return -(targets * np.log(probs + 1e-300)).sum()

    param_grid = [
        (s, d) for s in np.geomspace(0.125, 16, 22) for d in (0, 4, 16, 64, 256)
    ]
    logit_scale, shrinkage = min(param_grid, key=cross_entropy)
    return replace(model, sharpness=float(logit_scale), doubt=float(shrinkage))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
