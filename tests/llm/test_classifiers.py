from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lulltrack.llm import jobs, quality
from lulltrack.llm.language import fit_language_model, identify_languages
from lulltrack.llm.quality import QualityModel, fit_quality_model, score_quality
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    documents,
    with_ids,
    generate_text,
)

LANGUAGE_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
QUALITY_SCHEMA = "doc_id BIGINT, text STRING, quality INT"


def generate_low_quality_text(seed, num_words):
    return "$$$ ".join(generate_text(seed, num_words).split())


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang) for lang in SYLLABLES for n in range(40)
    ]
    return fit_language_model(
        documents(spark, [*rows, (0, None, "xa")], LANGUAGE_SCHEMA)
    )


@pytest.fixture(scope="module")
def network(spark):
    rows = [(n, generate_text(n, n), 1) for n in range(1, 60)]
    rows += [
        (n, f"{generate_text(n, n)} {generate_low_quality_text(n, 40)}", 0)
        for n in range(30)
    ]
    return fit_quality_model(
        documents(spark, [*rows, (0, "?", 7), (0, "?", None)], QUALITY_SCHEMA)
    )


def test_language_identification_uses_full_text(languages):
    assert (
        languages.identify(
            f"{generate_text(99, 9_000, 'xa')} {generate_text(99, 30_000, 'xb')}"
        )[0]
        == "xb"
    )


def test_rejects_non_alphabetic_and_unknown_script_texts(spark, languages):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "中文字",
        "дом",
        generate_text(99, 20, "xc").upper(),
    ]
    predictions = identify_languages(documents(spark, with_ids(texts)), languages)
    *non_alphabetic, han, cyrillic, known = [
        row
        for _, row in sorted(
            index_by_id(predictions, "lang_pred", "lang_score", "rejected").items()
        )
    ]
    assert set(non_alphabetic) == {("und", 0.0, True)}
    assert all(
        language in SYLLABLES and rejected for language, _, rejected in (han, cyrillic)
    )
    assert known[0] == "xc" and 0.9 < known[1] <= 1 and not known[2]


def test_scores_are_calibrated_for_indistinguishable_languages(spark):
    rows = [
        (n, generate_text(n, 30), ["twin", "other twin"][n % 2]) for n in range(600)
    ]
    model = fit_language_model(documents(spark, rows, LANGUAGE_SCHEMA))
    assert (
        np.mean([model.identify(generate_text(-n, 30))[1] for n in range(1, 200)]) < 0.6
    )


def test_model_without_labels_rejects_only_non_alphabetic_texts(spark):
    docs = documents(spark, [(1, "some words", None), (2, "12", None)], LANGUAGE_SCHEMA)
    predictions = identify_languages(docs, fit_language_model(docs))
    assert index_by_id(predictions, "lang_pred", "rejected") == {
        1: ("und", False),
        2: ("und", True),
    }


def test_held_out_language_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = jobs.read(spark, sample_dir, "documents")
    predictions = jobs.document_languages(spark, sample_dir)
    held_out = predictions.where("held_out").join(docs, "doc_id").toPandas()
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.98 and held_out.rejected.mean() < 0.02

    masked_lang = F.when(
        F.col("doc_id").isin(held_out.doc_id.tolist()), "zz"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    masked_predictions = jobs.document_languages(spark, str(tmp_path))
    assert sorted(masked_predictions.collect()) == sorted(predictions.collect())


@pytest.mark.parametrize("length", [0, 1, 192, 193, 368, 369, 10_000])
def test_chunks_overlap_and_cover_full_text(length):
    starts = quality.chunk_starts(length)
    assert starts[0] == 0 and starts[-1] + 192 == max(length, 192)
    assert ((0 < np.diff(starts)) & (np.diff(starts) <= 192 - 4)).all()


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    model = QualityModel(*[rng.normal(0, 0.1, param.shape) for param in network])
    chunks = rng.integers(257, size=(192, 6))
    labels = np.array([0, 1])

    def compute_loss(candidate):
        pooled = candidate.responses(chunks).max(axis=0) + candidate.filter_bias
        activations = candidate.units(pooled).reshape(2, 3, -1)
        return np.logaddexp(
            0,
            (1 - 2 * labels) * candidate.logit(activations.mean(1), activations.max(1)),
        ).mean()

    for name, gradient in (
        quality.compute_gradients(model, chunks, labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss(
            model._replace(**{name: getattr(model, name) + step})
        ) - compute_loss(model)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_low_quality_suffix_lowers_score_of_long_text(network):
    clean_text = generate_text(99, 20_000)
    assert (
        network.score(clean_text.encode())
        > 0.5
        > network.score(generate_low_quality_text(99, 80).encode())
    )
    assert network.score(
        f"{clean_text} {generate_low_quality_text(99, 80)}".encode()
    ) < network.score(clean_text.encode())


def test_fitted_models_score_streaming_input(spark, languages, network, tmp_path):
    documents(
        spark, [(1, generate_text(99, 50)), (2, generate_low_quality_text(99, 50))]
    ).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(DOCUMENT_SCHEMA).parquet(f"{tmp_path}/in")
    scored = score_quality(identify_languages(stream, languages), network)
    writer = scored.where("quality_score > 0.5").writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert index_by_id(spark.read.parquet(f"{tmp_path}/out"), "lang_pred") == {1: "xa"}


@pytest.mark.parametrize(
    "labels, score", [([1, 1, 1], 0.8), ([0], 1 / 3), ([None], 0.5)]
)
def test_single_class_model_returns_smoothed_prior(spark, labels, score):
    rows = [(n, generate_text(n, 9), label) for n, label in enumerate(labels)]
    model = fit_quality_model(documents(spark, rows, QUALITY_SCHEMA))
    assert [model.score(b""), model.score(b"any text")] == pytest.approx([score, score])


def test_held_out_quality_predictions_are_accurate_for_both_classes(spark, sample_dir):
    predictions = jobs.document_quality(spark, sample_dir)
    held_out = (
        predictions.where("held_out")
        .join(jobs.read(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() > 0.9
    ).all()


def test_held_out_labels_do_not_affect_quality_scores(spark, tmp_path):
    rows = [
        (n, generate_low_quality_text(n, 20) if n % 2 else generate_text(n, 20))
        for n in range(40)
    ]
    held_out_ids = [n for n, _ in rows if zlib.crc32(str(n).encode()) % 3 == 1]
    results = []
    for name, flipped_ids in (("true", []), ("false", held_out_ids)):
        documents(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels = [(n, (n + 1 + (n in flipped_ids)) % 2) for n, _ in rows]
        labels_df = documents(spark, labels, "doc_id BIGINT, quality INT")
        labels_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        results.append(
            sorted(jobs.document_quality(spark, f"{tmp_path}/{name}").collect())
        )
    assert results[0] == results[1]
    assert [row.doc_id for row in results[0] if row.held_out] == held_out_ids


def test_models_learn_heavily_duplicated_class(spark):
    repeated_text = F.lit([generate_text(n, 30, "xb") for n in range(20)])[
        F.col("id") % 20
    ]
    duplicate_docs = spark.range(400_000).select("id", repeated_text, F.lit("xb"))
    minority_docs = documents(
        spark, [(n, generate_text(n, 30), "xa") for n in range(300)], LANGUAGE_SCHEMA
    )
    docs = minority_docs.union(duplicate_docs).withColumn(
        "quality", (F.col("lang") == "xa").cast("int")
    )
    language_model = fit_language_model(docs)
    quality_model = fit_quality_model(docs)
    positive_text = generate_text(999, 30)
    negative_text = generate_text(999, 30, "xb")
    assert [
        language_model.identify(text)[0] for text in (positive_text, negative_text)
    ] == ["xa", "xb"]
    assert (
        quality_model.score(positive_text.encode())
        > 0.5
        > quality_model.score(negative_text.encode())
    )


@pytest.mark.parametrize("words", [0, 3, 1_200])
def test_quality_score_matches_reference_forward_pass(network, words):
    text = f"{generate_text(7, words)} {generate_low_quality_text(7, words // 100)}".strip().encode()
    token_ids = [*text, *[256] * (192 - len(text))]
    activations = []
    for start in {*range(0, len(token_ids) - 192, 176), len(token_ids) - 192}:
        responses = [
            sum(network.filters[tap, token_ids[position + tap]] for tap in range(4))
            for position in range(start, start + 189)
        ]
        pooled = np.max(responses, axis=0) + network.filter_bias
        activations.append(np.maximum(pooled @ network.hidden + network.hidden_bias, 0))
    logit = (
        np.mean(activations, 0) @ network.output[0]
        + np.max(activations, 0) @ network.output[1]
    )
    probability = 1 / (1 + np.exp(-float(logit + network.output_bias[0])))
    assert network.score(text) == pytest.approx(probability, rel=1e-4)


def test_language_logits_use_mean_of_all_subword_embeddings(languages):
    def hash_subword(subword: str) -> int:
        first, *rest = map(ord, subword)
        state = (first + 1) * 0x9E3779B1 % 2**32
        for code_point in rest:
            state = (state >> 15 ^ state ^ code_point) * 0x9E3779B1 % 2**32
        return state >> 14

    words = generate_text(7, 7_000, "xc").split()
    buckets = [
        hash_subword(f"\0{word}\0"[start : start + size])
        for word in words
        for size in range(1, 5)
        for start in range(size == 1, len(word) + 3 - max(2, size))
    ]
    code_points = np.array(
        [ord(char) for char in "\0".join(["", *words, ""])], np.uint32
    )
    logits, num_subwords = languages.logits(code_points)
    expected = (
        languages.embeddings[buckets].mean(axis=0, dtype=float) @ languages.output
    )
    assert num_subwords == len(buckets) and logits == pytest.approx(expected, rel=1e-3)
