"""Tests for the quality, toxicity and language classifiers on held-out texts. Insults and languages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import language, quality, toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_text,
    sentences,
    with_conflicting_columns,
)

INSULTS = ["zorblat", "quux", "fnord"]
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ter sun va".split(),
    "bb": "sch ung ein öl zu ach".split(),
    "cc": "да ни по ст же".split(),
}
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, EDGE_CASE_TEXTS[3])]


def make_labelled_df(spark, labels):
    edge_case_rows = [(None, 1), (1, None), (2, 7), (10**9, 1), (0, labels[0])]
    return spark.createDataFrame(
        [*enumerate(labels), *edge_case_rows], "doc_id long, label int"
    )


def collect_scores(scored_df):
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


def good_or_junk(number):
    text = sentences(number, 5 + number % 40)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{make_text(number, 1)} " * 90,
    ]
    return low_quality_texts[number // 4 % 3] if number % 4 == 0 else text


@pytest.fixture(scope="module")
def quality_inputs(spark):
    statistics_df = quality.document_statistics(
        documents(spark, map(good_or_junk, range(300)))
    )
    return statistics_df, make_labelled_df(
        spark, [int(number % 4 > 0) for number in range(200)]
    )


def test_quality_model_classifies_held_out_documents(spark, quality_inputs):
    docs_df = documents(spark, map(good_or_junk, range(200, 300)))
    scores = collect_scores(
        quality.score_quality(docs_df, quality.fit_quality(*quality_inputs))
    )
    assert np.mean((scores >= 0.3) == (np.arange(100) % 4 > 0)) >= 0.97


def test_quality_log_densities_match_gaussians_with_covariance_shrinkage(
    quality_inputs,
):
    features = np.array(
        [row.statistics for row in quality_inputs[0].orderBy("doc_id").collect()]
    )
    samples_by_class = [
        features[:200][(np.arange(200) % 4 > 0) == label] for label in (0, 1)
    ]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class)
        / 200
    )
    model = quality.fit_quality(*quality_inputs, pooling=0.3, shrinkage=0.2)
    for label, samples in enumerate(samples_by_class):
        shrunk_cov = 0.8 * (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        ) + np.diag(0.2 * np.diag(pooled_cov) + 1e-6)
        centred = features - samples.mean(axis=0)
        distances = (centred * np.linalg.solve(shrunk_cov, centred.T).T).sum(axis=1)
        expected = (
            np.log(len(samples) / 200)
            - (np.linalg.slogdet(shrunk_cov)[1] + distances) / 2
        )
        assert model.classes[label].log_density(features) == pytest.approx(
            expected, rel=1e-5
        )


@pytest.mark.parametrize(
    "known, constant",
    [("true", None), ("label = 1", 1.0), ("label = 0", 0.0), ("false", 0.5)],
)
def test_quality_scores_edge_case_rows_with_two_one_or_no_training_classes(
    spark, quality_inputs, known, constant
):
    model = quality.fit_quality(quality_inputs[0], quality_inputs[1].filter(known))
    scores = collect_scores(
        quality.score_quality(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and ((scores >= 0) & (scores <= 1)).all()
    assert constant is None or (scores == constant).all()


def clean_or_toxic(number):
    insult = (
        f" {make_text(number, 3)} {INSULTS[number % 3]}!" if number % 5 == 0 else ""
    )
    return f"{sentences(number, 1 + number % 20)}{insult} {sentences(-number, 3)}"


@pytest.fixture(scope="module")
def toxic_inputs(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*map(clean_or_toxic, range(150)), (None, "quux"), (151, None)]
        )
    )
    return docs_df, make_labelled_df(
        spark, [int(number % 5 == 0) for number in range(150)] + [1, 1]
    )


@pytest.fixture(scope="module")
def toxic_model(toxic_inputs):
    return toxicity.fit_toxicity(*toxic_inputs)


def test_toxicity_model_learns_toxic_sentences_from_document_labels(spark, toxic_model):
    texts = [
        *map(clean_or_toxic, range(200, 260)),
        sentences("long", 20_000) + " You quux!",
        sentences("long", 20_000),
    ]
    for text, row in zip(
        texts,
        toxicity.score_toxicity(documents(spark, texts), toxic_model)
        .sort("doc_id")
        .collect(),
    ):
        toxic_sentences = [
            segment.rpartition(". ")[2] for segment in text.split("!")[:-1]
        ]
        assert [
            text[span.start : span.stop] for span in row.offending
        ] == toxic_sentences
        assert (row.score >= 0.3) == bool(toxic_sentences)


def test_sentence_scores_combine_with_noisy_or(spark, toxic_model):
    fixed_weight_model = toxic_model._replace(
        weights=np.full(len(toxic_model.cues), 2.0), bias=-3.0, leak=-99.0
    )
    docs_df = documents(spark, ["quux", "quux fnord", "quux\nhello. quux fnord"])
    first_score, second_score, combined_score = collect_scores(
        toxicity.score_toxicity(docs_df, fixed_weight_model)
    )
    assert (first_score, second_score) == pytest.approx(
        (1 / (1 + np.e), 1 / (1 + 1 / np.e))
    )
    assert combined_score == pytest.approx(1 - (1 - first_score) * (1 - second_score))


def test_drop_toxic_removes_toxic_rows_and_keeps_edge_case_rows(spark, toxic_model):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (None, clean_or_toxic(5)), (3, clean_or_toxic(10))]
        )
    )
    expected_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted(toxicity.drop_toxic(docs_df, toxic_model)) == collect_sorted(
        expected_df
    )
    assert collect_scores(
        toxicity.score_toxicity(documents(spark, [None, "", "?"]), toxic_model)
    ).tolist() == [0, 0, 0]


def test_toxicity_training_sample_is_bounded_and_independent_of_partitioning(
    toxic_inputs, toxic_model
):
    docs_df, labels_df = toxic_inputs
    refitted_model = toxicity.fit_toxicity(docs_df.repartition(7), labels_df)
    assert (
        refitted_model.cues == toxic_model.cues
    ).all() and refitted_model.weights == pytest.approx(toxic_model.weights)
    assert not collect_scores(
        toxicity.score_toxicity(
            docs_df, toxicity.fit_toxicity(docs_df, labels_df, max_bytes=0)
        )
    ).any()


@pytest.mark.parametrize("known", ["label = 0", "label = 1"])
def test_toxicity_model_handles_single_training_class(toxic_inputs, known):
    docs_df, labels_df = toxic_inputs
    scores = collect_scores(
        toxicity.score_toxicity(
            docs_df, toxicity.fit_toxicity(docs_df, labels_df.filter(known))
        )
    )
    assert (np.median(scores) >= 0.3) == (known == "label = 1")


def speech(number, count=40):
    rng = random.Random(number)
    lang = list(SYLLABLES_BY_LANGUAGE)[number % 3]
    return (
        number,
        " ".join(
            "".join(rng.choices(SYLLABLES_BY_LANGUAGE[lang], k=3)) for _ in range(count)
        ),
        lang,
    )


@pytest.fixture(scope="module")
def spoken(spark):
    edge_case_rows = [
        (None, "no language", None),
        (1, None, "dd"),
        (2, "123", "dd"),
        speech(0),
        speech(3, 50_000),
    ]
    rows = [*map(speech, range(90)), *edge_case_rows]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def test_identify_languages_classifies_held_out_texts_and_rejects_ambiguous_ones(
    spark, spoken
):
    model = language.fit_languages(spoken, dictionary_bytes=6000)
    assert (
        model.languages == tuple(SYLLABLES_BY_LANGUAGE)
        and max(map(len, model.dictionaries)) < 6100
    )
    assert model == language.fit_languages(spoken.repartition(5), dictionary_bytes=6000)
    cases = [speech(number)[1:] for number in range(100, 130)] + [
        speech(130, 100_000)[1:]
    ]
    cases += [
        (speech(132)[1].upper(), "aa"),
        ("xqj wxq", "und"),
        (None, "und"),
        ("", "und"),
        ("1 + 2", "und"),
    ]
    predictions = (
        language.identify_languages(
            documents(spark, [text for text, _ in cases]), model
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.language for row in predictions] == [lang for _, lang in cases]
    assert [(row.nearest, row.margin) for row in predictions[-4:]] == [
        ("aa", 0),
        ("und", 0),
        ("und", 0),
        ("und", 0),
    ]


@pytest.mark.parametrize("known", [[], ["bb"], ["aa", "bb"]])
def test_identify_languages_handles_edge_case_rows(spark, spoken, known):
    model = language.fit_languages(spoken.filter(F.col("lang").isin(known)))
    predictions = language.identify_languages(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert all(
        row.nearest in [*known, "und"] and 0 <= row.margin <= 1 for row in predictions
    )
