"""Toxicity scoring with multiple-instance learning: train on document labels and score individual sentences.

Features (`cues`) are words and the fixed-length stems of longer words. A sentence with at least one feature is toxic
with probability sigmoid(bias + sum of feature weights), and a document is toxic if any of its sentences is (noisy-OR).
The sentence model is trained by maximising the likelihood of the document labels. A per-document leak term accounts
for toxic documents that no feature explains, so the score of a clean text doesn't increase with its length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrays import distinct_counts, mix64, run_start_mask
from matchlake.llm.batches import (
    ColumnBatch,
    chunked_udf,
    select_id_and_text,
    to_list_array,
    map_chunks,
    to_struct_array,
    text_or_empty,
)
from matchlake.llm.words import CharClass, Words
from matchlake.sources.workspace import staged

THRESHOLD = 0.3
STEM_LENGTHS = (5, 7)

_PREDICTION_SCHEMA = "struct<score: double, offending: array<struct<start: int, stop: int, score: double>>>"
_MIN_LOGIT = -20.0


class SentenceBags(NamedTuple):
    """Bags of sentences: a document index per sentence, and a sentence and feature index per feature occurrence."""

    owners: np.ndarray
    sentences: np.ndarray
    cues: np.ndarray

    def hazards(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return -log P(not toxic) for each sentence. These values are additive under noisy-OR."""
        logits = bias + np.bincount(
            self.sentences, weights[self.cues], len(self.owners)
        )
        return np.logaddexp(0, logits) * (
            np.bincount(self.sentences, minlength=len(self.owners)) > 0
        )


class ToxicityModel(NamedTuple):
    """Fitted parameters: feature hashes, feature weights, sentence bias and document leak logit."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def verdict(self, text: Column, threshold: float = THRESHOLD) -> Column:
        """Return a struct column with the text's `score` and `offending` sentences; see `score_toxicity`."""
        return chunked_udf(
            lambda texts: self._judge(texts, threshold), _PREDICTION_SCHEMA
        )(text)

    def _judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        words = Words(texts)
        first_words, bags = _build_sentence_bags(words, self.cues)
        hazards = bags.hazards(self.weights, self.bias)
        leak_hazards = np.logaddexp(0, self.leak) * (words.counts > 0)
        sentence_scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(
            -leak_hazards - np.bincount(bags.owners, hazards, len(texts))
        )
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, bags.owners, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged = np.flatnonzero(
            (sentence_scores >= cutoffs[bags.owners]) & (sentence_scores > 0)
        )
        starts, stops = words.span(
            first_words[flagged],
            np.append(first_words, len(words.starts))[flagged + 1] - 1,
        )
        offending = to_struct_array(
            start=starts, stop=stops, score=sentence_scores[flagged]
        )
        return to_struct_array(
            score=np.abs(doc_scores),
            offending=to_list_array(offending, bags.owners[flagged], len(texts)),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 64 << 20,
    max_features: int = 4096,
    l1_penalty: float = 0.5,
) -> ToxicityModel:
    """Fit the sentence model on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Training uses a deterministic pseudo-random sample of whole documents, capped at `max_rows` rows and `max_bytes`
    of text. Spark selects the `max_features` features most associated with toxic documents, and only their
    occurrences are collected. Weights are regularised by `l1_penalty` and kept non-negative, so padding a sentence
    with harmless words can't lower its score. Null ids and other labels are ignored, and a document with both
    labels counts as toxic. If the sample has no toxic examples, every score is 0.
    """
    with staged(
        _sample(docs, labels, max_rows, max_bytes), "toxicity-sample"
    ) as sample:
        row_count, toxic_count = sample.agg(F.count("*"), F.sum("label")).first()
        if not toxic_count:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf, -np.inf)
        features = _select_features(sample, toxic_count / row_count, max_features)
        examples = (
            map_chunks(
                sample, lambda chunk: _build_examples(chunk, features), _EXAMPLE_SCHEMA
            )
            .toArrow()
            .sort_by("doc_id")
        )
    weights, logits = np.split(
        _maximise_likelihood(examples, len(features), l1_penalty), [len(features)]
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], *logits.tolist())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `offending` for every row, including rows with null or duplicate ids.

    The score depends only on the full text, and is 0 if the text is null or has no words. If the score reaches the
    threshold, `offending` lists the sentences that reach it individually, or else all those tied for the highest
    score, as half-open character spans with their own scores. Empty input produces empty output.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", model.verdict(F.col("text"), threshold).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Rows are scored independently, with no shuffle."""
    return docs.filter(model.verdict(text_or_empty(), threshold)["score"] < threshold)


def _sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample labelled documents using narrow columns; at most `max_rows` rows reach the window and the broadcast."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    sizes = (
        select_id_and_text(docs)
        .groupBy("doc_id")
        .agg(F.sum(F.octet_length("text") + 1).alias("bytes"))
    )
    labelled = sizes.join(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id"
    )
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    sampled = (
        labelled.filter(F.col("bytes") <= max_bytes).orderBy(*sort_keys).limit(max_rows)
    )
    within_budget = sampled.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(*sort_keys))
    ).filter(F.col("bytes") <= max_bytes)
    return select_id_and_text(docs).join(
        F.broadcast(within_budget.select("doc_id", "label")), "doc_id"
    )


def _select_features(
    sample: DataFrame, toxic_rate: float, max_features: int
) -> np.ndarray:
    """Select the features that are significantly associated with toxic documents, using a one-sided z-test."""

    def count_features(chunk: pa.RecordBatch) -> ColumnBatch:
        words = Words(chunk["text"])
        word_indices, hashes = _extract_features(words)
        distinct_indices, _ = distinct_counts(
            words.owners[word_indices], hashes.view(np.uint64)
        )
        features, inverse = np.unique(hashes[distinct_indices], return_inverse=True)
        labels = chunk["label"].to_numpy()[words.owners[word_indices[distinct_indices]]]
        return {
            "cue": features,
            "seen": np.bincount(inverse),
            "toxic": np.bincount(inverse, labels),
        }

    counts = map_chunks(
        sample, count_features, "cue long, seen long, toxic double"
    ).groupBy("cue")
    doc_count = F.sum("seen")
    toxic_count = F.sum("toxic")
    z_score = F.try_divide(
        toxic_count - doc_count * toxic_rate,
        F.sqrt(doc_count * toxic_rate * (1 - toxic_rate)),
    )
    significant = counts.agg(toxic_count.alias("toxic"), z_score.alias("z")).filter(
        (F.col("toxic") >= 2) & (F.col("z") >= 2.5)
    )
    return (
        significant.orderBy(F.desc("z"), "cue")
        .limit(max_features)
        .select("cue")
        .toArrow()["cue"]
        .to_numpy()
    )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every word and stem."""
    word_indices = [np.arange(len(words.starts))]
    hashes = [words.hashes]
    for length in STEM_LENGTHS:
        word_indices.append(
            long_words := np.flatnonzero(words.stops - words.starts > length)
        )
        hashes.append(
            mix64(
                words.hash_characters(
                    words.starts[long_words], words.starts[long_words] + length
                )
            )
        )
    return np.concatenate(word_indices), np.concatenate(hashes).view(np.int64)


def _build_sentence_bags(
    words: Words, features: np.ndarray
) -> tuple[np.ndarray, SentenceBags]:
    """Split on full stops and newlines; return each sentence's first word index and the feature occurrences."""
    delimiters = np.flatnonzero(
        (words.kinds == CharClass.FULL_STOP.value)
        | (words.kinds == CharClass.NEWLINE.value)
    )
    is_sentence_start = run_start_mask(np.searchsorted(delimiters, words.starts))
    word_indices, hashes = _extract_features(words)
    feature_indices = (
        pc.index_in(hashes, value_set=pa.array(features)).fill_null(-1).to_numpy()
    )
    sentence_indices = (np.cumsum(is_sentence_start) - 1)[
        word_indices[feature_indices >= 0]
    ]
    return np.flatnonzero(is_sentence_start), SentenceBags(
        words.owners[is_sentence_start],
        sentence_indices,
        feature_indices[feature_indices >= 0],
    )


_EXAMPLE_SCHEMA = "doc_id long, label int, cued array<array<int>>"


def _build_examples(chunk: pa.RecordBatch, features: np.ndarray) -> ColumnBatch:
    """Build one training example per document, with the feature indices of each sentence that has features."""
    _, bags = _build_sentence_bags(Words(chunk["text"]), features)
    order = np.argsort(bags.sentences, kind="stable")
    sentence_indices, inverse = np.unique(bags.sentences[order], return_inverse=True)
    return {
        "doc_id": chunk["doc_id"],
        "label": chunk["label"],
        "cued": to_list_array(
            to_list_array(bags.cues[order], inverse, len(sentence_indices)),
            bags.owners[sentence_indices],
            len(chunk),
        ),
    }


def _maximise_likelihood(
    examples: pa.Table, n_features: int, l1_penalty: float, steps: int = 400
) -> np.ndarray:
    """Maximise the noisy-OR likelihood with projected Adam. Return the weights, followed by the bias and the leak."""
    sentence_features = examples["cued"].combine_chunks()
    parent_indices = (
        pc.list_parent_indices(lists).to_numpy()
        for lists in (sentence_features, sentence_features.flatten())
    )
    bags = SentenceBags(
        *parent_indices, sentence_features.flatten().flatten().to_numpy()
    )
    is_toxic = examples["label"].to_numpy() == 1

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        hazards = bags.hazards(weights, bias)
        leak_hazard = np.logaddexp(0, leak)
        doc_hazards = leak_hazard + np.bincount(bags.owners, hazards, len(is_toxic))
        hazard_grad = np.where(is_toxic, -1 / np.expm1(np.minimum(doc_hazards, 50)), 1)
        logit_grad = hazard_grad[bags.owners] * -np.expm1(-hazards)
        weight_grad = (
            np.bincount(bags.cues, logit_grad[bags.sentences], n_features) + l1_penalty
        )
        return np.append(
            weight_grad, [logit_grad.sum(), hazard_grad.sum() * -np.expm1(-leak_hazard)]
        )

    lower_bounds = np.append(np.zeros(n_features), [_MIN_LOGIT] * 2)
    parameters = np.append(np.zeros(n_features), [-7.0, -4.0])
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = compute_gradient(parameters[:n_features], *parameters[n_features:])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 0.1)
        )
        parameters = np.maximum(
            parameters - 0.5 * (1 - step / steps) * update, lower_bounds
        )
    return parameters
