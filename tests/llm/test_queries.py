"""Tests for the queries and corpus pipeline on sample and empty tables."""

import inspect
import re
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchlake.llm import hash_forest, queries
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    sentences,
    with_conflicting_columns,
)

TABLES = "documents", "labels", "benchmark", "embeddings"
QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if [name for name in inspect.signature(query).parameters if name != "out_dir"]
    == ["spark", "data_dir"]
]


def sample(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


@pytest.fixture(scope="module")
def no_corpus(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


def test_repeated_byte_removal_matches_brute_force_on_sample(spark, sample_dir):
    rows = brute_force_dedup(
        sample(sample_dir, "documents")[["doc_id", "text"]].values.tolist(), 50
    )
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, deduped, spans in rows
    ]
    assert collect_sorted(
        queries.repeated_byte_removal(spark, sample_dir)
    ) == collect_sorted(expected)


@pytest.mark.parametrize(
    "query, table, truth, prediction, accuracy",
    [
        (queries.quality_scores, "labels", "quality", "predicted", 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.9),
        (queries.predicted_languages, "documents", "lang", "lang_pred", 0.97),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, query, table, truth, prediction, accuracy
):
    held_out = (
        query(spark, sample_dir)
        .where("held_out")
        .select("doc_id", prediction)
        .toPandas()
    )
    joined = held_out.merge(sample(sample_dir, table), on="doc_id")
    assert len(joined) > 50 and (joined[truth] == joined[prediction]).mean() >= accuracy


def test_nearest_neighbour_recall_on_sample(spark, sample_dir):
    vectors = queries.read_table(spark, sample_dir, "embeddings")
    exact = hash_forest.exact_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
    assert (
        hash_forest.recall(queries.nearest_embeddings(spark, sample_dir), exact) >= 0.9
    )


def test_contamination_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = sample(sample_dir, "benchmark").text.str.upper()
    docs = sample(sample_dir, "documents")
    expected = {
        doc_id
        for doc_id, text in zip(docs.doc_id, docs.text.str.upper())
        if any(item in text for item in items)
    }
    contaminated = (
        queries.benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .collect()
    )
    assert expected and {row.doc_id for row in contaminated} == expected


def test_each_pipeline_stage_transforms_its_input(spark, sample_dir, tmp_path):
    docs = queries.read_table(spark, sample_dir, "documents")
    tables = [docs.toPandas()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        tables.append(docs.toPandas())
    raw, non_toxic, doc_deduped, passage_deduped, decontaminated, encoded = tables
    assert all(
        table.dtypes.equals(raw.dtypes)
        for table in (non_toxic, doc_deduped, passage_deduped, decontaminated)
    )
    assert (
        len(raw)
        > len(non_toxic)
        > len(doc_deduped)
        >= len(passage_deduped)
        > len(decontaminated)
        == len(encoded)
        > 0.6 * len(raw)
    )
    assert (
        doc_deduped.text.is_unique
        and (passage_deduped.n_chars == passage_deduped.text.str.len()).all()
    )
    tokenized_texts = (
        re.findall(r"[^\W_]+", text.lower()) for text in passage_deduped.text
    )
    passage_counts = Counter(
        passage
        for words in tokenized_texts
        for passage in set(zip(*(words[i:] for i in range(50))))
    )
    assert max(passage_counts.values()) == 1
    assert not any(
        item in text
        for item in sample(sample_dir, "benchmark").text
        for text in decontaminated.text
    )
    digests = {
        doc_id: sha256(text.encode()).hexdigest()
        for doc_id, text in zip(decontaminated.doc_id, decontaminated.text)
    }
    assert dict(zip(encoded.doc_id, encoded.decoded_sha256)) == digests


def test_pipeline_handles_edge_case_rows(spark, sample_dir, tmp_path):
    for table in TABLES[1:]:
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -20),
        (None, "no id"),
        (-1, sentences(1, 9)),
        (-1, sentences(1, 9)),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = {doc_id for doc_id, text in rows if text != ""}
    assert collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")
    ) == collect_sorted(zip(expected))
