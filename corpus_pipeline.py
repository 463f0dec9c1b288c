"""Corpus preprocessing pipeline: toxicity filtering, near-duplicate removal, substring deduplication, benchmark
decontamination and BPE tokenization.

Each stage consumes the output of the previous one. Results are checkpointed as Parquet in the shared directory
and read back, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.near_dedup import drop_near_duplicates
from matchlake.llm.passage_dedup import drop_repeated_passages
from matchlake.llm.queries import encode_with_digests, read_table, train_toxicity_model
from matchlake.llm.toxicity import drop_toxic
from matchlake.sources.workspace import IterationState


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and update `n_chars` for the shortened texts."""
    return drop_repeated_passages(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. The result stays in the shared directory until the application ends.

    Null and empty texts count as duplicates of each other, so one of them is retained, with no token ids. Rows with
    a null id are never treated as duplicates. Extra columns of any name pass through every stage except the last.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = IterationState("corpus")
    for _, stage in STAGES:
        docs = checkpoints.save(stage(spark, docs, sf_dir))
    return docs
