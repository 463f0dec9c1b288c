"""Queries that run each operator with its production settings on the full tables in a data directory.

The tables are `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text) and `embeddings` (vec_id, embedding). Classifiers are never trained on their held-out fold, so the results
show how well they generalise to unseen documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import bpe, hash_forest, language, quality, token_store, toxicity
from matchlake.llm.decontamination import contamination_report
from matchlake.llm.near_dedup import near_duplicate_classes
from matchlake.llm.passage_dedup import remove_repeated_passages
from matchlake.llm.suffix_dedup import remove_repeated_bytes
from matchlake.llm.vocabulary import read_tokenizer
from matchlake.sources.inputs import get_input_path
from matchlake.sources.workspace import checkpoint, new_job_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(get_input_path(data_dir, table))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and return removal counts and a digest of the rest."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the corpus as token ids in ORC, and read back each document's offset, length and checksum."""
    path = out_dir or new_job_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_tokens(
        docs, path, read_tokenizer(WORD_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )
    return token_store.token_index(spark, path)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    held_out = _in_fold(0, of=5)
    statistics = checkpoint(
        quality.document_statistics(read_table(spark, data_dir, "documents"))
    )
    model = quality.fit_quality(
        statistics, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    scored = statistics.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode `docs` and return the `bpe_round_trip` columns followed by the token `ids`."""
    tokenizer = read_tokenizer(BYTE_TOKENIZER)
    return bpe.encode_documents(docs, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"),
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", predicted, "offending"
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs` using 75% of the labels in `data_dir`."""
    return toxicity.fit_toxicity(
        docs, _read_labels(spark, data_dir, "toxic").filter(~_in_fold(2, of=4))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and margin; `accepted` is "und" if the margin is too small."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    return language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("margin").alias("score"),
        F.col("language").alias("accepted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that have an exact or near duplicate in an earlier document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        F.size("removed").cast("long").alias("n_spans"),
        _total_length("removed").alias("n_removed"),
        "removed",
        "text",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 inner-product neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return hash_forest.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )
