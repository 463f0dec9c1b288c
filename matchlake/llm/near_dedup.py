"""Near-duplicate detection using LSH banding of ProbMinHash signatures and exact verification.

Documents that match on an entire band share a bucket. Candidate pairs are never materialized. A bucket's members are
first verified against its smallest id (the pivot), which resolves most buckets. If a bucket still spans multiple
classes, each member outside the largest class is verified against all other members, in tiles of bounded size. The
resulting classes are the same as if every pair in every bucket had been verified.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm import probminhash
from matchlake.llm.arrays import RangeHasher, mix64
from matchlake.llm.batches import (
    ColumnBatch,
    chunked_udf,
    select_id_and_text,
    to_list_array,
    map_groups,
    with_row_struct,
)
from matchlake.llm.key_filter import semi_join_on_doc_id
from matchlake.llm.scratch import ScratchStorage
from matchlake.operators.graphs import connected_components
from matchlake.operators.skew import skew_join
from matchlake.sources.workspace import checkpoint

# Per-document overhead added to the text size when sizing tiles. This bounds the number of documents per tile.
_ROW_OVERHEAD_BYTES = 1000


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 6,
    tile_bytes: int = 1 << 20,
) -> DataFrame:
    """Return `doc_id`, `class_id` and `is_duplicate` for every row.

    Two documents are linked if the probability Jaccard similarity of their weighted word shingles is at least
    `threshold`. Classes are the connected components of these links, and `class_id` is the smallest id in the class,
    which is treated as the original. With the default bands, the false negative rate at a similarity of exactly 0.8
    is 1 in 16,000.

    A text shorter than a shingle counts as one shingle, and texts without words are linked only if identical.
    Rows with the same id belong to the same class. Rows with a null id have no class and are never duplicates.
    Null text is treated as empty, texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    all_texts = select_id_and_text(docs)
    texts = all_texts.filter(F.col("doc_id").isNotNull())
    with ScratchStorage(docs.sparkSession, "near-dedup") as scratch:
        band_keys_udf = chunked_udf(
            lambda chunk: _band_keys(chunk, shingle_words, bands, band_rows),
            "array<long>",
        )
        signatures = scratch.keep(
            texts.select("doc_id", _digest(), band_keys_udf("text").alias("buckets"))
        )
        canonical_ids = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        exact_matches = skew_join(
            signatures.select("digest", F.col("doc_id").alias("a")),
            canonical_ids,
            "digest",
        )
        deduped_signatures = signatures.join(
            canonical_ids, ["digest", "doc_id"], "semi"
        )
        members = scratch.keep(_find_candidate_buckets(deduped_signatures))
        candidate_texts = scratch.keep(semi_join_on_doc_id(texts, members).distinct())

        def verify_and_merge(edges: DataFrame, groups: DataFrame) -> DataFrame:
            verified_edges = _verify_candidates(
                scratch.keep(groups),
                candidate_texts,
                threshold,
                shingle_words,
                tile_bytes,
            )
            return connected_components(
                scratch.keep(edges.toDF("a", "b").union(verified_edges))
            )

        pivot_groups = members.select(
            F.col("pivot").alias("group"), "doc_id", F.col("doc_id").alias("class_id")
        )
        is_pivot = F.col("doc_id") == F.col("group")
        pivot_groups = pivot_groups.distinct().withColumns(
            {"probe": is_pivot, "target": ~is_pivot}
        )
        classes = verify_and_merge(exact_matches.select("a", "doc_id"), pivot_groups)
        classes = checkpoint(
            verify_and_merge(
                classes,
                _find_unresolved_buckets(
                    _with_class(members.filter("holders > 2"), classes)
                ),
            )
        )
    is_duplicate = F.coalesce(F.col("class_id") != F.col("doc_id"), F.lit(False))
    return _with_class(all_texts.select("doc_id"), classes).withColumn(
        "is_duplicate", is_duplicate
    )


def drop_near_duplicates(docs: DataFrame, **kwargs: float) -> DataFrame:
    """Deduplicate by keeping one unmodified row with the smallest id per class. All rows with a null id are kept."""
    classes = near_duplicate_classes(docs, **kwargs).filter(F.col("doc_id").isNotNull())
    ids_to_dedup = checkpoint(
        classes.groupBy("doc_id", "is_duplicate")
        .count()
        .filter("is_duplicate OR count > 1")
    )
    rows = with_row_struct(docs).select("doc_id", "row")
    repeated_ids = ids_to_dedup.filter("NOT is_duplicate")
    deduped_rows = skew_join(rows, ids_to_dedup, "doc_id", "anti")
    if not repeated_ids.isEmpty():
        repeated_rows = skew_join(rows, repeated_ids, "doc_id", "semi")
        deduped_rows = deduped_rows.union(
            repeated_rows.groupBy("doc_id").agg(F.min_by("row", F.to_json("row")))
        )
    return deduped_rows.select("row.*")


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _band_keys(
    texts: pa.Array, shingle_words: int, bands: int, band_rows: int
) -> pa.Array:
    shingle_sets = probminhash.weighted_shingles(texts, shingle_words)
    nonempty_indices = np.flatnonzero(np.diff(shingle_sets.offsets))
    registers = probminhash.compute_signatures(shingle_sets, bands * band_rows)[
        nonempty_indices
    ].ravel()
    starts = np.arange(0, len(registers), band_rows)
    keys = RangeHasher(registers)(starts, starts + band_rows) + mix64(
        starts // band_rows % bands
    )
    return to_list_array(
        keys.view(np.int64), np.repeat(nonempty_indices, bands), len(texts)
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's smallest id (`pivot`) and size (`holders`)."""
    members = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("holders")
    )
    return skew_join(members, bucket_stats.filter("holders > 1"), "bucket")


def _with_class(df: DataFrame, classes: DataFrame) -> DataFrame:
    joined = df.join(classes.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets spanning multiple classes. Buckets with the same largest class form one group."""
    class_counts = members.groupBy("bucket", "class_id").count()
    largest_class = F.min(F.struct(-F.col("count"), "class_id"))["class_id"]
    unresolved = (
        class_counts.groupBy("bucket")
        .agg(largest_class.alias("group"), F.count("*").alias("classes"))
        .filter("classes > 1")
    )
    groups = (
        skew_join(members, unresolved, "bucket")
        .select("group", "doc_id", "class_id")
        .distinct()
    )
    return groups.withColumns(
        {"probe": F.col("class_id") != F.col("group"), "target": F.lit(True)}
    )


def _verify_candidates(
    groups: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    tile_bytes: int,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting the classes of similar probes and targets within each group.

    Probes and targets are each hash-partitioned into partitions of about `tile_bytes`. Each tile compares one probe
    partition with one target partition.
    """
    doc_sizes = groups.join(
        texts.select(
            "doc_id", (F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("load")
        ),
        "doc_id",
    )
    partition_counts = (
        F.ceil(F.sum(F.when(F.col(role), F.col("load"))) / tile_bytes)
        for role in ("probe", "target")
    )
    sized_groups = skew_join(
        groups,
        doc_sizes.groupBy("group")
        .agg(*partition_counts)
        .toDF("group", "probes", "targets"),
        "group",
    )

    def assign_tiles(role: str, other_role: str) -> Column:
        own_partition = F.pmod(F.xxhash64("doc_id"), F.col(f"{role}s"))
        other_partitions = F.when(
            F.col(role), F.sequence(F.lit(0), F.col(f"{other_role}s") - 1)
        ).otherwise(F.array())

        def build_tile_struct(other_partition: Column) -> Column:
            row, column = (
                (own_partition, other_partition)
                if role == "probe"
                else (other_partition, own_partition)
            )
            return F.struct(
                row.alias("row"),
                column.alias("column"),
                F.lit(role == "probe").alias("probing"),
            )

        return F.transform(other_partitions, build_tile_struct)

    tile_assignments = F.inline(
        F.concat(assign_tiles("probe", "target"), assign_tiles("target", "probe"))
    )
    tiles = (
        sized_groups.join(texts, "doc_id")
        .select("group", "class_id", "text", tile_assignments)
        .groupBy("group", "row", "column")
    )
    return map_groups(
        tiles,
        lambda tile: _find_spanning_edges(tile, threshold, shingle_words),
        "a long, b long",
    )


def _find_spanning_edges(
    tile: pa.Table, threshold: float, shingle_words: int
) -> ColumnBatch:
    """Return the edges of a spanning forest over the classes connected by the tile's similar pairs."""
    is_probe = tile["probing"].to_numpy()
    edges = {"a": [], "b": []}
    if is_probe.all() or not is_probe.any():
        return edges
    texts_by_role = tile["text"].filter(is_probe), tile["text"].filter(~is_probe)
    probes, targets = (
        probminhash.weighted_shingles(texts, shingle_words) for texts in texts_by_role
    )
    classes = tile["class_id"].to_numpy()
    probe_classes = classes[is_probe]
    target_classes = classes[~is_probe]
    upper_bounds = probminhash.similarity_bounds(probes, targets)
    for probe in np.flatnonzero(upper_bounds.max(axis=1) >= threshold):
        candidates = np.flatnonzero(
            (upper_bounds[probe] >= threshold)
            & (target_classes != probe_classes[probe])
        )
        for target in candidates[np.argsort(-upper_bounds[probe, candidates])]:
            probe_class = probe_classes[probe]
            target_class = target_classes[target]
            if (
                probe_class != target_class
                and probminhash.similarity(probes.of(probe), targets.of(target))
                >= threshold - 1e-9
            ):
                edges["a"].append(probe_class)
                edges["b"].append(target_class)
                probe_classes[probe_classes == target_class] = target_classes[
                    target_classes == target_class
                ] = probe_class
    return edges
