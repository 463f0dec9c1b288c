"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary made of sample text in that language. A document is
compressed with each dictionary and assigned the language that gives the smallest output. Dictionaries and documents
are first normalized to lowercase letters, since case, digits and markup carry no language signal. Only the sampled
texts are shuffled.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.batches import (
    chunked_udf,
    select_id_and_text,
    to_struct_array,
    text_or_empty,
)
from matchlake.llm.words import lowercase_letters
from matchlake.sources.workspace import staged

UNDETERMINED = "und"

# Cap the combined size of all language dictionaries, since every task holds them in memory.
MAX_MODEL_BYTES = 32 << 20
MAX_LANGUAGES = 2000

# Texts are compressed in frames of this size. In a single frame, a long text would mostly match against
# its own earlier content instead of the dictionary.
_FRAME_BYTES = 4096


class LanguageModel(NamedTuple):
    """Languages in descending order of frequency, their dictionaries and the compression level."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]
    level: int


def fit_languages(
    docs: DataFrame,
    dictionary_bytes: int = 256 << 10,
    max_rows: int = 500,
    level: int = 3,
) -> LanguageModel:
    """Build a dictionary for every non-null `lang` with at least one `text` containing a letter.

    Each dictionary is a deterministic sample of up to `max_rows` of the language's distinct texts, truncated to
    `dictionary_bytes` or the language's share of MAX_MODEL_BYTES, whichever is smaller. Sampling is hash-based,
    with the rate scaled to each language's size so that a dominant language doesn't become a hot key.
    """
    texts = docs.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("draw", F.xxhash64("text"))
    with staged(
        texts.groupBy("lang", "draw").agg(F.max(F.octet_length("text")).alias("bytes")),
        "draws",
    ) as hashes:
        counts = hashes.groupBy("lang").count()
        samples = {
            row.lang: []
            for row in counts.orderBy(F.desc("count"), "lang").take(MAX_LANGUAGES + 1)
        }
        if len(samples) > MAX_LANGUAGES:
            raise ValueError(
                f"At most {MAX_LANGUAGES} values of `lang` can be told apart."
            )
        window = Window.partitionBy("lang").orderBy("draw")
        max_lang_bytes = MAX_MODEL_BYTES // max(len(samples), 1)
        remaining_bytes = (
            min(dictionary_bytes, max_lang_bytes)
            - F.sum("bytes").over(window)
            + F.col("bytes")
        )
        sampled_hashes = hashes.join(F.broadcast(counts), "lang").filter(
            F.pmod("draw", "count") < max_rows
        )
        sampled_hashes = sampled_hashes.withColumns(
            {"turn": F.row_number().over(window), "room": remaining_bytes}
        )
        sampled_texts = texts.join(
            F.broadcast(sampled_hashes.filter(f"turn <= {max_rows} AND room > 0")),
            ["lang", "draw"],
        )
        snippets = sampled_texts.select(
            "lang",
            "turn",
            F.col("text").cast("binary").substr(F.lit(1), F.col("room").cast("int")),
        )
        for language, _, snippet in sorted(snippets.distinct().collect()):
            samples[language].append(snippet.decode(errors="ignore"))
    dictionaries = (b" ".join(lowercase_letters(sample)) for sample in samples.values())
    return LanguageModel(tuple(samples), tuple(dictionaries), level)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Return `doc_id`, `nearest`, `margin` and `language` for every row, including null and duplicate ids.

    `nearest` is the language that compresses the text best, with ties going to the more common language. `margin`,
    from 0 to 1, is the size reduction relative to the runner-up, or to the uncompressed text for a single-language
    model. `language` is `nearest`, or "und" if the margin is below `min_margin`. For a null text, a text without
    letters or a model without languages, both are "und" and the margin is 0. Texts are never truncated,
    other columns are ignored, and empty input produces empty output.
    """
    classify_udf = chunked_udf(
        lambda texts: _classify_texts(texts, model),
        "struct<nearest: string, margin: double>",
    )
    predictions = (
        select_id_and_text(docs)
        .select("doc_id", classify_udf("text").alias("found"))
        .select("doc_id", "found.*")
    )
    language = F.when(F.col("margin") >= min_margin, F.col("nearest")).otherwise(
        UNDETERMINED
    )
    return predictions.withColumn("language", language)


def _classify_texts(texts: pa.Array, model: LanguageModel) -> pa.Array:
    nearest = np.full(len(texts), UNDETERMINED, object)
    margins = np.zeros(len(texts))
    valid_indices = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
    if model.languages and len(valid_indices):
        compressors = _get_compressors(model)
        encoded = lowercase_letters(texts.take(valid_indices).to_pylist())
        sizes = np.array(
            [
                [_compressed_size(text, compressor) for text in encoded]
                for compressor in compressors
            ]
        )
        baseline_sizes = (
            np.sort(sizes, axis=0)[1]
            if len(sizes) > 1
            else np.array([len(text) for text in encoded])
        )
        nearest[valid_indices] = np.array(model.languages, object)[sizes.argmin(axis=0)]
        margins[valid_indices] = np.maximum(
            1 - sizes.min(axis=0) / np.maximum(baseline_sizes, 1), 0
        )
    return to_struct_array(nearest=pa.array(nearest, pa.string()), margin=margins)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return sum(
        len(compressor.compress(text[i : i + _FRAME_BYTES]))
        for i in range(0, len(text) or 1, _FRAME_BYTES)
    )


@lru_cache(maxsize=1)
def _get_compressors(model: LanguageModel) -> list[zstandard.ZstdCompressor]:
    """Return one compressor per language, with optional frame fields disabled.

    The result is cached so that each dictionary is indexed only once per worker.
    """
    compressors = []
    for content in model.dictionaries:
        params = zstandard.ZstdCompressionParameters.from_level(
            model.level,
            dict_size=len(content),
            min_match=4,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors
