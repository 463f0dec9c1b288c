"""A Bloom filter for pruning rows that can't match before a join."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import chunked_udf

# Maximum filter size in 64-bit words. Beyond this, additional keys only raise the false positive rate.
MAX_WORDS = 1 << 20

# Each key sets three bits in one word. The 6-bit key slices at these shifts give the bit positions,
# and the key bits from _WORD_SHIFT upward give the word index.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


class KeyFilter(NamedTuple):
    """A Bloom filter over a set of uniformly distributed 64-bit keys."""

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        words = self.words[keys >> _WORD_SHIFT & len(self.words) - 1]
        num_set_bits = sum((words >> (keys >> shift & 63)) & 1 for shift in _BIT_SHIFTS)
        return num_set_bits == len(_BIT_SHIFTS)

    def false_share(self) -> float:
        """Return the expected false positive rate of `may_hold`."""
        return float(
            np.mean(
                (np.bitwise_count(self.words.view(np.uint64)) / 64) ** len(_BIT_SHIFTS)
            )
        )


def build_key_filter(df: DataFrame) -> KeyFilter:
    """Aggregate the `key` column into a Bloom filter. Only the filter's words are collected to the driver."""
    words = np.zeros(min(1 << df.count().bit_length(), MAX_WORDS), np.int64)
    word_index = (
        F.shiftright("key", _WORD_SHIFT).bitwiseAND(len(words) - 1).alias("word")
    )
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    nonzero_words = (
        df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return KeyFilter(words)


def semi_join_on_doc_id(df: DataFrame, doc_ids_df: DataFrame) -> DataFrame:
    """Semi-join on `doc_id`, using a Bloom filter to drop most non-matching rows before the shuffle."""
    key = F.xxhash64("doc_id").alias("key")
    bloom_filter = build_key_filter(doc_ids_df.select(key))
    may_match = chunked_udf(
        lambda keys: pa.array(bloom_filter.may_hold(keys.to_numpy())), "boolean"
    )
    return df.filter(may_match(key)).join(doc_ids_df, "doc_id", "semi")
