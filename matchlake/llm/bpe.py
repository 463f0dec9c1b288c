"""Byte-level BPE encoding and decoding using forced-boundary splitting.

If two bytes are never adjacent in any token, no merge can join them, so text can always be split between them. These
forced boundaries, together with those from the pre-tokenizer regex, produce short fragments that are encoded
independently and then concatenated. Fragments repeat far more often than texts or words, so each worker caches them
and merges each distinct fragment only once. The token ids match those of the `tokenizers` library.
"""

import heapq
import json
import re
import sys
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from matchlake.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask
from matchlake.llm.batches import chunked_udf, select_id_and_text
from matchlake.llm.vocabulary import PieceCache, split_into_pieces
from matchlake.llm.words import code_points

# Byte-level vocabularies map printable bytes to themselves and the rest to characters starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + n): byte for n, byte in enumerate(_UNPRINTABLE)
}

# Contraction suffixes that the pre-tokenizer regex keeps with their apostrophe, and the regex's character classes.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


def encode(text: Column | str, tokenizer: str) -> Column:
    """Encode text with a tokenizer from `read_tokenizer`. Adds no special tokens; null text yields an empty array."""
    _validate_byte_level_bpe(json.loads(tokenizer))
    return chunked_udf(
        lambda texts: _get_encoder(tokenizer).encode(texts), "array<int>", 1 << 20
    )(text)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    return chunked_udf(
        lambda id_lists: _decode(id_lists, _build_decode_table(tokenizer)), "string"
    )(ids)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return `doc_id`, `ids` and `n_tokens` for every row, including null and duplicate ids, without a shuffle.

    Text is never truncated, and null or empty text yields no tokens. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    encoded_df = select_id_and_text(docs).select(
        "doc_id", encode("text", tokenizer).alias("ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


class ByteBpe:
    """Byte-level BPE encoder with the merge rules and a lookup table of byte pairs that occur within a token."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        self._byte_ids = {
            byte: vocabulary[char] for char, byte in _CHAR_TO_BYTE.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self.joinable = np.zeros((256, 256), bool)
        for left, right in {
            pair for token in vocabulary for pair in pairwise(_token_to_bytes(token))
        }:
            self.joinable[left, right] = True
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = {
            content.encode(): [token_id] for content, token_id in added_tokens.items()
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})")
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._cache = PieceCache(
            lambda fragment: self._added.get(fragment) or self.merge(fragment)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.concatenated_ids(*self.fragments(texts))

    def fragments(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return all fragments and the index of each text's first fragment. Added tokens are never split."""
        splits = [self._around_added.split(text or "") for text in texts.to_pylist()]
        parts = [part for split in splits for part in split]
        is_added = np.array(
            [i % 2 for split in splits for i in range(len(split))], bool
        )
        joined = "".join(parts)
        data = np.frombuffer(joined.encode(), np.uint8)
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        part_starts = sizes_to_offsets(
            np.array([len(part) for part in parts], np.int64)
        )

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[
            char_starts[self._word_starts(code_points(joined), part_starts)]
        ] = True
        part_starts = char_starts[part_starts]
        is_boundary[
            concat_ranges(
                part_starts[:-1][is_added] + 1, np.diff(part_starts)[is_added] - 1
            )
        ] = False
        return split_into_pieces(
            data,
            is_boundary,
            part_starts[
                sizes_to_offsets(np.array([len(split) for split in splits], np.int64))
            ],
        )

    def merge(self, fragment: bytes) -> list[int]:
        """Apply the merge rules, lowest rank and leftmost first. A heap keeps this O(n log n) for long fragments."""
        ids = [*map(self._byte_ids.get, fragment), None]
        merges = self._merges
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            rule, left = heapq.heappop(heap)
            right = next_pos[left]
            if merges.get((ids[left], ids[right])) is not rule:
                continue
            ids[left], ids[right] = rule[1], None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos, neighbour in ((prev_pos[left], left), (left, next_pos[left])):
                if rule := merges.get((ids[pos], ids[neighbour])):
                    heapq.heappush(heap, (rule, pos))
        return [token_id for token_id in ids if token_id is not None]

    def _word_starts(self, codes: np.ndarray, part_starts: np.ndarray) -> np.ndarray:
        """Return the start positions of the pre-tokenizer regex matches in each part.

        A match is a contraction, or a run of one character class with an optional leading space. The last
        whitespace character before a word is never in the same match as the preceding whitespace.
        """
        classes = self._classify(codes)
        is_part_start = np.zeros(len(codes) + 3, bool)
        is_part_start[part_starts] = True
        is_word_start = np.append(run_start_mask(classes), True)
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE)
            & (classes[1:] != _SPACE)
            & ~is_part_start[1 : len(codes)]
        )
        is_word_start[last_spaces] = True
        is_word_start[last_spaces + 1] = codes[last_spaces] != ord(" ")
        is_word_start[part_starts] = True
        apostrophes = np.flatnonzero((codes == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (codes.take(matches + offset, mode="clip") == ord(letter))
                    & ~is_part_start[matches + offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return np.flatnonzero(is_word_start)

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        """Classify code points, probing `tokenizers` once for each, as its Unicode version may differ from Python's."""
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        for code in np.unique(codes[self._classes.take(codes) == _UNSEEN]).tolist():
            probes = (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER))
            matches = (
                char_class
                for probe, char_class in probes
                if len(pre_tokenizer.pre_tokenize_str(probe + chr(code))) == 1
            )
            self._classes[code] = next(matches, _SPACE)
        return self._classes.take(codes)


@lru_cache(maxsize=2)
def _get_encoder(tokenizer: str) -> ByteBpe:
    return ByteBpe(tokenizer)


@lru_cache(maxsize=2)
def _build_decode_table(tokenizer: str) -> pa.BinaryArray:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    config = json.loads(tokenizer)
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    return pa.array(
        [
            _token_to_bytes(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 2)
        ],
        pa.binary(),
    )


def _decode(id_lists: pa.Array, decode_table: pa.BinaryArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decode_table) - 1
    offsets = sizes_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    ).astype(np.int32)
    tokens = pa.ListArray.from_arrays(
        offsets,
        decode_table.take(np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))),
    )
    return pa.array(
        [
            data.decode(errors="replace")
            for data in pc.binary_join(tokens, b"").to_pylist()
        ],
        pa.string(),
    )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "Only byte-level BPE with the standard word pattern and no further options is supported."
        )
