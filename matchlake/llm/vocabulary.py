"""Tokenizer file loading and a per-worker cache of encoded text pieces."""

import json
import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def read_tokenizer(file_name: str, directory: str | None = None) -> str:
    """Return the JSON definition from a `tokenizers` file, with truncation and padding disabled.

    `directory` defaults to the TOKENIZER_DIR environment variable. The definition is serialised with the tasks, so
    executors don't need the file.
    """
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name),
        encoding="utf-8",
    ) as tokenizer_file:
        return json.dumps(
            json.load(tokenizer_file) | {"truncation": None, "padding": None}
        )


def split_into_pieces(
    data: np.ndarray, split_mask: np.ndarray, text_starts: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split concatenated texts before each marked byte; return the pieces and each text's first piece index."""
    split_mask[text_starts] = True
    offsets = np.flatnonzero(split_mask).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pieces, np.searchsorted(offsets, text_starts)


class PieceCache:
    """Token id cache for independently encoded text pieces. Calls `encode` only on a cache miss.

    Pieces and their token ids are stored in two Arrow arrays. When the cache exceeds `max_bytes`, the most recently
    added half is evicted, since pieces first seen late tend to be rare.
    """

    def __init__(
        self, encode: Callable[[bytes], Sequence[int]], max_bytes: int = 24 << 20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def concatenated_ids(
        self, pieces: pa.BinaryArray, piece_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text. Consecutive entries of `piece_offsets` delimit a text's pieces."""
        ids = self._look_up(pieces)
        while self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            retained_count = len(self._pieces) // 2
            self._pieces, self._ids = (
                self._pieces[:retained_count],
                self._ids[:retained_count],
            )
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _look_up(self, pieces: pa.BinaryArray) -> pa.ListArray:
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_pieces = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        new_ids = pa.array(
            [self._encode(piece) for piece in new_pieces.to_pylist()], self._ids.type
        )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, new_pieces]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices).take(dict_encoded.indices)
