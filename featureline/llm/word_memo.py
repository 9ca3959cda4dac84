"""Word-level caching for tokenization.

Tokens never span certain boundaries, such as the start of a word. A corpus split at those boundaries is mostly
duplicates, so each worker caches the token ids of the words it has seen and looks them up for later texts.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featureline.llm.tasks import to_numpy, utf8_bytes

ID_LIST_TYPE = pa.list_(pa.int32())

_WORDS_PER_CALL = 8192


class CachedWordEncoder:
    """Encodes texts word by word, calling `encode_words` only for cache misses.

    `is_boundary(before, after)` flags the pairs of adjacent UTF-8 bytes between which a text can be split.
    When the cache exceeds `capacity` bytes, the newer half is evicted because frequent words tend to appear early.
    """

    def __init__(
        self,
        encode_words: Callable[[Sequence[str]], Iterable[Sequence[int]]],
        is_boundary: Callable[[np.ndarray, np.ndarray], np.ndarray],
        capacity: int = 40 << 20,
    ):
        self._encode_words = encode_words
        self._is_cut = is_boundary
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = utf8_bytes(texts)
        boundary_mask = np.zeros(len(data) + 1, bool)
        boundary_mask[1:-1] = self._is_cut(data[:-1], data[1:])
        boundary_mask[offsets] = True
        bounds = np.flatnonzero(boundary_mask)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(bounds, offsets)), ids.values
        )

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[to_numpy(match_indices.drop_null())] = np.flatnonzero(
            to_numpy(match_indices.is_valid())
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        new_ids = [
            pa.array(self._encode_words(batch), ID_LIST_TYPE)
            for batch in batched(to_numpy(new_words), _WORDS_PER_CALL)
        ]
        words = pa.concat_arrays([self._words, new_words])
        ids = pa.concat_arrays([self._ids, *new_ids])
        num_retained = (
            len(words)
            if words.nbytes + ids.nbytes <= self._capacity
            else len(self._words) // 2
        )
        self._words, self._ids = words[:num_retained], ids[:num_retained]
        return ids.take(cache_indices)
