"""SentencePiece encoding and decoding of text columns for byte-pair encoding (BPE) models.

Token IDs and decoded texts match those of the sentencepiece library, which is used here only to read the model
file. No shuffle is needed: each task splits its texts into words and runs `PrefixTableEncoder` on uncached words.
"""

import os
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from featureline.llm.prefix_table import PrefixTableEncoder
from featureline.llm.tasks import map_chunks, map_texts, to_numpy
from featureline.llm.word_memo import CachedWordEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK, _REPLACEMENT = "▁", "�"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# Probe text whose encoding changes if the model normalizes text, trims whitespace or drops unknown characters.
_PROBE_TEXT = "  Two  words\tﬁ Ａ é 12345\n\U0010fffd "


def resolve_tokenizer_path(name: str) -> Path:
    """Return the path to a tokenizer file, resolving bare file names against `TOKENIZER_DIR`."""
    return (
        Path(name)
        if os.path.dirname(name)
        else Path(os.environ.get("TOKENIZER_DIR", ""), name)
    )


def encode_pieces(
    docs: DataFrame, model_file: str = DEFAULT_MODEL, text_col: str = "text"
) -> DataFrame:
    """Add an `ids` column with the token IDs of each full text, without BOS or EOS tokens.

    A null or empty text produces no IDs, and equal-rank merges are applied leftmost first. Duplicate rows are
    preserved, empty input produces empty output, and an existing `ids` column is overwritten. Raises ValueError if
    the model normalizes text, lacks byte fallback or is not a BPE model.
    """
    model = _load_validated_model(model_file)
    return docs.withColumn(
        "ids",
        map_texts(
            text_col, lambda texts: _get_codec(model).encode(texts), "array<int>"
        ),
    )


def decode_pieces(
    df: DataFrame, model_file: str = DEFAULT_MODEL, ids_col: str = "ids"
) -> DataFrame:
    """Add a `decoded` column with the text decoded from each row's token IDs.

    A null or empty array decodes to an empty string, and control tokens produce no output. Null or out-of-range IDs
    decode as the unknown piece. Each byte piece that is not part of a valid character decodes to U+FFFD.
    """
    model = _load_validated_model(model_file)
    ids = F.coalesce(F.col(ids_col).try_cast("array<int>"), F.array())
    return df.withColumn(
        "decoded",
        map_chunks(ids, lambda id_lists: _get_codec(model).decode(id_lists), "string"),
    )


def round_trip_pieces(
    docs: DataFrame, model_file: str = DEFAULT_MODEL, text_col: str = "text"
) -> DataFrame:
    """Combine `encode_pieces` and `decode_pieces` in a single Python pass to inspect the text a model would receive."""
    model = _load_validated_model(model_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_codec(model).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_codec(model).decode(ids)], ["ids", "decoded"]
        )

    round_tripped = docs.withColumn(
        "ids", map_texts(text_col, encode_and_decode, "ids array<int>, decoded string")
    )
    return round_tripped.withColumns(
        {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
    )


class _Codec:
    """Encodes and decodes Arrow arrays with one model. Pieces are stored with space markers replaced by spaces."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._unknown = processor.unk_id()
        piece_ids, byte_ids, surfaces = {}, {}, []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                piece_ids[piece] = token_id
        ranks = {
            piece: -processor.get_score(token_id)
            for piece, token_id in piece_ids.items()
        }
        if len(byte_ids) < 256 or not all(rank.is_integer() for rank in ranks.values()):
            raise ValueError(
                "only SentencePiece models of the merge type with byte fallback are supported"
            )

        # The first piece of a text is decoded without the dummy prefix space added during encoding.
        initial_surfaces = list(surfaces)
        for piece, token_id in piece_ids.items():
            initial_surfaces[token_id] = piece.removeprefix(" ").encode()
        self._surfaces = pa.array(
            [*surfaces, *initial_surfaces, _REPLACEMENT.encode()], pa.binary()
        )
        self._is_visible = np.array([bool(surface) for surface in surfaces])
        self._trailing_bytes = [byte_ids[byte] for byte in range(0x80, 0xC0)]

        # It is safe to split between two bytes that are never adjacent in a piece, unless they belong to one character.
        can_join = np.zeros((256, 256), bool)
        can_join[:, 0x80:0xC0] = True
        can_join[
            tuple(
                zip(*{pair for piece in piece_ids for pair in pairwise(piece.encode())})
            )
        ] = True
        is_boundary = ~can_join.ravel()
        encoder = PrefixTableEncoder(
            piece_ids, ranks, [byte_ids[byte] for byte in range(256)]
        )
        self._memo = CachedWordEncoder(
            lambda words: list(map(encoder.encode, words)),
            lambda prev_byte, next_byte: is_boundary[
                prev_byte.astype(np.uint16) << 8 | next_byte
            ],
        )

        # User-defined symbols have rank 0 and are matched whole instead of being merged.
        probe = _PROBE_TEXT + "".join(
            piece for piece, rank in ranks.items() if rank == 0
        )
        if self.encode(pa.array([probe])).to_pylist() != [processor.encode(probe)]:
            raise ValueError(
                "SentencePiece models that normalize text or define symbols are not supported"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        return self._memo.encode(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._is_visible)
        offsets = to_numpy(id_lists.offsets) - id_lists.offsets[0].as_py()
        ids = to_numpy(id_lists.flatten().fill_null(self._unknown))
        ids = np.where((ids < 0) | (ids >= vocab_size), self._unknown, ids)
        is_visible = self._is_visible[ids]
        visible_positions = np.append(np.flatnonzero(is_visible), len(ids))
        after_control = np.flatnonzero(~is_visible[:-1]) + 1
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        # Control tokens produce no output, but a multi-byte character cannot span one.
        ids[after_control[np.isin(ids[after_control], self._trailing_bytes)]] = (
            2 * vocab_size
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in to_numpy(texts)
            )
            return pa.array([_ESCAPED_BYTE.sub(_REPLACEMENT, text) for text in escaped])


@lru_cache(maxsize=2)
def _get_codec(model: bytes) -> _Codec:
    return _Codec(model)


def _load_validated_model(model_file: str) -> bytes:
    """Return the model file's bytes, building its codec first so an unsupported model fails before any task starts."""
    model = resolve_tokenizer_path(model_file).read_bytes()
    _get_codec(model)
    return model
