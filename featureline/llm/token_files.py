"""Token files for training: token ids concatenated in document id order, with Elias-Fano encoded boundaries.

A folder contains `manifest.json` and three files per shard. Each shard covers a range of document ids:

- `.ids`: the documents' concatenated token ids, as little-endian unsigned integers of 2 or 4 bytes;
- `.bounds`: each document's start offset plus the final end offset, using about 12 bits per document;
- `.docs`: the document ids, encoded the same way. Documents with a null id sort first and have no entry.

Texts are tokenized map-side, so only packed token ids are shuffled. Each task attempt writes to a unique file name.
The manifest is written last and lists only completed shards, so the write is atomic for readers.
"""

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featureline.errors import NotFoundError, WriteConflictError
from featureline.functions.arrays import named_struct
from featureline.llm.elias_fano import EliasFano
from featureline.llm.expressions import sanitize_text
from featureline.llm.pieces import resolve_tokenizer_path
from featureline.llm.ranges import compute_balanced_ranges
from featureline.llm.tasks import chunk_bounds, map_texts, ship_package, to_numpy
from featureline.llm.word_memo import CachedWordEncoder
from featureline.sources.files import Folder, join_path
from featureline.sources.tables import to_ddl, create_small_dataframe

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MANIFEST = "manifest.json"
# Use larger chunks because each one scans the word cache, which accounts for much of the runtime.
_CHUNK_BYTES = 6 << 20
_SHARD_METADATA_TYPES = {"name": "string", "docs": "bigint", "tokens": "bigint"}
# Covers every kind of boundary that `_is_word_boundary` detects.
_PROBE_TEXT = (
    "It's one, two.Three  ﬁve e\u0301 \u0301x ?.\n\nΣΟΣ 12.5,\tend...\n  (a)\u00a0 b \n"
)


@dataclass(frozen=True)
class TokenShard:
    """Reader for the shard at global token offset `start`. Data loaders can use it without Spark."""

    uri: str
    docs: int
    start: int
    id_bytes: int

    @cached_property
    def bounds(self) -> EliasFano:
        return EliasFano.from_bytes(self._read("bounds"))

    @cached_property
    def doc_ids(self) -> pa.Array:
        non_null_ids = EliasFano.from_bytes(self._read("docs"))
        return pa.concat_arrays(
            [
                pa.nulls(self.docs - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids[np.arange(len(non_null_ids))]),
            ]
        )

    def ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of documents in `[start_doc, end_doc)`, using two offset lookups and one read."""
        start_byte, end_byte = (
            self.bounds[[start_doc, end_doc]] * self.id_bytes
        ).tolist()
        return np.frombuffer(
            self._read("ids", start_byte, end_byte - start_byte), f"<u{self.id_bytes}"
        )

    def _read(self, extension: str, offset: int = 0, size: int | None = None) -> bytes:
        fs, path = FileSystem.from_uri(f"{self.uri}.{extension}")
        with fs.open_input_file(path) as file:
            return file.read_at(file.size() if size is None else size, offset)


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    end_id: int | None,
    tokenizer: str = DEFAULT_TOKENIZER,
    shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text using a `tokenizers` definition file, append `end_id`, and write the token files.

    Writes about `shards` shards; the default scales with the row count. A null or empty text produces only `end_id`.
    Null document ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved.
    Texts are never truncated, other columns are not read, and empty input produces a manifest with no shards.
    Raises `WriteConflictError` if the folder already has a manifest.
    """
    folder = Folder(docs.sparkSession, token_dir)
    if folder.exists(_MANIFEST):
        raise WriteConflictError(f"{token_dir} already holds token files")
    definition = resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(end_id or 0, *Tokenizer.from_str(definition).get_vocab().values())
        < 2**16
        else 4
    )

    doc_id = F.col(id_col).cast("bigint")
    sort_key = named_struct(id=doc_id, digest=F.xxhash64(sanitize_text(text_col)))
    # Row id hashes have the same distribution as text digests, so range bounds are computed without reading the texts.
    ranges = compute_balanced_ranges(
        docs,
        named_struct(id=doc_id, digest=F.xxhash64(F.monotonically_increasing_id())),
        shards,
    )
    encode_fn = partial(
        _encode_and_pack, definition=definition, end_id=end_id, id_bytes=id_bytes
    )
    packed_ids = map_texts(text_col, encode_fn, "binary", _CHUNK_BYTES)
    folder.create()
    shard_metadata = (
        ranges.number(
            docs.select(sort_key.alias("place"), packed_ids.alias("ids")),
            "shard",
            F.col("place"),
        )
        .repartitionById(ranges.count, "shard")
        .sortWithinPartitions("place")
        .select("shard", "place.id", "ids")
        .mapInArrow(
            partial(_write_shard, folder=folder.uri, id_bytes=id_bytes),
            to_ddl(_SHARD_METADATA_TYPES),
        )
        .collect()
    )
    manifest = {
        "id_bytes": id_bytes,
        "end_id": end_id,
        "shards": [shard.asDict() for shard in sorted(shard_metadata)],
    }
    folder.publish_text(_MANIFEST, json.dumps(manifest))


def list_token_shards(spark: SparkSession, token_dir: str) -> list[TokenShard]:
    """Return the shards listed in the manifest of `token_dir`, in order."""
    folder = Folder(spark, token_dir)
    if not folder.exists(_MANIFEST):
        raise NotFoundError(f"{token_dir} holds no finished token files")
    manifest = json.loads(folder.read_text(_MANIFEST))
    uri = folder.uri
    shards = []
    start = 0
    for shard in manifest["shards"]:
        shards.append(
            TokenShard(
                join_path(uri, shard["name"]),
                shard["docs"],
                start,
                manifest["id_bytes"],
            )
        )
        start += shard["tokens"]
    return shards


def read_token_files(
    spark: SparkSession, token_dir: str, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`, using one task per shard.

    `ids` is an array, or a binary value of little-endian 32-bit integers if `packed` is true.
    """
    ship_package(spark)
    shard_rows = [
        (i, s.uri, s.docs, s.start, s.id_bytes)
        for i, s in enumerate(list_token_shards(spark, token_dir))
    ]
    types = {
        "number": "int",
        "uri": "string",
        "docs": "bigint",
        "start": "bigint",
        "id_bytes": "int",
    }
    shards_df = (
        create_small_dataframe(spark, shard_rows, types)
        .repartitionById(max(len(shard_rows), 1), "number")
        .drop("number")
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return shards_df.mapInArrow(partial(_read_shards, packed=packed), schema)


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> CachedWordEncoder:
    """Return a per-word encoder if it matches the tokenizer on a probe text, otherwise a whole-text encoder."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Iterable[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]

    word_encoder = CachedWordEncoder(encode, _is_word_boundary)
    probe = " a ".join(
        [
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    if tokenizer.pre_tokenizer is not None and word_encoder.encode(
        pa.array([probe])
    ).to_pylist() == encode([probe]):
        return word_encoder
    return CachedWordEncoder(
        encode, lambda before, after: np.zeros(len(after), bool), capacity=0
    )


def _is_word_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Flag safe split points before a space or line feed, and between a letter and `.` or `,`."""
    ends_word = (before > 0x20) & (before < 0x7F)
    # A space followed by a visible character starts a token regardless of what precedes it.
    begins_word = np.append((after[1:] > 0x20) & (after[1:] < 0x7F), False)[
        : len(after)
    ]
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    return (
        ((after == ord(" ")) & (ends_word | begins_word))
        | ((after == ord("\n")) & ends_word)
        | (((after == ord(".")) | (after == ord(","))) & is_letter)
    )


def _encode_and_pack(
    texts: pa.Array, definition: str, end_id: int | None, id_bytes: int
) -> pa.Array:
    id_lists = _get_encoder(definition).encode(texts)
    ids = to_numpy(id_lists.values).astype(f"<u{id_bytes}")
    offsets = to_numpy(id_lists.offsets)
    if end_id is not None:
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
    return _as_binary(ids, offsets)


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"{first_batch['shard'][0].as_py():08}-{uuid.uuid4().hex}"
    fs, path = FileSystem.from_uri(join_path(folder, name))
    doc_ids, lengths = [], [np.zeros(1, np.int64)]
    with fs.open_output_stream(f"{path}.ids") as stream:
        for batch in chain([first_batch], batches):
            stream.write(b"".join(to_numpy(batch["ids"])))
            doc_ids.append(to_numpy(batch["id"].drop_null()).copy())
            lengths.append(to_numpy(pc.binary_length(batch["ids"])) // id_bytes)
    bounds = np.cumsum(np.concatenate(lengths))
    for extension, values in {
        "bounds": bounds,
        "docs": np.concatenate(doc_ids),
    }.items():
        with fs.open_output_stream(f"{path}.{extension}") as stream:
            stream.write(EliasFano.encode(values).to_bytes())
    yield pa.record_batch(
        {"name": [name], "docs": [len(bounds) - 1], "tokens": [int(bounds[-1])]}
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    for shard in (TokenShard(**row) for batch in batches for row in batch.to_pylist()):
        bounds = shard.bounds[np.arange(shard.docs + 1)]
        for start, end in chunk_bounds(np.diff(bounds) * 4):
            ids = shard.ids(start, end).astype("<i4")
            offsets = bounds[start : end + 1] - bounds[start]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[start:end],
                    "start": shard.start + bounds[start:end],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        _as_binary(ids, offsets)
                        if packed
                        else pa.ListArray.from_arrays(offsets, ids)
                    ),
                }
            )
