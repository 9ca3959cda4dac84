"""Utilities for running this package's Arrow and NumPy code in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import featureline
from featureline.llm.expressions import sanitize_text
from featureline.scratch import scratch_folder
from featureline.sources.files import Folder, join_path

ArrowFunction = Callable[[pa.Array], pa.Array]

# Bytes of text a task processes at a time. Intermediate arrays can be up to 40x this size.
CHUNK_BYTES = 2 << 20

_ARCHIVE = "featureline.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the Python workers so they can import it and cache models across tasks."""
    sc = spark.sparkContext
    package_dir = Path(featureline.__file__).parent
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = Folder(spark, scratch_folder(spark, "code"))
    folder.publish_bytes(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(join_path(folder.uri, _ARCHIVE))


def map_chunks(
    values: Column,
    function: ArrowFunction,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` to a column of strings or arrays, in chunks of about `chunk_bytes`."""
    ship_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_chunks(batch, chunk_bytes))

    return apply_in_chunks(values)


def map_texts(
    text: Column | str,
    function: ArrowFunction,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `map_chunks` to a sanitized text column, so `function` never receives nulls."""
    return map_chunks(sanitize_text(text), function, return_type, chunk_bytes)


def iter_chunks(values: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes`. Individual values are never split."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
        .astype(np.int64)
    )
    for start, end in chunk_bounds(
        sizes * (values.type.value_type.byte_width if is_list else 1), chunk_bytes
    ):
        yield values[start:end]
        # Arrow would otherwise retain the chunk's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def chunk_bounds(
    sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the (start, end) index range of each chunk, given the item sizes in bytes."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert a flat Arrow array to NumPy. Strings become Python objects."""
    return values.to_numpy(zero_copy_only=False)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Parts:
    """Dictionary-encoded words or lines, in order. `owners` indexes the source texts and `codes` indexes `distinct`."""

    texts: int
    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def words(cls, texts: pa.Array) -> "Parts":
        return cls._without_blanks(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Parts":
        return cls._without_blanks(pc.split_pattern(texts, "\n"))

    @classmethod
    def _without_blanks(cls, lists: pa.ListArray) -> "Parts":
        encoded = lists.flatten().dictionary_encode()
        codes = to_numpy(encoded.indices)
        non_blank = (
            to_numpy(pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)))
            > 0
        )[codes]
        return cls(
            len(lists),
            to_numpy(pc.list_parent_indices(lists))[non_blank],
            codes[non_blank],
            encoded.dictionary,
        )

    def count(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the parts in each text, or sum their integer `weights` if given."""
        return np.bincount(self.owners, weights, self.texts).astype(np.int64)

    def total(self, function: Callable[..., pa.Array], *args: str) -> np.ndarray:
        """Sum an Arrow function over each text's parts, evaluating it once per distinct part."""
        return self.count(to_numpy(function(self.distinct, *args))[self.codes])
