"""Look up keys derived from texts in hash tables of any size.

Tables that fit on a worker are memory-mapped in full by each worker, so the texts are not shuffled. Larger tables
remain in storage: each chunk of text sends its distinct keys to the tasks that read the relevant shards and
receives only the matching entries. A hot key therefore costs one request per chunk. Both strategies return the
same results.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from featureline.llm.expressions import sanitize_text
from featureline.llm.hash_arrays import distinct_hashes
from featureline.llm.hash_tables import HashTable, shard_numbers
from featureline.llm.tasks import iter_chunks, map_texts, ship_package, to_numpy
from featureline.scratch import materialize

# Returns a table's row of sums for each key, with zeros for missing keys.
LookUp = Callable[[np.ndarray], np.ndarray]
type TextFunction[Result] = Callable[[pa.Array, Sequence[LookUp]], Result]

MAX_MAPPED_SETTING = "spark.featureline.maxMappedTableBytes"

_DEFAULT_MAX_MAPPED_BYTES = 32 << 30
# Keys are deduplicated within a chunk before being sent or looked up, so larger chunks are more efficient.
_CHUNK_BYTES = 8 << 20
# The entries fetched for a chunk are about 20 times the size of its text.
_SHUFFLED_CHUNK_BYTES = 4 << 20
_ROW_BYTES = 16


@dataclass(frozen=True)
class Lookups:
    """Lookup `tables` and a function that returns, for each table, the keys needed by a chunk of texts."""

    tables: Sequence[HashTable]
    keys_of: Callable[[pa.Array], Sequence[np.ndarray]]

    def map_chunks(
        self,
        docs: DataFrame,
        text_col: str,
        func: TextFunction[pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each chunk of texts, passing one `LookUp` per table, and return the resulting rows."""
        texts = docs.select(sanitize_text(text_col).alias("text"))
        if not self._map_on_workers(docs.sparkSession):
            return self._with_excerpts(
                _with_row_id(texts),
                lambda rows, look_ups: func(rows["text"], look_ups),
                schema,
            )

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                    yield func(chunk, self._mapped)

        return texts.mapInArrow(process_batches, schema)

    def with_column(
        self,
        docs: DataFrame,
        name: str,
        text_col: str,
        func: TextFunction[pa.Array],
        return_type: str,
    ) -> DataFrame:
        """Add column `name` by applying `func` to the texts. Other columns never leave the JVM."""
        if self._map_on_workers(docs.sparkSession):
            values = map_texts(
                text_col,
                lambda chunk: func(chunk, self._mapped),
                return_type,
                _CHUNK_BYTES,
            )
            return docs.withColumn(name, values)

        def compute_values(
            rows: pa.RecordBatch, look_ups: Sequence[LookUp]
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {"number": rows["number"], "value": func(rows["text"], look_ups)}
            )

        rows = _with_row_id(docs.select(F.struct("*").alias("row")))
        texts = rows.select(
            "number", sanitize_text(F.col(f"row.{text_col}")).alias("text")
        )
        joined = rows.join(
            self._with_excerpts(
                texts, compute_values, f"number bigint, value {return_type}"
            ),
            "number",
        )
        return joined.select(
            F.col("row").withField(name, F.col("value")).alias("row")
        ).select("row.*")

    @property
    def _mapped(self) -> list[LookUp]:
        return [table.look_up for table in self.tables]

    def _map_on_workers(self, spark: SparkSession) -> bool:
        """Ship the package to workers, plus the tables if they fit the size limit. Return whether they fit."""
        ship_package(spark)
        max_bytes = int(
            spark.conf.get(MAX_MAPPED_SETTING, str(_DEFAULT_MAX_MAPPED_BYTES))
        )
        if sum(table.size for table in self.tables) > max_bytes:
            return False
        for table in self.tables:
            table.distribute(spark)
        return True

    def _with_excerpts(
        self,
        texts: DataFrame,
        func: Callable[[pa.RecordBatch, Sequence[LookUp]], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to chunks of the materialized `texts`, fetching table entries through a shuffle.

        Rows are hashed into chunks by row ID (`number`), so duplicate texts do not cause skew.
        """

        def process_chunk(rows: pa.Table, responses: pa.Table) -> pa.Table:
            look_ups = [
                _build_partial_lookup(responses.filter(pc.field("table") == i), t.width)
                for i, t in enumerate(self.tables)
            ]
            return pa.table(func(pa.concat_batches(rows.to_batches()), look_ups))

        total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        chunk_id = F.pmod(
            F.xxhash64("number"), F.lit(total_bytes // _SHUFFLED_CHUNK_BYTES + 1)
        )
        by_chunk = texts.withColumn("chunk", chunk_id).groupBy("chunk")
        responses = self._answers(self._requests(by_chunk))
        return by_chunk.cogroup(responses.groupBy("chunk")).applyInArrow(
            process_chunk, schema
        )

    def _requests(self, by_chunk: GroupedData) -> DataFrame:
        """Return the distinct keys each chunk needs from each table, along with their shard IDs."""

        def build_requests(rows: pa.Table) -> pa.Table:
            requests = []
            for table_id, (keys, _) in enumerate(
                map(distinct_hashes, self.keys_of(rows["text"].combine_chunks()))
            ):
                id_columns = {
                    "chunk": pa.repeat(rows["chunk"][0], len(keys)),
                    "table": pa.repeat(table_id, len(keys)),
                }
                shard_ids = shard_numbers(keys, len(self.tables[table_id].files))
                requests.append(
                    pa.table(
                        id_columns | {"shard": shard_ids, "key": keys.view(np.int64)}
                    )
                )
            return pa.concat_tables(requests)

        return by_chunk.applyInArrow(
            build_requests, "chunk bigint, table bigint, shard bigint, key bigint"
        )

    def _answers(self, requests: DataFrame) -> DataFrame:
        """Return `sums` for the requested keys that exist, reading each shard once and streaming its requests."""

        def probe_shard(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            table = self.tables[group_key[0].as_py()]
            shard_id = group_key[1].as_py()
            if not table.files[shard_id]:
                return
            shard = table.read_shard(shard_id)
            for batch in batches:
                sums = shard.look_up(to_numpy(batch["key"]).view(np.uint64))
                sums_column = pa.FixedSizeListArray.from_arrays(
                    sums.ravel(), table.width
                ).cast(pa.list_(pa.float64()))
                yield batch.drop_columns("shard").append_column(
                    "sums", sums_column
                ).filter(sums.any(axis=1))

        schema = "chunk bigint, table bigint, key bigint, sums array<double>"
        return requests.groupBy("table", "shard").applyInArrow(probe_shard, schema)


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique row ID as `number`, and materialize the result so the IDs are stable across task retries."""
    return materialize(df.withColumn("number", F.monotonically_increasing_id()))


def _build_partial_lookup(responses: pa.Table, width: int) -> LookUp:
    known_keys = responses["key"].combine_chunks()
    sums = np.append(
        to_numpy(responses["sums"].combine_chunks().flatten()), np.zeros(width)
    ).reshape(-1, width)
    return lambda keys: sums.take(
        to_numpy(
            pc.index_in(keys.view(np.int64), known_keys).fill_null(len(known_keys))
        ),
        axis=0,
    )
