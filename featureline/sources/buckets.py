"""Hash bucketing for static lookup tables, so that repeated lookups scan only the partitions for their keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.scratch import materialize, scratch_folder

ROWS_PER_BUCKET = 1_000_000

_BUCKET = "key_bucket"


class KeyBuckets:
    """A copy of `rows` in the shared scratch directory, partitioned by a hash of `keys`."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark, rows = rows.sparkSession, materialize(rows)
        typed_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
        self._bucket = F.pmod(
            F.xxhash64(*typed_keys), F.lit(rows.count() // ROWS_PER_BUCKET + 1)
        )
        bucketed_df = rows.withColumn(_BUCKET, self._bucket)
        path = scratch_folder(spark, "buckets")
        bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        self._stored = spark.read.schema(bucketed_df.schema).parquet(path)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows from the buckets that the keys in `keys_df` hash to."""
        bucket_ids = [
            bucket for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        ]
        return self._stored.filter(F.col(_BUCKET).isin(bucket_ids)).drop(_BUCKET)
