"""Convert raw documents to token ids for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes the session, the previous stage's output, and the input directory. Its output is written as
Parquet to the cluster's shared storage, so losing an executor only reruns tasks of the current stage.

Unless documented otherwise, every stage processes texts without truncation and preserves nulls, duplicate rows and
extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.cli import main
from featureline.errors import WriteConflictError
from featureline.llm.mixing import mix_sources
from featureline.llm.pieces import encode_pieces
from featureline.llm.quality import keep_quality
from featureline.llm.queries import documents
from featureline.llm.secret_examples import generate_synthetic_findings
from featureline.llm.secret_scan import redact_secrets, train_secret_forest
from featureline.llm.simhash import drop_near_duplicates
from featureline.scratch import scratch_folder
from featureline.sources.files import Folder, join_path

_INPUT_DIGEST = "input.digest"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including all null and empty texts."""
    return keep_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group. Duplicate rows are reduced to one copy."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`. All rows are kept, and null texts stay null."""
    redacted_df = redact_secrets(
        docs, train_secret_forest(generate_synthetic_findings(spark))
    )
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as a source, and copies keep the original id."""
    return mix_sources(docs, details=())


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `ids` and `n_tokens`. Null and empty texts produce no tokens."""
    return (
        encode_pieces(docs)
        .withColumn("n_tokens", F.size("ids").cast("bigint"))
        .drop("text")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", balance_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in the input directory.

    Each stage's output is published to `work_dir` under the stage name once complete, and a rerun resumes after
    the last completed stage. A work directory created from different input files is rejected.
    """
    folder = Folder(spark, work_dir or scratch_folder(spark, "corpus"))
    docs = documents(spark, sf_dir)
    if work_dir:
        _record_or_verify_input_digest(spark, folder, sf_dir)
    for stage_name, stage in STAGES:
        if not folder.exists(stage_name):
            staging_name = folder.draft_name()
            stage(spark, docs, sf_dir).write.parquet(
                join_path(folder.path, staging_name)
            )
            folder.publish(staging_name, stage_name)
        docs = spark.read.parquet(join_path(folder.path, stage_name))
    return docs


def _record_or_verify_input_digest(
    spark: SparkSession, folder: Folder, sf_dir: str
) -> None:
    """Record or verify a digest of the input paths, sizes and modification times. File contents are not read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(join_path(sf_dir, "documents.*"))
    )
    digest = str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )
    if not folder.exists(_INPUT_DIGEST):
        folder.publish_text(_INPUT_DIGEST, digest)
    elif folder.read_text(_INPUT_DIGEST) != digest:
        raise WriteConflictError(
            f"{folder.path} was begun on other documents than those now in {sf_dir}"
        )


if __name__ == "__main__":
    main(jobs={"run": run})
