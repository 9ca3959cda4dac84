"""Per-stage and end-to-end tests for the corpus pipeline, plus query plan checks for its operators."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from featureline.cli import build_parser
from featureline.errors import WriteConflictError
from featureline.llm.__main__ import JOBS
from featureline.llm.order_minhash import fingerprint_documents
from featureline.llm.pieces import (
    DEFAULT_MODEL,
    round_trip_pieces,
    resolve_tokenizer_path,
)
from featureline.llm.quality import keep_quality, quality_ledger
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_end_to_end(spark, tmp_path):
    # The token is a fake test value.
    secret_text = (
        generate_text(1, 100) + ' token = "9f2c41d07be85a36c1e04d7f92ab583e60cd17f4"'
    )
    small_source_rows = [
        (0, "too short"),
        (1, secret_text),
        (2, secret_text.replace(" ", "\n", 3)),
        *((n, generate_text(n, 100)) for n in range(3, 42)),
    ]
    rows = [(n, text, "en", "small", len(text)) for n, text in small_source_rows]
    rows += [(n, generate_text(n, 100), "en", "large", None) for n in range(100, 260)]
    make_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    small_source_ids = [row.doc_id for row in result if row.source == "small"]
    assert set(small_source_ids) == {1, *range(3, 42)} and len(small_source_ids) == 50
    assert (
        len({row.doc_id for row in result if row.source == "large"})
        == len(result) - 50
        == 150
    )
    redacted = next(row for row in result if row.doc_id == 1)
    text = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(DEFAULT_MODEL))
    ).decode(redacted.ids)
    assert text == generate_text(
        1, 100
    ) + ' token = "[SECRET]"' and redacted.n_chars == len(text)


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name
):
    rows = [
        (n, text, None, None, None)
        for n, text in with_edge_case_rows(
            [*EDGE_CASE_TEXTS, *LONG_TEXTS, generate_text(0, 99)]
        )
    ]
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    STAGES[name](spark, docs, "").write.parquet(str(tmp_path / name))
    result = spark.read.parquet(str(tmp_path / name))
    assert not result.isEmpty()
    assert name == "sentencepiece" or result.dtypes == docs.dtypes


def test_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, text_expr):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.withColumn("text", text_expr)

        return name, apply

    def run(second_expr):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", F.upper("text")), make_stage("second", second_expr)],
        )
        return [
            row.text
            for row in corpus_pipeline.run(
                spark, str(tmp_path), str(tmp_path / "work")
            ).collect()
        ]

    writer = make_df(spark, SCHEMA, [(1, "ab", "en", "web", 2)]).write.mode("append")
    writer.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(SparkRuntimeException, match="broken"):
        run(F.raise_error(F.lit("broken")).cast("string"))
    assert run(F.reverse("text")) == ["BA"] and started_stages == [
        "first",
        "second",
        "second",
    ]
    writer.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(WriteConflictError, match="other documents"):
        run(F.reverse("text"))


def test_empty_table(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("operator", "python_calls"),
    [
        (fingerprint_documents, 0),
        (quality_ledger, 1),
        (keep_quality, 1),
        (round_trip_pieces, 1),
    ],
)
def test_row_wise_operators_avoid_shuffles_and_duplicate_udf_calls(
    spark, small_dir, capsys, operator, python_calls
):
    operator(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("in_chunks(") == python_calls


def test_jobs_are_exposed_as_cli_subcommands():
    parser = build_parser({job.__name__: job for job in JOBS})
    assert (
        parser.parse_args(["source_mixture", "corpus", "--max-epochs", "4"]).max_epochs
        == 4
    )
    parser = build_parser({"run": corpus_pipeline.run})
    assert (
        parser.parse_args(["run", "corpus", "--work-dir", "stages"]).work_dir
        == "stages"
    )
