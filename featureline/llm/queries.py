"""Jobs that apply each operator to the full `documents` or `pages` table in a data directory.

Long values such as token id arrays are reported as digests, so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.kneser_ney import score_texts, train_kneser_ney
from featureline.llm.mixing import MAX_EPOCHS, TARGET_ENTROPY, mix_sources
from featureline.llm.order_minhash import as_hex, fingerprint_documents
from featureline.llm.pieces import DEFAULT_MODEL, round_trip_pieces
from featureline.llm.pii import PATTERN_KINDS, find_personal_data, train_span_model
from featureline.llm.pii_examples import generate_synthetic_lines
from featureline.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    POLICIES,
    apply_policy,
    fails_policy,
    quality_ledger,
    rule_ablations,
)
from featureline.llm.secret_examples import generate_synthetic_findings
from featureline.llm.secret_scan import scan_secrets, train_secret_forest
from featureline.llm.simhash import near_duplicate_groups
from featureline.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from featureline.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from featureline.scratch import scratch_folder
from featureline.sources.tables import open_table, repartition_if_few_files

# Default (action, host, path) rules, used when no rules table is given.
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `documents` table, repartitioning it across all cores if it is a single small file."""
    return repartition_if_few_files(
        open_table(spark, data_dir, "documents", {}), data_dir, "documents"
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str = DEFAULT_MODEL
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return round_trip_pieces(documents(spark, data_dir), model_file).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Order MinHash fingerprint in hex."""
    return fingerprint_documents(documents(spark, data_dir)).select(
        "doc_id", as_hex("signature").alias("fingerprint")
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    policy: int = CURRENT_POLICY.version,
) -> DataFrame:
    """Write the quality ledger for all documents to a new directory and apply the given policy version to it.

    For a document rejected by a single rule, `decided_docs` counts the documents that removing the rule would recover.
    """
    ledger_dir = ledger_dir or scratch_folder(spark, "quality-ledger")
    quality_ledger(documents(spark, data_dir)).write.parquet(ledger_dir)
    ledger = spark.read.parquet(ledger_dir)
    rule_counts = rule_ablations(ledger, POLICIES[policy]).selectExpr(
        "rule AS reasons", "decided_docs"
    )
    verdicts = apply_policy(ledger, POLICIES[policy]).withColumn(
        "base_failed", fails_policy(BASE_POLICY)
    )
    verdicts = verdicts.join(F.broadcast(rule_counts), "reasons", "left")
    lead_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts.select(*lead_cols, *verdicts.drop(*lead_cols).columns)


def quality_ablations(
    spark: SparkSession, ledger_dir: str, policy: int = CURRENT_POLICY.version
) -> DataFrame:
    """Compute per-rule ablations for the given policy version from a stored quality ledger."""
    return rule_ablations(spark.read.parquet(ledger_dir), POLICIES[policy])


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    budget: int | None = None,
) -> DataFrame:
    """Sample documents into a source mixture, returning one row per sample with its epoch and position."""
    mixture = mix_sources(
        documents(spark, data_dir), target_entropy, max_epochs, budget
    )
    return mixture.select(
        "doc_id", "source", "n_tokens", "epoch", "weight", "quota", "position"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on six of seven folds and score all documents, including the held-out fold."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = train_kneser_ney(docs.filter(~F.col("held_out")), model_dir)
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    base_score = F.col("unigram_score").alias("base_score")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        base_score,
        "score",
        "perplexity",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    token_dir: str | None = None,
    tokenizer: str = DEFAULT_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, token count and token id checksum."""
    token_dir = token_dir or scratch_folder(spark, "token-files")
    write_token_files(documents(spark, data_dir), token_dir, end_id, tokenizer)
    tokenized = read_token_files(spark, token_dir, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Allow or block each page by URL, using a Parquet table of (action, host, path) rules."""
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else create_rule_table(spark, URL_RULES)
    )
    return apply_url_rules(open_table(spark, data_dir, "pages", {}), rules)


def secret_findings(
    spark: SparkSession, data_dir: str, findings_path: str | None = None
) -> DataFrame:
    """Detect credentials in each document with a random forest trained on a Parquet table of labelled findings."""
    labelled = (
        spark.read.parquet(findings_path)
        if findings_path
        else generate_synthetic_findings(spark)
    )
    return scan_secrets(
        documents(spark, data_dir), train_secret_forest(labelled)
    ).select(
        "doc_id",
        F.col("n_candidates").cast("bigint"),
        F.size("secrets").cast("bigint").alias("n_secrets"),
        _format_spans("secrets", "start", "end").alias("spans"),
        F.array_max("secrets.score").alias("top_score"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, examples_path: str | None = None
) -> DataFrame:
    """Detect PII spans in each document with a model trained on a Parquet table of annotated texts."""
    examples = (
        spark.read.parquet(examples_path)
        if examples_path
        else generate_synthetic_lines(spark)
    )
    kinds = F.col("pattern_spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k)))
        .cast("bigint")
        .alias(f"n_{k}")
        for k in PATTERN_KINDS
    ]
    return find_personal_data(
        documents(spark, data_dir), train_span_model(examples)
    ).select(
        "doc_id",
        *counts,
        F.sha2(_format_spans("pattern_spans", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
    )


def _format_spans(spans_col: str, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans_col, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        ),
        ",",
    )
