"""Synthetic labelled findings to bootstrap training for teams that have not yet triaged their own.

Each value is generated from a hash of the row number and inserted into a line template. The lines then go through
the scanner's candidate extraction, so the forest sees findings in the same form at training and inference time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.secret_features import DICTIONARY
from featureline.llm.secret_scan import extract_candidate_findings

# SQL for synthetic values. `hex`, `digits`, `base64` and `alnum` are random strings; `a`, `b` and `c` are random words.
_HASHES = [
    "left(hex, 32)",
    "left(hex, 40)",
    "left(hex, 64)",
    "upper(left(hex, 32))",
    "upper(left(hex, 40))",
]
_RANDOM_TOKENS = [
    "left(alnum, 20 + size)",
    "left(base64, 40)",
    "concat(left(base64, 43), '=')",
]
_PROVIDER_TOKENS = [
    "concat('AKIA', upper(left(alnum, 16)))",
    "concat('AIza', left(alnum, 35))",
    "concat('ghp_', left(alnum, 36))",
    "concat('hf_', left(regexp_replace(alnum, '[0-9]', ''), 34))",
    "concat('sk_live_', left(alnum, 24))",
    "concat('xoxb-', left(digits, 12), '-', left(alnum, 24))",
    "concat('eyJ', left(alnum, 30), '.eyJ', right(alnum, 40), '.', substr(alnum, 20, 43))",
    "concat('-----BEGIN PRIVATE KEY-----\\n', base64, '\\n-----END PRIVATE KEY-----')",
]
_PASSWORDS = [
    "concat(left(alnum, 7 + size % 8), left(digits, 1))",
    "concat(left(alnum, 5), '!', left(digits, 2), right(alnum, 4))",
    "concat(left(alnum, 3), substr('&,;', 1 + size % 3, 1), left(digits, 2), right(alnum, 4))",
    "concat(initcap(letters), left(digits, 1 + size % 4), '#')",
    "concat(letters, left(digits, 1 + size % 4))",
]
_PLACEHOLDERS = [
    "concat('your_', a, '_', b, '_here')",
    "upper(concat('insert_', a, '_', b))",
    "concat('<', a, '-', b, '>')",
    "concat('[', upper(a), ']')",
    "concat('$', '{', upper(a), '_', upper(b), '}')",
    "concat(a, '.', b, '_', c)",
    "concat('get', initcap(a), initcap(b), '()')",
    "concat(a, b)",
    "initcap(letters)",
    "repeat('x', 8 + size)",
    "repeat('*', 8 + size)",
    "repeat('0', 8 + size)",
]
_IDENTIFIERS = [
    "concat(a, initcap(b), initcap(c), 'V', size)",
    "concat(a, '_', b, '_', c, '_', size)",
    "upper(concat(a, '_', b, '_', c, '_', size))",
    "concat('/', a, '/v', size, '/', b, '/', c)",
    "concat(letters, '-', a, '-20', left(digits, 2), '-', b)",
    "concat(letters, '.', size, '@', a, '.example')",
    "concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), substr(hex, 17, 4), right(hex, 12))",
    "concat_ws('-', left(digits, 4), substr(digits, 5, 4), substr(digits, 9, 4), right(digits, 4))",
    "left(digits, 16 + size % 8)",
    "letters",
    "initcap(letters)",
]
_WORDS = [
    "a",
    "letters",
    "initcap(a)",
    "upper(a)",
    "left(letters, 1 + size % 5)",
    "concat(a, '-', b)",
    "string(size)",
]
_PREFIXED_IDENTIFIERS = [
    "concat('hf_', a, '_', letters)",
    "concat('npm_', a)",
    "concat('sk-', letters)",
    "upper(concat('asia', left(letters, 1 + size % 4)))",
]

# Line templates, where {} is replaced with the value.
_CREDENTIAL_LINES = [
    'token = "{}"',
    "API_KEY={}",
    "export AWS_SECRET_ACCESS_KEY={}",
    '"client_secret": "{}",',
    "password: {}",
    "DB_PASSWORD = '{}'",
    'authToken: "{}"',
    "SECRET_KEY = '{}'",
    "Password={};Database=main",
    "postgres://admin:{}@db.example.com/main",
    "https://api.example.com/items?access_token={}&page=2",
]
_PROSE_LINES = ["Authorization: Bearer {}", "the api key is {}", "my token {}"]
_PASSWORD_LINES = ["my password is {}", "with the password {}.", 'set_password("{}")']
_CHECKSUM_LINES = [
    "commit {}",
    "sha256: {}",
    'checksum = "{}"',
    '"etag": "{}",',
    "request_id={}",
    "md5 {}",
    'PUBLIC_HASH = "{}"',
    "https://cdn.example.com/files/{}",
    "data:image/png;base64,{}",
]
_PLAIN_LINES = ["{}", "see {} for more", 'name = "{}"', "note: {}", "value={}"]
_DUMMY_CREDENTIAL_LINES = [
    'token = "{}"  # dummy value',
    "API_KEY={} (example)",
    'password = "{}" // fake',
]

_CODE_PATHS = [
    "",
    "web",
    "crawl/page.html",
    "src/client.py",
    ".env",
    "deploy/config.yaml",
]
_SAMPLE_PATHS = [
    "tests/test_client.py",
    "docs/setup.md",
    "examples/demo.js",
    "package.lock",
]
_ALL_PATHS = _CODE_PATHS + _SAMPLE_PATHS

# Each family is (is_secret label, value expressions, line templates, file paths).
_EXAMPLE_FAMILIES = [
    (True, _HASHES + _RANDOM_TOKENS, _CREDENTIAL_LINES + _PROSE_LINES, _ALL_PATHS),
    (True, _HASHES + _RANDOM_TOKENS + _PROVIDER_TOKENS, _CREDENTIAL_LINES, _CODE_PATHS),
    (
        True,
        _PROVIDER_TOKENS,
        _PLAIN_LINES + _PROSE_LINES + ["access_key_id = {}"],
        _ALL_PATHS,
    ),
    (True, _PASSWORDS, _CREDENTIAL_LINES, _CODE_PATHS),
    (True, _PASSWORDS, _PASSWORD_LINES + _PROSE_LINES, _CODE_PATHS),
    (False, _WORDS + _PLACEHOLDERS, _PASSWORD_LINES + _PROSE_LINES, _ALL_PATHS),
    (False, _PREFIXED_IDENTIFIERS, _PLAIN_LINES, _ALL_PATHS),
    (False, _HASHES + _RANDOM_TOKENS, _CHECKSUM_LINES, _ALL_PATHS),
    (False, _HASHES + _PASSWORDS + _PLACEHOLDERS, _PLAIN_LINES, _ALL_PATHS),
    (False, _PLACEHOLDERS, _CREDENTIAL_LINES, _ALL_PATHS),
    (False, _IDENTIFIERS, _PLAIN_LINES + _CHECKSUM_LINES, _ALL_PATHS),
    (False, _PASSWORDS + _RANDOM_TOKENS, _DUMMY_CREDENTIAL_LINES, _SAMPLE_PATHS),
]


def generate_synthetic_findings(
    spark: SparkSession, n_lines: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings from `n_lines` synthetic lines, in the schema `train_secret_forest` expects."""

    def pick_by_hash(choices: Column, salt: str) -> Column:
        return F.get(choices, F.pmod(F.hash(F.lit(salt), "hex"), F.size(choices)))

    def get_family_choices(choices_by_family: Sequence[Sequence]) -> Column:
        return F.array(*map(F.lit, choices_by_family))[F.col("family")]

    labels, family_exprs, templates, paths = zip(*_EXAMPLE_FAMILIES)
    all_exprs = sorted(set().union(*family_exprs))
    expr_index = pick_by_hash(
        get_family_choices(
            [[all_exprs.index(sql) for sql in exprs] for exprs in family_exprs]
        ),
        "value",
    )
    line = F.replace(
        pick_by_hash(get_family_choices(templates), "line"),
        F.lit("{}"),
        F.col("planted"),
    )
    synthetic_docs = (
        spark.range(n_lines)
        .selectExpr(
            f"int(id % {len(_EXAMPLE_FAMILIES)}) AS family",
            f"sha2(concat({seed}, ':', id), 512) AS hex",
        )
        .selectExpr(
            "*",
            r"regexp_replace(base64(unhex(hex)), '[\\s=]', '') AS base64",
            "pmod(hash(hex), 24) AS size",
        )
        .selectExpr(
            "*",
            "translate(hex, 'abcdef', '') AS digits",
            "translate(base64, '+/', '') AS alnum",
        )
        .selectExpr(
            "*",
            "left(regexp_replace(lower(alnum), '[0-9]', ''), 6 + size % 7) AS letters",
        )
        .withColumns(
            {
                name: pick_by_hash(F.split(F.lit(" ".join(DICTIONARY)), " "), name)
                for name in "abc"
            }
        )
        .withColumn("planted", F.get(F.array(*map(F.expr, all_exprs)), expr_index))
        .select(
            "planted",
            F.concat_ws(" ", F.reverse("letters"), line, F.reverse("a")).alias("text"),
            pick_by_hash(get_family_choices(paths), "path").alias("source"),
            F.lit(list(labels))[F.col("family")].alias("is_secret"),
        )
    )
    # Label other candidates on the same line as a secret, such as the word "Bearer", as negatives.
    is_secret = F.col("is_secret") & (
        F.contains("value", "planted") | F.contains("planted", "value")
    )
    return (
        extract_candidate_findings(synthetic_docs)
        .withColumn("is_secret", is_secret)
        .drop("planted", "text", "source")
    )
