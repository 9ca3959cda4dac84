"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "  THREE little\twords \n",
    "a a a a a a a a",
    "line\nline\n\n \n \nline \nline",
    "ÄÖÜ äöü İ ß ΣΟΣ e\u0301 ﬁ 中文 🙂 \U0010fffd",
    "no\u00a0break\u2003space \x1c \x85 nul\x00byte ▁mark �",
    "<s> <unk> <0x41> <|endoftext|> it's 12,345.6 #*$%&|<>",
    " " * 70 + "indented;\r\n}\r\n",
]
LONG_TEXTS = ["ab" * 100_000, " ".join(f"w{n * n % 9973}" for n in range(120_000))]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "row id key point salt root cell block draw tokens shard place range path value carried measured score ids decoded"
    " spans secrets redacted fingerprint signature n_tokens n_words failure_bits epoch copy host odd.name"
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    return make_df(
        spark,
        "doc_id bigint, text string, source string",
        [(*row, None)[:3] for row in rows],
    )


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Assign IDs to `texts`, then append a duplicate row, a duplicate ID and two rows with null IDs."""
    return [
        *enumerate(texts),
        (4, texts[4]),
        (5, texts[6]),
        (None, texts[5]),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.create_map(F.lit("k"), F.lit(1))
            for name in _CONFLICTING_COLUMN_NAMES.split()
        }
    )


def sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of alphabetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = [int(vocabulary ** rng.random()) for _ in range(num_words)]
    return " ".join(
        "wo" + str(word_id).translate(str.maketrans(string.digits, "abcdefghij"))
        for word_id in word_ids
    )
