"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def flatten_struct(df: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Select the fields of `struct_col` followed by `extra_cols`, which replace any fields of the same name."""
    replaced_names = {name.lower() for name in extra_cols}
    field_names = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[F.col(struct_col)[name].alias(name) for name in field_names], *extra_cols
    )
