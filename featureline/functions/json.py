"""Strict parsing of JSON documents into variants.

The dialect is standard JSON plus the unquoted literals NaN, Infinity and -Infinity, which Python clients emit.
If an object has duplicate keys, the last value is used.

Any valid document within the 128 MiB variant limit can be parsed. The parser supports `MAX_DEPTH` nesting levels and
keys of `MAX_NAME_CHARS` UTF-16 code units. Deeper values and longer keys are encoded as strings in placeholders
marked with the document's `stand_in_tag`, and restored by `restore_long_names` and `as_json_text`.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from featureline.functions.arrays import let, prefix_sums, named_struct
from featureline.functions.numeric import finite_or_null

MAX_DEPTH, MAX_NAME_CHARS = 1000, 50_000

_READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    # Allow one extra level for the wrapper array and one for a placeholder.
    "maxNestingDepth": str(MAX_DEPTH + 2),
}
# Possessive quantifiers avoid stack overflows on long input.
_STRING = r'"(?:[^"\\]++|\\.?)*+"?'
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
# A character takes up to two UTF-16 code units.
_LONG_NAME = rf'"{_CHARACTER}{{{MAX_NAME_CHARS // 2},}}+"[ \t\r\n]*+:'
_TOKEN = rf'(?s)[\[\]{{}}]|{_LONG_NAME}|(?:[^\[\]{{}}"]++|(?!{_LONG_NAME}){_STRING})++'
_QUOTED_DECIMAL = r'^" *([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?) *"$'


def allow_repeated_names(spark: SparkSession) -> None:
    """Configure the session to accept objects with duplicate keys instead of treating them as malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse `text` into a variant, returning null unless it is exactly one JSON value.

    `try_parse_json` rejects NaN, and `from_json` ignores trailing content after the first value. The text is
    therefore wrapped in an array and followed by its own hash, a sentinel that it cannot contain. The text is
    a single complete value if and only if the sentinel is parsed as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    array_json = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    rewritten = let(
        stand_in_tag(text), lambda tag: _rewrite_within_limits(text, sentinel, tag)
    )
    wrapped = F.when(_may_exceed_limits(text), rewritten).otherwise(array_json)
    parsed = F.array(
        F.from_json(
            let(wrapped, _escape_infinity_aliases), "array<variant>", _READER_OPTIONS
        )
    )
    validated = F.filter(
        parsed, lambda elements: F.to_json(F.get(elements, 1)) == sentinel
    )
    return F.get(F.get(validated, 0), 0)


def stand_in_tag(text: Column) -> Column:
    """Return the document's placeholder tag: its own hash, which it cannot contain. Null if no tag is needed."""
    return F.when(_may_exceed_limits(text), F.sha2(text, 256))


def restore_long_names(fields: Column, tag: Column) -> Column:
    """Restore the long keys of a JSON object given as a map. `tag` is the source document's `stand_in_tag`."""

    def restore_key(key: Column, _: Column) -> Column:
        return F.when(
            key.startswith(tag), fields[F.btrim(key, F.lit("+"))].cast("string")
        ).otherwise(key)

    data_fields = F.map_filter(
        fields, lambda key, _: ~key.startswith(tag) | key.endswith("+")
    )
    return F.when(tag.isNull(), fields).otherwise(
        F.transform_keys(data_fields, restore_key)
    )


def _may_exceed_limits(text: Column) -> Column:
    num_bytes = F.octet_length(text)
    num_open_brackets = num_bytes - F.octet_length(
        F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    )
    return (num_bytes > MAX_DEPTH) & (
        (num_bytes > MAX_NAME_CHARS) | (num_open_brackets > MAX_DEPTH)
    )


def _rewrite_within_limits(text: Column, sentinel: Column, tag: Column) -> Column:
    """Wrap the text and its sentinel in an array that fits the parser limits and is valid if and only if the text is.

    The parser is recursive, so each value nested just past a multiple of `MAX_DEPTH` levels is replaced with null
    and moved to the end of the array, where it is still validated. In the document itself, such a value is
    replaced with the placeholder ["<tag>:<its text>:<tag>"].
    """

    def depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def build_fragments(token: Column, index: Column, depth_after: Column) -> Column:
        depth = F.greatest(depth_after, depth_after - depth_delta(token), F.lit(1))
        layer = F.floor((depth - 1) / MAX_DEPTH)
        is_boundary = (layer > 0) & (depth % MAX_DEPTH == 1)
        opens = is_boundary & (depth_delta(token) == 1)
        closes = is_boundary & (depth_delta(token) == -1)
        fragment = named_struct(
            layer=layer,
            index=index,
            text=F.concat_ws("", F.when(opens, ","), _shorten_long_name(token, tag)),
        )
        prefix = F.concat(F.lit('["'), tag, F.lit(":"))
        suffix = F.concat(F.lit(":"), tag, F.lit('"]'))
        is_outer = layer == 1
        escaped = F.concat_ws(
            "",
            F.when(opens & is_outer, prefix),
            _escape_string(token),
            F.when(closes & is_outer, suffix),
        )
        placeholder = named_struct(
            layer=F.lit(0).cast("bigint"), index=index, text=escaped
        )
        parent_null = named_struct(layer=layer - 1, index=index, text=F.lit(" null "))
        nested_fragments = F.when(
            opens & (layer > 1), F.array(fragment, placeholder, parent_null)
        ).otherwise(F.array(fragment, placeholder))
        return F.when(layer > 0, nested_fragments).otherwise(F.array(fragment))

    def concat_by_layer(tokens: Column) -> Column:
        token_depths = prefix_sums(F.transform(tokens, depth_delta))
        fragments = let(
            token_depths,
            lambda depths: F.flatten(
                F.transform(
                    tokens, lambda token, i: build_fragments(token, i, depths[i])
                )
            ),
        )
        sentinel_fragment = named_struct(
            layer=F.lit(0).cast("bigint"),
            index=F.size(tokens),
            text=F.concat(F.lit(","), sentinel),
        )
        return F.array_join(
            F.sort_array(F.array_append(fragments, sentinel_fragment))["text"], ""
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return F.concat(F.lit("["), let(tokens, concat_by_layer), F.lit("]"))


def _shorten_long_name(token: Column, tag: Column) -> Column:
    """Rewrite an overlong name as `"<key>": <name>, "<key>+":` (key = tag + name hash). Other tokens are unchanged."""
    quoted_name = F.btrim(token, F.lit(" \t\r\n:"))

    def build_placeholder(name: Column) -> Column:
        key = F.concat(F.lit('"'), tag, F.sha2(name, 256))
        is_long = F.octet_length(F.encode(name, "UTF-16BE")) > 2 * MAX_NAME_CHARS
        return F.when(
            is_long,
            F.concat(key, F.lit('":'), quoted_name, F.lit(","), key, F.lit('+":')),
        )

    may_be_long = (F.octet_length(token) > MAX_NAME_CHARS) & token.rlike(
        rf"\A{_LONG_NAME}\z"
    )
    return F.coalesce(
        F.when(may_be_long, let(_unquote_string(quoted_name), build_placeholder)), token
    )


def _escape_string(text: Column) -> Column:
    return let(
        F.to_json(F.array(text)),
        lambda array_json: F.substr(array_json, F.lit(3), F.length(array_json) - 4),
    )


def _unquote_string(quoted: Column) -> Column:
    return F.get(
        F.from_json(
            F.concat(F.lit("["), quoted, F.lit("]")), "array<string>", _READER_OPTIONS
        ),
        0,
    )


def _escape_infinity_aliases(text: Column) -> Column:
    """Unicode-escape one letter of INF and +Infinity, so they parse unchanged inside strings and fail elsewhere."""
    escaped = text
    for token in ("INF", "+I"):
        escaped = F.replace(
            escaped,
            F.lit(token),
            F.lit(token[:-1] + "\\u" + format(ord(token[-1]), "04X")),
        )
    return F.when(text.contains("INF") | text.contains("+I"), escaped).otherwise(text)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(_scalar_type(value) == "STRING", value.cast("string"))


def as_finite_number(value: Column) -> Column:
    """Return a finite JSON number as a double, otherwise null. `to_json` never renders other values as bare numbers."""
    return F.to_json(value).try_cast("double")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, including NaN and infinities, or null for any other type."""
    return F.coalesce(as_finite_number(value), _double_or_null(value))


def coerce_to_finite_number(value: Column) -> Column:
    """Convert a JSON number or a decimal string, optionally space-padded, to a finite double. Otherwise return null."""
    quoted_decimal = F.regexp_substr(F.to_json(value), F.lit(_QUOTED_DECIMAL))
    parsed_number = F.btrim(quoted_decimal, F.lit('" ')).cast("double")
    return F.coalesce(as_finite_number(value), finite_or_null(parsed_number))


def as_json_text(value: Column, tag: Column) -> Column:
    """Serialize a value to JSON, leaving NaN and infinities unquoted. `tag` is the source document's `stand_in_tag`."""

    def restore_part(part: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 1, _unquote_string(F.concat(F.lit('"'), part, F.lit('"')))
        ).otherwise(part)

    def substitute_tag(pattern: str) -> Column:
        return F.replace(F.lit(pattern), F.lit("TAG"), tag)

    text = F.coalesce(_double_or_null(value).cast("string"), F.to_json(value))
    # Variants sort their keys, so the two placeholder fields for a long key are adjacent in the output.
    with_long_keys = F.regexp_replace(
        text, substitute_tag(r'TAG\w{64}":"|,"TAG\w{64}\+"'), F.lit("")
    )
    parts = F.split(with_long_keys, substitute_tag(r'\["TAG:|:TAG"\]'))
    return F.when(
        text.contains(tag), F.array_join(F.transform(parts, restore_part), "")
    ).otherwise(text)


def _double_or_null(value: Column) -> Column:
    return F.when(_scalar_type(value) == "DOUBLE", value.cast("double"))


def _scalar_type(value: Column) -> Column:
    """Return a scalar's type, or null for arrays and objects: inferring a deeply nested schema overflows the stack."""
    return F.schema_of_variant(
        F.when(~F.substring(F.to_json(value), 1, 1).isin("[", "{"), value)
    )
