"""URL filtering against allow and block lists of any size, using only DataFrame functions.

Reversing a host's labels makes it a prefix of all its subdomains, e.g. `com.example.` and `com.example.www.`.
The first prefix sweep finds the rule hosts matching each URL's host. For each match, the second finds the longest
rule path that prefixes the URL's path. The cost per URL therefore does not grow with a host's number of path rules.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.arrays import named_struct
from featureline.llm.expressions import sanitize_text
from featureline.llm.prefix_sweep import enclosing_prefixes
from featureline.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of `(action, host, path)` rules."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<action: string, host: string, path: string>>"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    bare_hosts: bool = False,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, `host`, `path`, best matching `rule` (null if none) and `verdict`.

    A rule has an `action`, a `host` and a `path`. It matches URLs on that host or its subdomains whose path starts
    with the rule's path. Matches are ranked by longest combined host and path, then longest host, then `block`.
    An empty or null rule host or path is a wildcard. Any action other than `allow` is treated as `block`.

    The host is parsed after the first `://` and ASCII-lowercased; `bare_hosts` also strips the user info, port
    and trailing dot. A URL that is null or lacks `://` has an empty host and path. If no rule matches, the verdict
    is `default`. Null ids and duplicate rows are preserved. URLs are never truncated, other columns are not read,
    and empty input produces no rows.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = F.regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
    # The row id distinguishes duplicate rows. Materializing keeps it stable across task retries.
    url = named_struct(
        row=F.monotonically_increasing_id(),
        id=F.col(id_col),
        host=_ascii_lower(host),
        path=path,
    )
    urls = materialize(pages.select(url.alias("point")))
    rules = materialize(_normalize_rules(rules))

    rule_hosts = (
        rules.select(F.col("host_key").alias("key"))
        .distinct()
        .withColumn("entry", F.col("key"))
    )
    host_matches = enclosing_prefixes(
        urls.withColumn("key", _host_key(F.col("point.host"))), materialize(rule_hosts)
    )
    probes = host_matches.select("point", F.explode_outer("stack").alias("host_key"))
    probes = probes.select(
        "point", F.coalesce(_path_key(F.col("point.path")), F.lit("")).alias("key")
    )
    path_matches = enclosing_prefixes(
        materialize(probes), rules.withColumn("key", _path_key(F.col("path")))
    )

    best_matches = path_matches.groupBy("point").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("winner")
    )
    verdict = F.coalesce("winner.action", F.lit(default)).alias("verdict")
    return best_matches.select(
        F.col("point.id").alias(id_col),
        "point.host",
        "point.path",
        "winner.rule",
        verdict,
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate rules, keeping the highest-priority (greatest) `entry` per host and path."""
    host = _ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    rule = F.concat(host, path)
    action = F.when(F.lower("action") == ALLOW, ALLOW).otherwise(BLOCK)
    entry = named_struct(
        length=F.length(rule), host_length=F.length(host), action=action, rule=rule
    )
    keyed_rules = rules.select(
        _host_key(host).alias("host_key"), path.alias("path"), entry.alias("entry")
    )
    return keyed_rules.groupBy("host_key", "path").agg(F.max("entry").alias("entry"))


def _host_key(host: Column) -> Column:
    reversed_labels = F.array_join(F.reverse(F.split(host, r"\.")), ".")
    return F.when(host == "", "").otherwise(F.concat(reversed_labels, F.lit(".")))


def _path_key(path: Column) -> Column:
    return F.concat("host_key", F.lit("/"), path)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
