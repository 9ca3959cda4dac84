"""SQL feature expressions that distinguish secrets from checksums, identifiers and placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common words in identifiers, file names and placeholders.
DICTIONARY = """
access account action admin api app application auth base bucket buffer build cache change class client cloud code
config connection content context controller create current data database default demo description dev document
dummy enter env environment error event example factory fake false field file filter format function get handler
header here host http image index input insert internal item key level library list load local login main manager
message method model module name network none null number object option output package page password path placeholder
private product project property provider public query read redacted release replace report request required resource
response result sample secret server service session set setting source static status storage store stream string
system table template test text time token true type undefined update user value variable version view worker your
""".split()
# Keywords that indicate a credential, and keywords that indicate a false positive.
SECRET_WORDS = "secret|token|passw(?:or)?d|passphrase|pwd|credentials?|bearer|authorization|(?:api|access|private).?key"
HARMLESS_WORDS = (
    "sha[0-9]*|md5|hash|checksum|digest|commit|revision|etag|integrity|fingerprint|uuid|guid|id|version|order|serial"
    "|tracking|public|example|sample"
)
# Key prefixes of widely used services.
ISSUER_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|eyJ"

_DICTIONARY_WORD = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
_CHAR_CLASS_RUN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"


def extract_finding_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the feature array for a candidate from its `value`, its `before` and `after` context and its `path`."""
    length = F.greatest(F.length(value), F.lit(1))
    line_before = F.substring_index(before, "\n", -1)
    line_after = F.substring_index(after, "\n", 1)

    def char_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    char_stats = [
        length,
        char_ratio("[0-9]"),
        char_ratio("[A-Z]"),
        char_ratio("[^a-zA-Z0-9]"),
        value.rlike(r"\A[0-9a-fA-F]+\z"),
    ]
    transitions = [
        match_rate(_CHAR_CLASS_RUN),
        match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_rate(r"(.)(?=\1)"),
    ]
    lexical = [
        char_ratio(_DICTIONARY_WORD),
        value.rlike(rf"\A(?:{ISSUER_PREFIXES}|-----BEGIN)"),
        value.rlike(r"\A[$%{<\[/]|[(\[]|\.[a-z]{2,4}\z"),
    ]
    path_flags = [
        path.rlike(
            r"(?i)test|example|sample|fixture|mock|(?:\A|/)docs?/|\.(?:md|rst|lock|sum)\z"
        ),
        path.rlike(
            r"(?i)\.env|config|settings|credential|secret|\.(?:ya?ml|ini|properties|tf|pem)\z"
        ),
    ]
    context_flags = [
        line_before.rlike(rf"(?i)(?:{SECRET_WORDS})(?:[_-]?key)?(?: is)?\W*\z"),
        line_before.rlike(rf"(?i){SECRET_WORDS}"),
        line_before.rlike(rf"(?i)(?<![a-z])(?:{HARMLESS_WORDS})(?: is)?\W*\z"),
        line_before.rlike(r"""(?:[:=>]|--[\w-]+ )[ \t]*["']?\z"""),
        line_before.rlike(r"://[^\s/]*:\z"),
        line_before.rlike(r"(?:://|base64,)\S*\z"),
        line_after.rlike(r"(?i)example|sample|dummy|fake|placeholder"),
    ]
    return F.array(
        *[
            feature.cast("double")
            for feature in (
                *char_stats,
                *transitions,
                *lexical,
                *path_flags,
                *context_flags,
            )
        ]
    )
