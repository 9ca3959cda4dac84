"""Synthetic training data for bootstrapping the PII model when no labeled data is available.

Each line consists of random words with fake PII and hard negatives inserted, so the model learns from token shapes
and cue words rather than from the surrounding language.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from featureline.llm.pii import SPANS_ARROW_TYPE, SPANS_TYPE
from featureline.llm.tasks import ship_package

# Template syntax: 9 is a digit, X an uppercase letter, h a hex digit, o an octet, w a word, W a capitalized word,
# R a repeated capitalized word and <...> a choice of literals. Each entry holds an entity type, the cues that may
# precede it (where ~ is a random word) and its templates.
_FULL_NAME_TEMPLATES = ["W W", "W W", "W W", "W X. W", "W W-W"]
_NON_PERSON_NOUNS = "<License|Foundation|University|Company|Group|Project|System|Library|Server|Edition|City|River>"
_ENTITY_TEMPLATES = [
    (
        "email",
        "|||email: |mail to |contact ",
        ["w@w.<com|org|de>", "w.w@w.w", "w_w9@w.w.w", "w.99@w9.w.<com|net>"],
    ),
    (
        "email",
        "|email: |write to ",
        [
            "w <at> w <dot> <com|org>",
            "w [<at>] w [<dot>] <com|net>",
            "w(<at>)w(<dot>)w",
        ],
    ),
    (
        "email",
        "|reach me: ",
        [
            "w <dot> w <at> w <dot> <com|org>",
            "w.w <at> w <dot> <com|net>",
            "w.w [<at>] w.<com>",
        ],
    ),
    (
        "ip",
        "||ip |from |host: ",
        ["o.o.o.o", "o.o.o.o", "hhhh:" * 7 + "hhhh", "hhhh:hhh::hhhh:hh"],
    ),
    (
        "card",
        "|||card |visa: |card number ",
        ["9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999"],
    ),
    (
        "card",
        "|card |amex ",
        ["9999999999999999", "9999 999999 99999", "999999999999999"],
    ),
    (
        "phone",
        "||call |tel: |phone ",
        ["+9 (999) 999-9999", "+99 99 9999 9999", "+99 9 99 99 99 99", "+99999999999"],
    ),
    (
        "phone",
        "|call |tel. |fax: ",
        ["(999) 999-9999", "999-999-9999", "999.999.9999", "+9-999-999-9999"],
    ),
    (
        "phone",
        "call |tel: |phone |mobile: ",
        ["9999999999", "99999 999999", "999 9999 9999", "999-9999"],
    ),
    (
        "name",
        "Mr. |Mrs. |Ms |Dr. |Prof. |Herr |Frau |Mme |Sra. |Dear ",
        ["W", "W W", "W W", "W X. W", "W W-W"],
    ),
    ("name", "Mr. |Mrs. |Ms |Dr. |Prof. |Herr |Frau |Mme |Sra. |Dear ", ["W"]),
    ("name", "my name is |Name: |Regards, |signed by ", ["W W", "W X. W"]),
    (
        "name",
        "Regards,\n|Sincerely, |Sincerely,\n|Best,\n|Thanks,\n|Cheers,\n|Name:\n|From: ",
        _FULL_NAME_TEMPLATES,
    ),
    (
        "name",
        "ask |with |by |to |from |and |thank |met |contact |call |Hello |Hi ",
        _FULL_NAME_TEMPLATES,
    ),
    ("name", "~ |~ ~ |~ ~ |~, ", _FULL_NAME_TEMPLATES),
    (
        "address",
        "|lives at |address: ",
        ["999 W <Street|Road|Avenue|Lane>", "99 W W <St|Ave|Drive>, W, XX 99999"],
    ),
    (
        "birth_date",
        "born |born on |DOB: |date of birth: ",
        ["99/99/9999", "9999-99-99", "99.99.9999", "99 W 9999"],
    ),
    ("national_id", "|SSN |SSN: |social security number ", ["999-99-9999"]),
    (
        "iban",
        "|IBAN |IBAN: |account ",
        ["XX99 9999 9999 9999 9999 99", "XX" + "9" * 20, "XX99XXXX" + "9" * 14],
    ),
]
_HARD_NEGATIVE_TEMPLATES = [
    (
        None,
        "|in |on |since |page |version |about ",
        ["9", "99", "999", "9999", "9.9", "9.99.9", "99%", "9999-9999"],
    ),
    (
        None,
        "|on |updated |at |released ",
        ["9999-99-99", "99/99/9999", "99.99.9999", "99 W 9999", "99:99", "99:99:99"],
    ),
    (
        None,
        "|costs |total: ",
        [
            "$9,999.99",
            "99.99",
            "9,999,999",
            "999999",
            "99999999",
            "9, 99, 999",
            "999 w",
            "9 W",
        ],
    ),
    (
        None,
        "order |invoice |tracking number |serial: |ISBN ",
        ["9999999999", "999-9-99-999999-9", "999999999999"],
    ),
    (
        None,
        '|commit |id = "|key: ',
        ["h" * 8, "h" * 32, "h" * 40, "h" * 64, "hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh"],
    ),
    (
        None,
        "|under |see ",
        [
            "XX XX-XX 9.9",
            "W W W, w 9",
            "W 9.9",
            "W (w) 9999 W W",
            "w9",
            "@w",
            "w.<com|org>/w/9999",
        ],
    ),
    (
        None,
        "||code |up ",
        [
            "X+9999",
            "+9.9%",
            "+99",
            "9 W W",
            "99 | W W",
            '"w9" W W',
            "(X9 W W",
            "999_9999_9999",
        ],
    ),
    (
        None,
        "the |under the |a |~ |with |",
        [
            f"W {_NON_PERSON_NOUNS}",
            f"W W {_NON_PERSON_NOUNS}",
            f"XXX W W {_NON_PERSON_NOUNS}",
        ],
    ),
    (None, "~ |~ |with |to |~, |~. ", ["W", "W", "R", "R", "W\nW"]),
    (None, "~. |~.\n", ["W W", "W w"]),
    (None, "its name. |same name. |a dot. ", ["W", "W w"]),
    (
        None,
        "the name of |name |a dot |dear |signed |regards |Dear |9 ms ",
        ["w", "w w", "<the|all|and> w"],
    ),
]
# Common words in ordinary text, some of which also appear in cues and addresses.
_COMMON_WORDS = "the of and to in is at on by from with for a".split()
# Verbs that follow a sentence-initial name, where capitalization is a weak signal.
_VERBS = "said says wrote asked told called works lives".split()


def generate_synthetic_lines(
    spark: SparkSession, num_lines: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate synthetic lines with `text` and labeled `spans`, in the schema that `train_span_model` expects."""
    schema = pa.schema({"text": pa.string(), "spans": SPANS_ARROW_TYPE})

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _generate_line(random.Random(f"{seed}:{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, schema)

    ship_package(spark)
    return spark.range(num_lines).mapInArrow(
        generate_batches, f"text string, spans {SPANS_TYPE}"
    )


def _generate_line(rng: random.Random) -> dict:
    # Some lines mimic noisy scraped text, with symbols after or between all words, or in all caps.
    separator = rng.choice(
        [" "] * 12
        + [" | ", " - ", "!! ", rng.choice("#*$%&") * rng.randint(1, 3) + " "]
    )
    text = _generate_filler(rng, rng.randint(0, 4), separator, is_capital=True)
    spans = []
    for _ in range(rng.randint(1, 3)):
        kind, cues, templates = rng.choice(_ENTITY_TEMPLATES + _HARD_NEGATIVE_TEMPLATES)
        text = _maybe_add_line_break(rng, text) + re.sub(
            "~", lambda _: _random_word(rng), rng.choice(cues.split("|"))
        )
        value = re.sub(
            r"<[^>]*>|.",
            lambda match: _expand_template_part(rng, match[0]),
            rng.choice(templates),
        )
        if kind:
            value = (
                value.capitalize() if kind == "email" and rng.random() < 0.2 else value
            )
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        punct = rng.choice(["", "", "", "", ",", ".", '"', ")"])
        is_capital = punct == "." or (kind != "name" and rng.random() < 0.3)
        text += _maybe_add_line_break(
            rng, value + punct + separator
        ) + _generate_filler(rng, rng.randint(0, 3), separator, is_capital)
    if rng.random() < 0.1:
        text = (
            rng.choice([text.rstrip() + ". ", text.rstrip() + ".\n", text + "\n"])
            if spans
            else ""
        )
        name = "".join(
            _expand_template_part(rng, part)
            for part in rng.choice(_FULL_NAME_TEMPLATES)
        )
        spans.append({"kind": "name", "start": len(text), "end": len(text) + len(name)})
        text += f"{name} {rng.choice(_VERBS)} {_generate_filler(rng, rng.randint(0, 3), separator, is_capital=False)}"
    is_all_caps = rng.random() < 0.08 and not any(
        span["kind"] == "name" for span in spans
    )
    return {"text": text.upper() if is_all_caps else text, "spans": spans}


def _maybe_add_line_break(rng: random.Random, text: str) -> str:
    return text.rstrip(" ") + "\n" if rng.random() < 0.15 else text


def _generate_filler(
    rng: random.Random, num_words: int, separator: str, is_capital: bool
) -> str:
    text = ""
    for _ in range(num_words):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else _random_word(rng)
        punct = rng.choice(["", "", "", "", "", ",", "."])
        text += (word.capitalize() if is_capital else word) + punct + separator
        text = _maybe_add_line_break(rng, text) if punct == "." else text
        is_capital = punct == "." or rng.random() < 0.1
    return text


def _expand_template_part(rng: random.Random, part: str) -> str:
    match part:
        case "9":
            return rng.choice(string.digits)
        case "X":
            return rng.choice(string.ascii_uppercase)
        case "h":
            return rng.choice("0123456789abcdef")
        case "o":
            return str(rng.randint(0, rng.choice([9, 255, 255])))
        case "w":
            return (
                rng.choice(_COMMON_WORDS) if rng.random() < 0.1 else _random_word(rng)
            )
        case "W":
            return _random_word(rng).capitalize()
        case "R":
            return " ".join(
                [_expand_template_part(rng, "w").capitalize()] * rng.randint(2, 4)
            )
    return rng.choice(part[1:-1].split("|")) if len(part) > 1 else part


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
