"""Training examples for unannotated corpora: synthetic PII and hard negatives inserted into real passages.

All values are random. In the format templates, ``#`` is any digit, ``N`` a digit from 2 to 9, ``H`` a hexadecimal
digit, ``W`` a random word and ``T`` a top-level domain.
"""

import re
from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, substring

from skyledger.llm.columns import select_texts
from skyledger.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
)
from skyledger.llm.pii_rules import KINDS, Span, extract_digits, luhn_sum
from skyledger.llm.samples import sample_by_hash

Example = tuple[str, list[Span]]

# Formats that are PII regardless of context.
FORMATS = {
    "email": [
        "W@W.T",
        "W.W#@W.W.T",
        "WüW@W.T",
        "W @ W.T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W.W at W dot T",
    ],
    "ip": [
        "1##.N#.#.N#",
        "N#.1##.1##.#",
        "N.N#.21#.1##",
        "2HHH:HHH:HHHH::HHH:H",
        "2HHH:HHHH:HH:HHHH:H:HHHH:HHH:HHHH",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "6###.####.####.####",
        "3### ###### #####",
    ],
    "phone": [
        "+1 (N##) N##-####",
        "+N# N# #### ####",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N##/#######",
    ],
    "ssn": ["1##-N#-N###", "4##-N#-###N", "5##-#N-##N#"],
    "iban": [
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 ABCD #### #### #### ##",
    ],
}
# Formats that are PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "phone": ["N##N######", "N##-####", "N## ### ###", "0N########"],
    "ssn": ["2##N#N###", "3## N# N###"],
}
HARD_NEGATIVE_FORMATS = [
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/2#/20##",
    "20##-0N-2# 1#:3#:4#",
    "1#:2#:3#",
    "19##-20##",
    "19## 19## 20##",
    "N ### ###",
    "N#.###.###",
    "N.###.###.###",
    "N#####.##",
    "#.######",
    "978-#-###-#####-#",
    "N#######",
    "1#########",
    "1############",
    "# ## # ## ## # ## #",
    "N#.# N#.# N#.# N#.#",
    "N## N# N### N##",
    "N.#.N###.N##",
    "W#########W",
    "aH#######fHH##########cH",
    "W::W",
    "W at W.W",
]
_PASSAGE_CHARS = 120


def generate_synthetic_examples(
    documents: DataFrame, count: int = 8_000, seed: int = 0
) -> list[Example]:
    """Return ``count`` short texts with labelled spans. Collects at most ``count`` passages of 120 characters."""
    passage_col = substring(
        "text", (length("text") / 2).cast("int"), _PASSAGE_CHARS
    ).alias("passage")
    sample_df = sample_by_hash(
        select_texts(documents).select("doc_id", passage_col), count, documents.count()
    )
    # Passages may contain real PII, which must not be labelled as a negative example.
    passages = [re.sub("[0-9@]", "", row.passage) for row in sample_df.collect()] or [
        ""
    ]
    rng = Random(seed)
    return [
        _build_example(passages[index % len(passages)], rng) for index in range(count)
    ]


def _build_example(passage: str, rng: Random) -> Example:
    insert_at = rng.randint(0, len(passage))
    text, spans = passage[:insert_at], []
    for keyword, value, kind in _generate_insertions(rng):
        text += (
            f" {keyword}{rng.choice([' ', ': ', ' number ', ' is '])}"
            if keyword
            else " "
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value
    return text + rng.choice([" ", ". ", ", ", "\n"]) + passage[insert_at:], spans


def _generate_insertions(rng: Random) -> Iterator[tuple[str | None, str, str | None]]:
    """Yield one or two adjacent insertions as (preceding keyword or None, value, PII kind or None)."""
    for _ in range(rng.choice([1, 1, 1, 2])):
        draw = rng.random()
        non_pii_keyword = rng.choice([None, rng.choice(NON_PII_KEYWORDS)])
        if draw < 0.5:
            kind = rng.choice(KINDS)
            value = _with_check_digits(
                kind, _fill_template(rng.choice(FORMATS[kind]), rng)
            )
            yield rng.choice([None, rng.choice(CONTEXT_KEYWORDS[kind])]), value, kind
        elif draw < 0.7:
            kind = rng.choice(list(AMBIGUOUS_FORMATS))
            value = _fill_template(rng.choice(AMBIGUOUS_FORMATS[kind]), rng)
            yield (
                (rng.choice(CONTEXT_KEYWORDS[kind]), value, kind)
                if draw < 0.6
                else (non_pii_keyword, value, None)
            )
        else:
            yield non_pii_keyword, _fill_template(
                rng.choice(HARD_NEGATIVE_FORMATS), rng
            ), None


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] == "W":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        choices = {
            "#": digits,
            "N": digits[2:],
            "H": digits + "abcdef",
            "T": ["com", "de", "fr", "net", "org"],
        }
        return rng.choice(choices[placeholder[0]])

    return re.sub("[#NHWT]", fill_placeholder, template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(-luhn_sum(extract_digits(value[:-1] + "0")) % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
