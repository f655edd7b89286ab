"""Candidate span generation and feature extraction for the PII classifier."""

import re
from collections.abc import Iterator
from ipaddress import ip_address

from skyledger.llm.boosting import NUM_BINS
from skyledger.llm.pii_rules import KINDS, Span, extract_digits, is_card, is_phone

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "contact email mail reach write".split(),
    "ip": "client host ip login server".split(),
    "card": "amex card carte karte mastercard tarjeta visa".split(),
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone".split(),
    "ssn": "security ssn taxpayer".split(),
    "iban": "account bank compte cuenta iban konto".split(),
}
NON_PII_KEYWORDS = "amount build date id invoice isbn order population price ref serial sku total tracking version".split()

_CONTEXT_WINDOW = 32
_MAX_GROUPS = 7
_DIGIT_COUNTS_BY_KIND = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}
_NUMBER = re.compile(r"[0-9]+(?:[ .()/-]{1,2}[0-9]+)*+")
_DIGIT_GROUP = re.compile(r"[0-9]+")
_PART = re.compile(r"[^\W_]+")
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_EMAIL = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,5}}"
)
_EMAIL_MARKERS = ("@", "[at]", "(at)", " at ")
_IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}")
_IBAN = re.compile(r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3}\b)?")


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield a bounded number of candidate spans per text position. They may overlap, and most are false positives."""
    numbers = list(_NUMBER.finditer(text))
    for number in numbers:
        yield from _digit_group_candidates(
            text,
            [group.span() for group in _DIGIT_GROUP.finditer(text, *number.span())],
        )
    for kind, pattern, may_match in (
        ("email", _EMAIL, any(marker in text for marker in _EMAIL_MARKERS)),
        ("ip", _IPV6, ":" in text),
        ("iban", _IBAN, bool(numbers)),
    ):
        if may_match:
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def extract_features(text: str, span: Span) -> bytes:
    """Encode a candidate's kind, format and surrounding context as one byte per feature."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(0, start - _CONTEXT_WINDOW) : start]
    after = text[end : end + 3]
    digits = extract_digits(value)
    part_lengths = [len(part) for part in _PART.findall(value)] or [0]
    words_before = _PART.findall(before.lower())[::-1]
    format_features = (
        _passes_check(kind, value),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 10),
        value[0] == "+",
        len(part_lengths),
        part_lengths[0],
        part_lengths[len(part_lengths) // 2],
        part_lengths[-1],
        min(part_lengths),
        max(part_lengths),
        value.count("(") != value.count(")"),
        *map(value.count, [*" .-/:@([", "dot"]),
    )
    context_features = (
        before[-1:].isalnum() or after[:1].isalnum(),
        _classify_adjacent_number(before[:-4:-1]),
        _classify_adjacent_number(after),
        before[-1:] in ("+", "("),
        _keyword_distance(words_before, CONTEXT_KEYWORDS[kind]),
        _keyword_distance(words_before, NON_PII_KEYWORDS),
    )
    return bytes(
        min(feature, NUM_BINS - 1)
        for feature in (
            *(kind == other for other in KINDS),
            *format_features,
            *context_features,
        )
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _digit_group_candidates(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield each run of digit groups as every kind it could be, since adjacent numbers match as a single number."""
    for index, (start, _) in enumerate(groups):
        n_digits = 0
        phone_start = start - (text[start - 1 : start] in ("+", "("))
        for n_groups, (group_start, end) in enumerate(
            groups[index : index + _MAX_GROUPS], 1
        ):
            n_digits += end - group_start
            for kind, allowed_counts in _DIGIT_COUNTS_BY_KIND.items():
                if n_digits in allowed_counts:
                    yield Span(kind, phone_start if kind == "phone" else start, end)
            if n_groups == 4 and n_digits <= 12 and text.count(".", start, end) == 3:
                yield Span("ip", start, end)


def _passes_check(kind: str, value: str) -> bool:
    match kind:
        case "email":
            return (
                re.search(r"\W(?:com|edu|gov|info|net|org|[a-z]{2})$", value)
                is not None
            )
        case "ip":
            try:
                return not ip_address(value).is_unspecified
            except ValueError:
                return False
        case "card":
            return is_card(value)
        case "phone":
            return is_phone(value)
        case "ssn":
            return (
                re.fullmatch(
                    r"(?!000|666|9)...(?!00)..(?!0000)....", extract_digits(value)
                )
                is not None
            )
    return iban_remainder(value) == 1


def _classify_adjacent_number(outward_context: str) -> int:
    """Return 0 if no number is adjacent, 1 if its separator contains a space, or 2 if it is punctuation only."""
    separator = re.match(r"([ .,:()/-]{1,2})[0-9]", outward_context)
    return 0 if separator is None else 1 if " " in separator[1] else 2


def _keyword_distance(words: list[str], keywords: list[str]) -> int:
    return next(
        (distance for distance, word in enumerate(words) if word in keywords), NUM_BINS
    )
