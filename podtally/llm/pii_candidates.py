"""Find candidate PII spans in a text and extract the features used to score them.

Every pattern runs in linear time, even on long runs of digits or letters.
"""

import re
from collections.abc import Iterator
from ipaddress import IPv6Address
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "national_id", "iban")


class Span(NamedTuple):
    """The code point range ``[start, end)``, with ``kind`` as an index into ``KINDS``."""

    start: int
    kind: int
    end: int


# The email domain is optional so that a long word with no @ is not rescanned from every letter.
_STRICT_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]++)+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT, _DOT = (
    rf"(?:{char}| ?[\[(]{word}[\])] ?)" for char, word in (("@", "at"), (r"\.", "dot"))
)
_LOOSE_PATTERNS = (
    ("email", re.compile(rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)*")),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])")),
    ("ip", re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?!\w)")),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
)
_PREFILTER_PATTERN = re.compile(r"[0-9@]|[\[(]at[\])]")
_DIGIT_GROUP = re.compile(r"\([0-9]{1,5}\)|\+?[0-9]+")
_GROUP_SEPARATORS = ("", " ", "-", ".", "/")
# Allowed digit counts for each kind of number, and the maximum digit groups per number.
_DIGIT_COUNT_RANGES = {
    "card": range(12, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}
_MAX_DIGIT_GROUPS = 6

# Keywords before a span that indicate each kind of PII. The last pattern indicates non-PII.
_CONTEXT_PATTERNS = tuple(
    re.compile(rf"\b(?:{keywords})")
    for keywords in (
        "e-?mail|mail|write|contact|correo|courriel",
        "ip|host|client|address|login",
        "card|visa|mastercard|amex|karte|carte|tarjeta",
        "tel|tél|phone|call|mobile|fax|handy|llam|appel",
        "ssn|social|taxpayer",
        "iban|account|konto|compte|cuenta",
        "order|invoice|isbn|serial|version|build|ticket|part|tracking|total|sku|ref",
    )
)
_CONTEXT_CHARS = 24
_DATE = re.compile(r"(?:19|20)\d\d[-./]\d\d[-./]\d\d|\d\d[-./]\d\d[-./](?:19|20)\d\d")
_RUNS_ON_BEFORE = re.compile(r"[0-9)][ ./:-]?\Z")
_RUNS_ON_AFTER = re.compile(r"[ ./:-]?\(?[0-9]")
_NUMBERS = re.compile(r"[0-9]+")


def passes_luhn(digits: str) -> bool:
    """Return whether a digit string ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 remainder of an uppercase alphanumeric IBAN, which is 1 if valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_candidates(text: str) -> dict[Span, bool]:
    """Map each candidate PII span to whether it matches a strict format. Spans may overlap."""
    candidates = {}
    for start, end in _prefilter_lines(text):
        candidates.update(dict.fromkeys(_find_loose_spans(text, start, end), False))
        candidates.update(dict.fromkeys(_find_strict_spans(text, start, end), True))
    return candidates


def features(text: str, span: Span) -> list[float]:
    """Extract features describing a span's format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    after = text[span.end : span.end + 3]
    groups = _NUMBERS.findall(value)
    digits = "".join(groups)
    group_sizes = list(map(len, groups)) or [0]
    return [
        *(span.kind == kind for kind in range(len(KINDS))),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or -1),
        len(groups),
        group_sizes[0],
        group_sizes[-1],
        group_sizes[len(group_sizes) // 2],
        max(group_sizes) - min(group_sizes),
        value[0] == "+",
        *(value.count(char) for char in " -.(/"),
        sum(char in value for char in " -./"),
        _is_well_formed(KINDS[span.kind], value, digits),
        bool(_DATE.search(value)),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        bool(_RUNS_ON_BEFORE.search(before)),
        bool(_RUNS_ON_AFTER.match(after)),
        before[-1:] in ("-", ".", "/", ":") or after[:1] in ("-", "/", ":"),
        *(bool(pattern.search(before)) for pattern in _CONTEXT_PATTERNS),
        bool(_CONTEXT_PATTERNS[span.kind].search(before)),
    ]


def _prefilter_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of lines that may contain PII.

    Spans never cross a line break and always contain a digit or a possibly obfuscated at sign.
    """
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        end = text.find("\n", match.end()) % (len(text) + 1)
        yield text.rfind("\n", 0, match.start()) + 1, end


def _find_strict_spans(text: str, start: int, end: int) -> Iterator[Span]:
    for kind, (name, pattern) in enumerate(_STRICT_PATTERNS.items()):
        if name != "email" or text.find("@", start, end) >= 0:
            for match in pattern.finditer(text, start, end):
                if _passes_strict_validation(name, match[0]):
                    yield Span(match.start(), kind, match.end())


def _passes_strict_validation(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    groups = _NUMBERS.findall(value)
    if kind == "ip":
        return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
    digits = "".join(groups)
    if kind == "card":
        return len(digits) in _DIGIT_COUNT_RANGES["card"] and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _find_loose_spans(text: str, start: int, end: int) -> Iterator[Span]:
    for name, pattern in _LOOSE_PATTERNS:
        for match in pattern.finditer(text, start, end):
            yield Span(match.start(), KINDS.index(name), match.end())

    # Slide a window over adjacent digit groups, since a number may be part of a longer sequence.
    window = []
    for group in _DIGIT_GROUP.finditer(text, start, end):
        if window and text[window[-1].end() : group.start()] not in _GROUP_SEPARATORS:
            window = []
        window = [*window[1 - _MAX_DIGIT_GROUPS :], group]
        digit_count = 0
        for first_group in reversed(window):
            digit_count += len(first_group[0].strip("+()"))
            for name, allowed_counts in _DIGIT_COUNT_RANGES.items():
                if digit_count in allowed_counts:
                    yield Span(first_group.start(), KINDS.index(name), group.end())


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    if kind == "email":
        return bool(re.search(rf"{_DOT}[^\W\d_]{{2,24}}\Z", value))
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ip" and ":" in value:
        try:
            return not IPv6Address(value).is_unspecified
        except ValueError:
            return False
    return kind in ("ip", "card") and _passes_strict_validation(kind, value)
