"""Synthetic training examples for the PII model, for use when no hand-labelled data exists.

Each text has one random value among ordinary words: either PII in a common format, or a hard
negative that only resembles PII. All values are synthetic.
"""

import random
import string
from collections.abc import Iterator, Sequence

from podtally.llm.pii_candidates import KINDS, Span, iban_remainder, passes_luhn

Example = tuple[str, list[Span]]

# Placeholders: # is a digit, N a digit from 2 to 9, h a hex digit, W a word, ? a Luhn check digit.
_FORMATS = {
    "email": (
        "W.W@W.com",
        "W##@W.W.org",
        "Wé@W.de",
        "W [at] W [dot] com",
        "W(at)W.net",
        "W.W[at]W[dot]fr",
    ),
    "ip": (
        "1##.N#.#.N#",
        "N#.1##.1##.#",
        "2hhh:hhh:hhhh:h:hhhh:hh:hhhh:hhhh",
        "2hhh:hhh::hhhh:h",
    ),
    "card": (
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "37## ###### ####?",
        "5###.####.####.###?",
        "6##############?",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+N# ## #### ####",
        "+N# ### #######",
        "0N## #######",
        "0N ## ## ## ##",
        "0N#/########",
        "+N###########",
    ),
    "national_id": ("N##-##-####", "N## ## ####"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 TEST #### #### ##",
    ),
}
# Formats that count as PII only when preceded by a context keyword.
_BARE_FORMATS = {
    "card": "N###############",
    "phone": "N#########",
    "national_id": "N########",
}
_HARD_NEGATIVE_FORMATS = (
    *_BARE_FORMATS.values(),
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20##",
    "20##-0#-1# 1#:3#:4#",
    "1#:3#:4#",
    "19##-20##",
    "978-#-###-#####-#",
    "978##########",
    "N ### ###",
    "N#.###.###",
    "N## ### ### ###",
    "N.#######",
    "N######",
    "N#######",
    "N###########",
    "16###########",
    "1#.#.N####.###",
    "#.#.N##.9##",
    "N# N# N# N# N# N# N#",
    "19## 19## 20## 20##",
    "N### N### N### N### N###",
    "# # # # # # # # #",
    "hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh",
    "a#########fhh############c",
    "#########ehhhhhhhhb########",
    "hh:hh:hh:hh:hh:hh",
    "W@W",
    "W@#.##",
    "XY## #### #### ####",
    "W-#######-##",
)
_CONTEXT_PREFIXES = {
    "email": ("mail", "write to", "contact:", "correo", "e-mail:"),
    "ip": ("client", "IP", "login from", "host:"),
    "card": ("card", "Visa", "card number:", "Karte", "tarjeta"),
    "phone": ("call", "Tel.", "phone:", "mobile", "fax", "téléphone"),
    "national_id": ("SSN", "social security no.", "taxpayer id:"),
    "iban": ("IBAN", "account:", "Konto", "compte"),
    None: (
        "order",
        "invoice no.",
        "ISBN",
        "serial:",
        "version",
        "tracking",
        "total",
        "ref",
    ),
}
_PLACEHOLDER_CHARS = {"#": string.digits, "N": "23456789", "h": "0123456789abcdef"}


def generate_synthetic_examples(
    words: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` texts built from ``words``, each with its labelled PII spans."""
    rng = random.Random(seed)
    for _ in range(count):
        kind = rng.choice(KINDS) if rng.random() < 0.5 else None
        formats = _FORMATS.get(kind, _HARD_NEGATIVE_FORMATS)
        context = []
        if rng.random() < 0.4:
            context = [rng.choice(_CONTEXT_PREFIXES[kind])]
            if kind in _BARE_FORMATS and rng.random() < 0.4:
                formats = [_BARE_FORMATS[kind]]
        value = _fill_template(rng.choice(formats), rng)
        if kind == "iban":
            value = f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"

        before, after = (
            rng.choices(words or ["and"], k=rng.randrange(5)) for _ in range(2)
        )
        if kind == "card" and not context and rng.random() < 0.3:
            after.insert(0, _fill_template(rng.choice(("1#/2#", "N##", "20##")), rng))
        prefix = " ".join([*before, *context, ""])
        text = " ".join([prefix + value + rng.choice(("", "", "", ".", ",")), *after])
        yield text, (
            [Span(len(prefix), KINDS.index(kind), len(prefix + value))] if kind else []
        )


def _fill_template(template: str, rng: random.Random) -> str:
    value = ""
    for char in template:
        if char == "W":
            value += "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        elif char == "?":
            digits = "".join(filter(str.isdigit, value))
            value += next(
                digit for digit in string.digits if passes_luhn(digits + digit)
            )
        else:
            value += rng.choice(_PLACEHOLDER_CHARS.get(char, char))
    return value
