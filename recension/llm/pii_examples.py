"""Synthetic training sentences for the PII tagger, containing both PII and hard negatives that resemble it.

Each value is generated at random from a format template, where `#` is a digit, `~` a hexadecimal digit, `^` an
uppercase letter or digit, `*` any letter or digit, `{w}` a word, `{W}` a capitalised word, `{n}` a small number and
`{b}` a number up to 255.
"""

import random
import re
import string
from typing import NamedTuple

from recension.llm.pii_features import NAME_PREFIXES, iban_mod97
from recension.llm.pii_patterns import Span, passes_luhn


class _ValueFamily(NamedTuple):
    """Formats for one kind of value (None for non-PII), its cue phrases, and the probability of prepending a cue."""

    kind: str | None
    formats: str
    cues: str
    cued: float = 0.4


# Formats and cues are separated by `|`.
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court".split(
    "|"
)
_SECRET_CUES = "token = |token: |api_key=|api key |secret = |secret: |password: |password = |Bearer |access key |key = "
_VALUE_FAMILIES = (
    _ValueFamily(
        "email",
        "{w}@{w}.com|{w}.{w}@{w}.org|{w}{n}@{w}.net|{w}.##@{w}#.{w}.com|{W}.{W}@{w}.co.uk|{w}_{w}@{w}.{w}.edu"
        "|{w}+{w}@{w}-{w}.de",
        "email |e-mail: |write to |contact |mailto:|from ",
    ),
    _ValueFamily("ip", "{b}.{b}.{b}.{b}", "IP |address |host |server |from |ip="),
    _ValueFamily(
        "ip",
        "2~~~:~~~:~~~~:~~~~:~~~~:~~~~:~~~:~~~~|2001:~~~~::~~~~:~~~|fe80::~~~~:~~~~:~~~~:~~~~",
        "IP |host ",
    ),
    _ValueFamily(
        "card",
        "################|################|#### #### #### ####|####-####-####-####|3### ###### #####",
        "card |card number |Visa |paid with |credit card: ",
    ),
    _ValueFamily(
        "phone",
        "+1 (###) ###-####|+# (###) ###-####|+1-###-###-####|+## ## #### ####|+## ### #######|+## # ## ## ## ##"
        "|+###########|(###) ###-####|###-###-####|###.###.####|0## #### ####|0# ## ## ## ##",
        "call |phone: |Tel. |mobile |fax |reach me at ",
    ),
    _ValueFamily(
        "phone",
        "##########|### ### ####|###-####|0### #######",
        "call |phone: |Tel. |mobile |fax ",
        1,
    ),
    _ValueFamily(
        "secret",
        "|".join(["~" * 32, "~" * 40, "~" * 64, "*" * 12, "*" * 24, "*" * 40]),
        _SECRET_CUES,
        1,
    ),
    _ValueFamily(
        "secret",
        "|".join(["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32]),
        _SECRET_CUES,
    ),
    _ValueFamily(
        "bank_account",
        "DE00 #### #### #### #### ##|DE00##################|GB00^^^^##############|ES00 #### #### #### #### ####"
        "|FR00 #### #### #### #### #### ###|NL00^^^^##########",
        "IBAN |IBAN: |account |transfer to ",
    ),
    _ValueFamily(
        "national_id", "###-##-####", "SSN |SSN: |social security number |taxpayer id "
    ),
    _ValueFamily(
        "name",
        "{W}|{W} {W}|{W} {W}|{W} {W}-{W}|{W} {W} {W}",
        "|".join(
            f"{prefix}{dot} "
            for prefix in NAME_PREFIXES
            for dot in ("", "." * (len(prefix) < 5))
        ),
        1,
    ),
    _ValueFamily(
        "address",
        "|".join(
            f"{start} {suffix}"
            for suffix in _STREET_SUFFIXES
            for start in ("{n} {W}", "### {W}", "#### {W} {W}")
        ),
        "lives at |address: |ship to |at ",
    ),
    _ValueFamily(
        None,
        "{n}|{n}|###|####|#####|######|19##|20##|{n}th|{n}%|{n}-{n}|{n}/{n}|19##-20##",
        "in |page |of |No. ",
    ),
    _ValueFamily(
        None,
        "{n} {W}|{n}. {W}|20## {W} {W}|{n} {W} {W}|#.#. {W}|### {W}|{n} {W} {W} {W}",
        "chapter |Copyright ",
    ),
    _ValueFamily(
        None,
        "#|#.#|#.#|#.{n}.{n}|v#.#.#|#.#.#-rc#|{W}-#.#|{n}.#.####.###",
        "version |Version |release |section ",
    ),
    _ValueFamily(
        None,
        "20##-0#-1#|1#/0#/19##|2#.0#.20##|1#:3#|0#:1#:4#|20##-1#-2# 1#:0#:3#|20##-0#-0#T1#:2#:0#Z|{n} {W} 20##",
        "on |at |since |dated ",
    ),
    _ValueFamily(
        None,
        "${n}.##|#,###|#,###,###|{n}.###|0.########|{n} ### ###|{n}.######, -{n}.######|{n}km",
        "costs |about ",
    ),
    _ValueFamily(
        None,
        "{n} {n} {n}|{n}, {n}, {n}, {n}|{n} {n} {n} {n} {n} {n}|19## 20##|#.# #.# #.#|{b} {b}",
        "values ",
    ),
    _ValueFamily(
        None,
        "978-#-###-#####-#|978##########|1############|########|#########|##########|^^^-#####|9##.{b}.3##.{b}"
        "|" + "#" * 22,
        "ISBN |order |invoice |timestamp |item |serial ",
    ),
    _ValueFamily(
        None,
        "|".join(
            [
                "~" * 7,
                "~" * 32,
                "~" * 40,
                "~" * 64,
                "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
            ]
        ),
        "commit |checksum |digest |hash |revision ",
    ),
    _ValueFamily(
        None,
        "{w}#|{w}{n}|{w}###|{W}##|{w}_{n}.txt|https://{w}.com/{w}/####|www.{w}#.org/{w}?id={n}"
        "|@{w}|{w}[#]|#x#|{w}@#.#.#",
        "see |model |file ",
    ),
)

_ALPHABETS = {
    "#": string.digits,
    "~": string.digits + "abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"[#~^*]|\{[wWnb]}")
_DELIMITER_PAIRS = ('""', "''", "()", "<>", "[]")


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate sentences containing one to three values among random words, each with its PII spans."""
    rng = random.Random(seed)
    return [_random_sentence(rng) for _ in range(count)]


def _random_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = _random_filler(rng, 0.9), []
    for _ in range(rng.choice((1, 1, 1, 2, 2, 3))):
        family = rng.choice(_VALUE_FAMILIES)
        use_delimiters = family.kind != "name" and rng.random() < (
            0.5 if family.kind == "secret" else 0.1
        )
        opening, closing = rng.choice(_DELIMITER_PAIRS) if use_delimiters else ("", "")
        text += (
            rng.choice(family.cues.split("|")) if rng.random() < family.cued else ""
        ) + opening
        value = _random_value(rng, family)
        if family.kind:
            spans.append(Span(family.kind, len(text), len(text) + len(value)))
        text += value + closing + _random_punctuation(rng) + _random_filler(rng, 0.6)
    use_uppercase = rng.random() < 0.08 and all(span.kind != "name" for span in spans)
    return text.upper() if use_uppercase else text, spans


def _random_value(rng: random.Random, family: _ValueFamily) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[0]:
            case "{w}":
                return _random_word(rng)
            case "{W}":
                return _random_word(rng).capitalize()
            case "{n}":
                return str(rng.randint(1, rng.choice((9, 99))))
            case "{b}":
                return str(rng.randint(0, 255))
        return rng.choice(_ALPHABETS[placeholder[0]])

    value = _PLACEHOLDER.sub(fill_placeholder, rng.choice(family.formats.split("|")))
    # A mistyped card number is still PII, so only half of the cards are given a valid Luhn check digit.
    if family.kind == "card" and rng.random() < 0.5:
        return next(
            card
            for digit in string.digits
            if passes_luhn(re.sub("[ -]", "", card := value[:-1] + digit))
        )
    if family.kind == "bank_account":
        return f"{value[:2]}{98 - iban_mod97(value.replace(' ', '')):02}{value[4:]}"
    return value


def _random_punctuation(rng: random.Random) -> str:
    noise = rng.choice(
        string.punctuation.replace("_", "").replace("@", "")
    ) * rng.randint(1, 3)
    sentence_end = f". {_random_word(rng).capitalize()} "
    return rng.choices(
        [" ", ", ", sentence_end, ".\n", "\n", f"{noise} "], [10, 2, 2, 1, 1, 2]
    )[0]


def _random_filler(rng: random.Random, probability: float) -> str:
    return (
        f"{_random_word(rng)} {_random_word(rng)}{_random_punctuation(rng)}"
        if rng.random() < probability
        else ""
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
