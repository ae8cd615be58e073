"""Patterns and labeling functions for PII detection.

The four *base* kinds are detected by format alone. For the *voted* kinds, a permissive pattern
generates candidates and three labelers each vote for, vote against or abstain: a format check
(regex), a lookup of known names and prefixes (gazetteer), and a check of the preceding words (context).
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

FOR, ABSTAIN, AGAINST = 1, 0, -1
LABELERS = ("regex", "gazetteer", "context")
TRAITS = ("long", "very_long", "has_digit", "has_capital", "quoted", "opens_sentence")

_CONTEXT_CHARS = 32
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"

# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = """
    Alice Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elena Elizabeth Emily Emma
    Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia
    Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria Marie Mary María Michael Michel Monika Nathalie
    Nicolas Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang
""".split()
# Street name suffixes.
_STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Parkway Place Rd Road Square St Street Way".split()
# Place and organisation name suffixes.
_PLACE_WORDS = "Airport Bank Bridge Church City College Company Hall Hospital Park River School University".split()
# Access key prefixes of well-known services.
_KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_ xoxb- xoxp-".split()
# Placeholder credentials used in documentation.
_PLACEHOLDER = r"(?i)changeme|example|redacted|xxxx|^[<\[$*]"
# Calling codes of large countries, and toll-free area codes, which belong to businesses.
_CALLING_CODES = "1 7 33 34 39 44 49 52 55 61 81 86 91".split()
_TOLL_FREE_CODES = "800 833 844 855 866 877 888".split()
# Countries where IBANs are widely used.
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
# Keywords indicating that the following number is not PII.
_NON_PII_CONTEXT = r"(?i)\b(build|checksum|commit|invoice|isbn|model|order|serial|sha\d*|sku|tracking|version)\b\D{0,12}$"


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``. ``base`` is true if it was detected by format alone."""

    kind: str
    start: int
    end: int
    base: bool


class Evidence(NamedTuple):
    """The model inputs for a candidate: one vote per labeler and one binary feature per trait."""

    kind: str
    votes: tuple[int, ...]
    traits: tuple[int, ...]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(text: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(reversed(_extract_digits(text)))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_card_number(text: str) -> bool:
    return 14 <= len(_extract_digits(text)) <= 19 and _passes_luhn(text)


def _has_valid_octets(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _passes_iban_check(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_check_labeler(predicate: Callable[[str], bool]) -> Callable[[str], int]:
    return lambda text: FOR if predicate(text) else AGAINST


def _make_pattern_labeler(
    in_favour: str = "(?!)", against: str = "(?!)", otherwise: int = ABSTAIN
) -> Callable[[str], int]:
    in_favour, against = re.compile(in_favour), re.compile(against)
    return lambda text: (
        AGAINST
        if against.search(text)
        else FOR if in_favour.search(text) else otherwise
    )


def _make_context_labeler(
    keywords: str, otherwise: int = ABSTAIN
) -> Callable[[str], int]:
    return _make_pattern_labeler(
        rf"(?i)\b({keywords})\b\D{{0,20}}$", _NON_PII_CONTEXT, otherwise
    )


def _alternation_pattern(words: list[str]) -> str:
    return f"({'|'.join(words)})"


@dataclass(frozen=True)
class BaseKind:
    """A PII kind detected as the leftmost ``pattern`` matches that pass ``valid``. ``hint`` is a prefilter regex."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[str], bool]

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the spans of this kind in ``text``, in order."""
        for match in re.finditer(self.pattern, text):
            if self.valid(match[0]):
                yield Span(self.name, *match.span(), True)


@dataclass(frozen=True)
class VotedKind:
    """A PII kind whose labelers vote on the ``span`` capture group of ``pattern``. ``hint`` is a prefilter regex."""

    name: str
    hint: str
    pattern: str
    regex: Callable[[str], int]
    gazetteer: Callable[[str], int]
    context: Callable[[str], int]

    def candidates(self, text: str) -> Iterator[tuple[Span, Evidence]]:
        """Yield each candidate span of this kind in ``text`` with its evidence, in order."""
        for match in re.finditer(self.pattern, text):
            start, end = match.span("span")
            candidate = match["span"]
            left_context = text[max(0, start - _CONTEXT_CHARS) : start]
            traits = (
                len(candidate) > 12,
                len(candidate) > 24,
                bool(_extract_digits(candidate)),
                candidate != candidate.lower(),
                left_context.endswith(('"', "'")),
                left_context.rstrip(" ")[-1:] in ".!?\n",
            )
            votes = (
                self.regex(candidate),
                self.gazetteer(candidate),
                self.context(left_context),
            )
            yield Span(self.name, start, end, False), Evidence(
                self.name, votes, tuple(map(int, traits))
            )


# The email pattern also consumes tokens without an '@', and the IP pattern only matches from the start
# of a digit run. Neither changes the results; both keep matching linear-time on very long tokens.
BASE_KINDS = (
    BaseKind(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda text: "@" in text,
    ),
    BaseKind(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _has_valid_octets
    ),
    BaseKind("card", "[0-9]", r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    BaseKind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
)

VOTED_KINDS = (
    VotedKind(
        "secret",
        hint="[=:]",
        pattern=r"""(?<=\w)["']? ?[=:] ?["']?(?P<span>[^\s"'&]{6,})""",
        regex=_make_pattern_labeler(
            r"^(?=.*[A-Za-z])(?=.*[0-9]).{8}", r"^(//|[^\W\d]+\W?$)"
        ),
        gazetteer=_make_pattern_labeler(
            f"^{_alternation_pattern(_KEY_PREFIXES)}", _PLACEHOLDER
        ),
        context=_make_pattern_labeler(
            r"(?i)(key|passwor[dt]|passwd|pwd|secret|token)\W+$", otherwise=AGAINST
        ),
    ),
    VotedKind(
        "key",
        hint=_alternation_pattern(_KEY_PREFIXES),
        pattern=rf"(?a)\b(?P<span>{_alternation_pattern(_KEY_PREFIXES)}[\w-]{{12,}})",
        regex=_make_pattern_labeler(r"^(?=.{20}).{4,}[A-Z0-9]", otherwise=AGAINST),
        gazetteer=_make_pattern_labeler(against=_PLACEHOLDER, otherwise=FOR),
        context=_make_context_labeler("bearer|key|secret|token"),
    ),
    VotedKind(
        "telephone",
        hint="[0-9]",
        pattern=r"(?a)(?<![\w.-])(?P<span>(\+\d{1,3}[ .-]?)?(\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4})(?![\w-])",
        regex=_make_pattern_labeler(
            r"^\+|^(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
            r"^[1-9]\d{1,2}([ .]\d{3}){2}$",
        ),
        gazetteer=_make_pattern_labeler(
            rf"^\+{_alternation_pattern(_CALLING_CODES)}\b",
            rf"^\(?{_alternation_pattern(_TOLL_FREE_CODES)}\b",
        ),
        context=_make_context_labeler(
            "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"
        ),
    ),
    VotedKind(
        "account",
        hint="[0-9]",
        pattern=r"(?a)(?<![\w.-])(?P<span>\d{13,19}|(\d{4}[ -]){3}\d{4})(?![\w-])",
        regex=_make_check_labeler(_passes_luhn),
        gazetteer=_make_pattern_labeler("^(3[47]|4|5[1-5]|6011|65)", otherwise=AGAINST),
        context=_make_context_labeler(
            "account|amex|card|carte|karte|mastercard|tarjeta|visa"
        ),
    ),
    VotedKind(
        "iban",
        hint="[0-9]",
        pattern=r"(?a)\b(?P<span>[A-Z]{2}\d{2}( ?[A-Z\d]{4}){2,7}( ?[A-Z\d]{1,3})?)\b",
        regex=_make_check_labeler(_passes_iban_check),
        gazetteer=_make_pattern_labeler(
            f"^{_alternation_pattern(_IBAN_COUNTRIES)}", otherwise=AGAINST
        ),
        context=_make_context_labeler("account|compte|cuenta|iban|konto"),
    ),
    VotedKind(
        "ssn",
        hint="[0-9]",
        pattern=r"(?a)(?<![\w-])(?P<span>\d{3}-\d{2}-\d{4})(?![\w-])",
        regex=_make_pattern_labeler(against=r"^(000|666|9)|-00-|-0000", otherwise=FOR),
        gazetteer=_make_pattern_labeler(against="^(111-11-1111|123-45-6789)"),
        context=_make_context_labeler("social security|ssn"),
    ),
    VotedKind(
        "birthdate",
        hint="[0-9]",
        pattern=r"(?a)(?<![\w./-])(?P<span>\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b",
        regex=_make_pattern_labeler(against=r"\b(?!19|20)\d{4}\b"),
        gazetteer=_make_pattern_labeler(against="^(1900|1970)-01-01"),
        context=_make_context_labeler(
            "birth|birthday|born|dob|geboren|nacid[ao]|née?", otherwise=AGAINST
        ),
    ),
    VotedKind(
        "address",
        hint="[0-9]",
        pattern=rf"(?<![\w.-])(?P<span>[0-9]{{1,5}}( {_CAPITALISED}){{2,4}})\b",
        regex=_make_pattern_labeler(against="^0"),
        gazetteer=_make_pattern_labeler(
            rf" {_alternation_pattern(_STREET_WORDS)}\b", otherwise=AGAINST
        ),
        context=_make_context_labeler(
            "address|adresse|dirección|lives?|resides?|ship to"
        ),
    ),
    VotedKind(
        "name",
        hint=f"{_CAPITALISED} {_CAPITALISED}",
        pattern=rf"\b(?=(?P<span>(?P<first>{_CAPITALISED}) (?!(?P=first)\b){_CAPITALISED})\b)",
        regex=_make_pattern_labeler(
            against=r"\w{20}|^(Dr|Frau|Herr|Miss|Mme|Mr|Mrs|Ms|Prof) "
        ),
        gazetteer=_make_pattern_labeler(
            f"^{_alternation_pattern(_GIVEN_NAMES)} ",
            f" {_alternation_pattern(_STREET_WORDS + _PLACE_WORDS)}$",
        ),
        context=_make_pattern_labeler(
            r"\b((Dr|Frau|Herr|Miss|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.?|[Nn]ame( is|:)|[Ss]igned,?) $"
        ),
    ),
)

KIND_ORDER = {
    kind.name: index for index, kind in enumerate((*BASE_KINDS, *VOTED_KINDS))
}
