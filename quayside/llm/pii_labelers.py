"""PII candidate span generation and weak supervision labeling functions.

Candidate generation aims for high recall and leaves the decision to the labelers. Each labeler
votes 1 (PII), -1 (not PII) or 0 (abstain).
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "name", "address")

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"

# Base patterns. A match that passes validation is PII regardless of the labelers' votes.
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_BASE_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Additional candidate patterns. Each runs in time linear in the text length.
_OBFUSCATED_AT_PATTERN = re.compile(r"[(\[]at[)\]]")
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]{1,63})+"
)
_TITLES = ("Mr", "Mrs", "Ms", "Mx", "Dr", "Prof", "Herr", "Frau", "Mme", "Sra")
_NAME_PATTERN = re.compile(
    r"[A-ZÀ-Ý](?<!\w.)[a-zß-ÿ]{1,20}"
    rf"(?:(?:{'|'.join(f'(?<={title})' for title in _TITLES)})\.)?"
    r"(?: [A-ZÀ-Ý][a-zß-ÿ]{1,20}\b){1,3}"
)
_PATTERNS_WITH_DIGITS = {
    "ip": re.compile(
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    "card": re.compile(
        r"\b(?:[0-9]{16,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
    ),
    "phone": re.compile(
        r"(?<![\w+])(?:\+\d{1,3} )?(?:\(\d{2,4}\) ?|\d{3,4}[ .-])\d{3,4}[ .-]\d{4}(?!\d)"
    ),
    "ssn": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "secret": re.compile(
        r"(?<![\w-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[\w-]{20,}", re.ASCII
    ),
    "address": re.compile(r"\b\d{1,5}(?: [A-Z][a-z]{1,20}){2,4}\b"),
}

# Standard formats for each PII kind.
_STANDARD_FORMAT_PATTERNS = {
    "email": re.compile(r".+\W[A-Za-z]{2,24}"),
    "ip": re.compile(
        r"(?:\w+:){7}\w+|\w{4}(?::\w+)*::\w+(?::\w+)*|\d{1,3}(?:\.\d{1,3}){3}"
    ),
    "card": re.compile(r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"),
    "phone": re.compile(
        r"\+.{8,24}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}|0.{10,}"
    ),
    "ssn": re.compile(r"[0-9-]+"),
    "iban": re.compile(r".{15,}"),
    "secret": re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=.*\d.*\d)\w{32,200}"),
    "name": re.compile(rf"(?:\w+ )?(?:{'|'.join(_TITLES)})\.? .+"),
}

# Gazetteers: common email domains, given names, street suffixes, and a denylist for person names.
_KNOWN_WORDS = {
    "email": set("com org net edu gov de fr es uk gmail outlook yahoo mail".split()),
    "name": set("""
        ahmed alice ana andrea anna antonio barbara carlos carmen charles chen daniel david elena
        elizabeth emma fatima francisco hans isabel ivan james jane javier jean jennifer jessica
        john jose josé joseph juan julia karen klaus laura linda lucas luis manuel maria maría marie
        mary michael michel mohammed nathalie olga olivia patricia paul peter philippe pierre priya
        richard robert sabine sarah sofia sophie stefan susan thomas ursula wei william yuki
        """.split()),
    "address": set(
        "street st avenue ave road rd lane drive boulevard blvd court square".split()
    ),
}
_NON_PERSON_WORDS = set("""
    license public general creative commons version copyright foundation software university
    institute company inc ltd united states new north south city river street avenue road the
    """.split())
# Prefix gazetteer: card networks, calling codes, IBAN country codes and access keys.
_KNOWN_PREFIXES = {
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "phone": (
        "+1",
        "+33",
        "+34",
        "+39",
        "+44",
        "+49",
        "+55",
        "+61",
        "+81",
        "+86",
        "+91",
    ),
    "iban": (
        "AT",
        "BE",
        "CH",
        "DE",
        "ES",
        "FR",
        "GB",
        "IE",
        "IT",
        "NL",
        "PL",
        "PT",
        "SE",
    ),
    "secret": ("AKIA", "AIza", "ghp_", "glpat-", "sk_live_", "xoxb-"),
}

# Context words: positive cues suggest a PII kind, negative cues suggest a non-PII identifier.
_POSITIVE_CUES = {
    "email": set("email mail contact write correo courriel".split()),
    "ip": set("ip host server client login address".split()),
    "card": set("card visa mastercard amex credit karte carte tarjeta".split()),
    "phone": set("phone tel call mobile fax telefon téléphone teléfono".split()),
    "ssn": set("ssn social security".split()),
    "iban": set("iban account konto compte cuenta".split()),
    "secret": set("token key secret password passwd bearer apikey".split()),
    "name": set("name dear patient signed regards sincerely contact nombre".split()),
    "address": set("address lives live living resides".split()),
}
_NEGATIVE_CUES = set(
    "version release build order invoice isbn serial sku section commit checksum sha md".split()
)

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
_NUMBER_BEFORE = re.compile(r"\d([ .-])\Z")
_NUMBER_AFTER = re.compile(r"([ .-])\d")


class Candidate(NamedTuple):
    """A candidate PII span with its code point offsets, matched text and surrounding context."""

    kind: str
    start: int
    end: int
    is_base: bool
    value: str
    before: str
    after: str

    def words_before(self) -> list[str]:
        return _LETTERS_PATTERN.findall(self.before.lower())[-_CONTEXT_WORDS:]


def generate_candidates(text: str) -> Iterator[Candidate]:
    """Yield the base spans and all other candidate PII spans in ``text``, deduplicated."""
    unique_spans: dict[tuple[str, int, int], bool] = {}
    for *span, is_base in _iter_candidate_spans(text):
        unique_spans.setdefault(tuple(span), is_base)
    for (kind, start, end), is_base in unique_spans.items():
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        after = text[end : end + 2]
        yield Candidate(kind, start, end, is_base, text[start:end], before, after)


def usual_form(span: Candidate) -> int:
    pattern = _STANDARD_FORMAT_PATTERNS.get(span.kind)
    return int(
        bool(pattern and len(span.value) <= 320 and pattern.fullmatch(span.value))
    )


def check_digits(span: Candidate) -> int:
    """Vote on whether a number passes the checksum, range or length validation for its kind."""
    digits = _NON_DIGIT_PATTERN.sub("", span.value)
    if span.kind == "card":
        # One in ten numbers passes the Luhn check by chance, so abstain on short ones that pass.
        return int(len(digits) >= 16) if _passes_luhn(digits) else -1
    if span.kind == "ip" and "." in span.value:
        octets = (octet.lstrip("0") for octet in span.value.split("."))
        is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    elif span.kind == "phone" and span.value.startswith("+"):
        is_valid = 8 <= len(digits) <= 15
    elif span.kind == "ssn":
        is_valid = not re.match(r"000|666|9|.{3}00|.{5}0000", digits)
    elif span.kind == "iban":
        iban = span.value.replace(" ", "")
        is_valid = (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    else:
        return 0
    return 1 if is_valid else -1


def gazetteer(span: Candidate) -> int:
    words = _LETTERS_PATTERN.findall(span.value.lower())
    if span.kind == "name" and _NON_PERSON_WORDS.intersection(words):
        return -1
    has_known_word = not _KNOWN_WORDS.get(span.kind, set()).isdisjoint(words)
    return int(
        has_known_word or span.value.startswith(_KNOWN_PREFIXES.get(span.kind, ()))
    )


def cue_word(span: Candidate) -> int:
    return int(not _POSITIVE_CUES[span.kind].isdisjoint(span.words_before()))


def counter_cue(span: Candidate) -> int:
    return -int(not _NEGATIVE_CUES.isdisjoint(span.words_before()))


def inside_number(span: Candidate) -> int:
    """Vote -1 if the span is part of a longer number that continues with its last separator."""
    separator = span.value.rstrip(string.digits)[-1:]
    adjacent_matches = _NUMBER_BEFORE.search(span.before), _NUMBER_AFTER.match(
        span.after
    )
    return -int(any(match and match[1] == separator for match in adjacent_matches))


# Maps each labeler to its prior accuracy.
LABELERS = {
    usual_form: 0.7,
    check_digits: 0.95,
    gazetteer: 0.7,
    cue_word: 0.85,
    counter_cue: 0.9,
    inside_number: 0.8,
}


def _iter_candidate_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    # Scan backwards from each domain to find emails without retrying a match at every character.
    lower_bound = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        lower_bound = domain.start()
        if start < lower_bound:
            lower_bound = domain.end()
            yield "email", start, lower_bound, True

    patterns = {"name": _NAME_PATTERN} | (
        {"email": _OBFUSCATED_EMAIL_PATTERN}
        if _OBFUSCATED_AT_PATTERN.search(text)
        else {}
    )
    if any(digit in text for digit in string.digits):
        patterns |= _PATTERNS_WITH_DIGITS
        for kind, pattern in _BASE_PATTERNS.items():
            for match in pattern.finditer(text):
                if (
                    kind != "card"
                    or 13 <= len(_NON_DIGIT_PATTERN.sub("", match[0])) <= 19
                ):
                    candidate = Candidate(kind, *match.span(), False, match[0], "", "")
                    yield kind, *match.span(), check_digits(candidate) > 0
    for kind, pattern in patterns.items():
        for match in pattern.finditer(text):
            yield kind, *match.span(), False


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0
