"""PII candidate span extraction and weak labeling functions.

A labeler votes 1 for PII, -1 for not PII, or 0 to abstain. No labeler is reliable on its own.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

Span = tuple[int, int]

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3

# Gazetteers: common given names, and sentence or greeting starters that aren't part of a name.
_GIVEN_NAMES = """
    Ahmed Ali Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emma Fatima Francisco Hans Isabel Ivan James Jane Jean Jennifer Jessica João John
    Jorge José Joseph Juan Julia Karl Klaus Laura Linda Lucas Luis Manuel Maria María Marie Mark
    Martin Mary Michael Michel Mohammed Monika Nathalie Olga Patricia Paul Pedro Peter Philippe
    Pierre Priya Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula Wei William
    Wolfgang Yuki
""".split()
_SENTENCE_STARTERS = """
    An Ask Call Contact Das Dear Der Die Dr El Frau From Hello Herr Hi In La Le Les Los Madame
    Monsieur Mr Mrs Ms Prof Señor Señora Thanks The This To
""".split()

# Context keywords indicating that the following number or code is not PII.
_NEGATIVE_KEYWORDS = """
    article build checksum commit doi hash invoice isbn license licensed md model order release
    revision section serial sha sku version
""".split()

_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_TLD_PATTERN = r"(?i).*\b(com|org|net|edu|gov|io|br|de|es|fr|uk)$"
_EMAIL_KEYWORDS = "contact correo courriel email mail mailto write"
_PHONE_KEYWORDS = (
    "call fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)
_DIGIT_PATTERN = re.compile("[0-9]")
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class PiiType:
    """A PII type, with its candidate finder and labeling rules.

    If ``certain`` is set, well-formed candidates count as PII regardless of the labelers' votes.
    ``known`` and ``harmless`` are positive and negative gazetteer patterns, and ``cues`` lists
    context keywords that typically precede this type.
    """

    name: str
    find: Callable[[str], Iterable[Span]]
    cues: str
    known: str
    harmless: str = "(?!)"
    well_formed: Callable[[str], bool] | None = None
    certain: bool = False
    needs_digit: bool = True


class Candidate(NamedTuple):
    """A candidate PII span with its surrounding context."""

    kind: PiiType
    start: int
    end: int
    value: str
    before: str
    after: str

    def words_before(self) -> list[str]:
        """Return the lowercased context words immediately before the span."""
        return _LETTERS_PATTERN.findall(self.before.lower())[-_CONTEXT_WORDS:]

    def words_after(self) -> list[str]:
        """Return the lowercased context words immediately after the span."""
        return _LETTERS_PATTERN.findall(self.after.lower())[:_CONTEXT_WORDS]


def _make_regex_finder(
    pattern: str, *prefilters: str
) -> Callable[[str], Iterable[Span]]:
    """Build a regex span finder that skips texts containing none of ``prefilters``, if given."""
    regex = re.compile(pattern)

    def find_spans(text: str) -> Iterable[Span]:
        if prefilters and not any(substring in text for substring in prefilters):
            return ()
        return (match.span() for match in regex.finditer(text))

    return find_spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning outward from the @ to keep the runtime linear on long words."""
    prev_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield start, prev_end


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


PII_TYPES = (
    PiiType(
        "email",
        _find_emails,
        cues=_EMAIL_KEYWORDS,
        known=_EMAIL_TLD_PATTERN,
        harmless=r"(?i)no-?reply@|.*\.(gif|jpe?g|png|svg)$",
        well_formed=lambda value: True,
        certain=True,
        needs_digit=False,
    ),
    PiiType(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        cues="address client host ip login server",
        known=r"([1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
        harmless=r"(0|127|255)\.",
        well_formed=_is_ipv4,
        certain=True,
    ),
    PiiType(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        cues="amex card carte credit karte mastercard tarjeta visa",
        known=r"(?=.{13})(3[47]|4|5[1-5]|6011|65)",
        well_formed=_is_card,
        certain=True,
    ),
    PiiType(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        cues=_PHONE_KEYWORDS,
        known=r"\+(1|7|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
        well_formed=lambda value: 9 <= len(_DIGIT_PATTERN.findall(value)) <= 15,
        certain=True,
    ),
    PiiType(
        "spelled_email",
        _make_regex_finder(
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)+",
            "[at]",
            "(at)",
        ),
        cues=_EMAIL_KEYWORDS,
        known=_EMAIL_TLD_PATTERN,
        well_formed=lambda value: value[-2:].isalpha(),
        needs_digit=False,
    ),
    PiiType(
        "ipv6",
        _make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])", ":"
        ),
        cues="address client host ip ipv login server",
        known="[23][0-9A-Fa-f]{3}:",
        well_formed=_is_ipv6,
    ),
    PiiType(
        "local_phone",
        _make_regex_finder(
            r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"
        ),
        cues=_PHONE_KEYWORDS,
        known=r"\(?[2-9][0-8][0-9]",
        harmless=r"\(?8(00|33|44|55|66|77|88)",
        well_formed=lambda value: min(_DIGIT_PATTERN.findall(value)[0:4:3]) >= "2",
    ),
    PiiType(
        "national_id",
        _make_regex_finder(r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}\b"),
        cues="security social ssn taxpayer",
        known="[0-7]",
        well_formed=lambda value: not re.search("^(000|666|9)|-00-|0000$", value),
    ),
    PiiType(
        "bank_account",
        _make_regex_finder(
            r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        cues="account bank compte cuenta iban konto",
        known="AT|BE|BR|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE",
        well_formed=_is_iban,
    ),
    PiiType(
        "secret",
        _make_regex_finder(
            r"(?a)(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}"
        ),
        cues="apikey bearer key passwd password pwd secret token",
        known="AKIA|AIza|ghp_|sk[-_]|xox[abp]-",
    ),
    PiiType(
        "name",
        _make_regex_finder(
            rf"([A-Z](?<!\w[A-Z])(?<!(?=(?:{'|'.join(_SENTENCE_STARTERS)}) ).)[a-zß-ÿ]++) (?!\1\b)"
            r"[A-Z][a-zß-ÿ]++\b"
        ),
        cues="author dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed",
        known=f"({'|'.join(_GIVEN_NAMES)}) ",
        harmless=f"(?!({'|'.join(_GIVEN_NAMES)}) )",
        needs_digit=False,
    ),
)


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield each PII type's leftmost non-overlapping matches, in ``PII_TYPES`` order."""
    has_digit = any(digit in text for digit in string.digits)
    for pii_type in PII_TYPES:
        if has_digit or not pii_type.needs_digit:
            for start, end in pii_type.find(text):
                before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + _CONTEXT_CHARACTERS]
                yield Candidate(pii_type, start, end, text[start:end], before, after)


def by_format(candidate: Candidate) -> int:
    """Vote on whether the span passes its type's checksum or range check, if it has one."""
    validator = candidate.kind.well_formed
    return 0 if validator is None else 1 if validator(candidate.value) else -1


def by_pattern(candidate: Candidate) -> int:
    """Vote against placeholders such as 000-00-0000 and substrings of longer codes or paths."""
    is_placeholder = len(set(re.findall(r"\w", candidate.value))) <= 2
    is_embedded = re.search(r"[\w/]\Z", candidate.before) or re.match(
        r"[\w/]|-\d", candidate.after
    )
    return -1 if is_placeholder or is_embedded else 0


def by_gazetteer(candidate: Candidate) -> int:
    """Vote by known prefixes and suffixes; a ``harmless`` match takes precedence."""
    if re.match(candidate.kind.harmless, candidate.value):
        return -1
    return 1 if re.match(candidate.kind.known, candidate.value) else 0


def by_context(candidate: Candidate) -> int:
    """Vote by the nearest positive or negative context keyword before the span."""
    for word in reversed(candidate.words_before()):
        if word in candidate.kind.cues.split():
            return 1
        if word in _NEGATIVE_KEYWORDS:
            return -1
    return 0


LABELERS = (by_format, by_pattern, by_gazetteer, by_context)
