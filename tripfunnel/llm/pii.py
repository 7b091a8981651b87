"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors: at signs, digits, URL schemes and keywords. A small
parser for each PII kind then expands outwards from its anchor, determines the span boundaries and
validates the candidate. Parsers never rescan consumed input, so run time is linear in text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tripfunnel.llm.texts import make_text_udf

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)

_EMAIL_LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
_STREET_LOOKBEHIND_CHARS = 80

# Patterns for the text around an anchor. All are matched at a fixed position, except the street
# address prefix, which is searched for in a bounded window.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_DIGITS = re.compile(r"(?:[ ().-]*+[0-9])*+")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*+")
_URL_CREDENTIALS = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_KEYWORD_SUFFIX = r"(?ai:\.?(?: (?:number|no|nr|id)\b\.?)?(?: is\b)?[ \t:=#]{0,4})"
_LOCAL_PHONE = re.compile(rf"{_KEYWORD_SUFFIX}(\(?[0-9](?:[ ().-]{{0,2}}[0-9])++)")
_SSN = re.compile(
    rf"{_KEYWORD_SUFFIX}((?!000|666|9)[0-9]{{3}}[ -]?(?!00)[0-9]{{2}}[ -]?[0-9]{{4}})\b"
)
_ACCOUNT = re.compile(rf"{_KEYWORD_SUFFIX}([A-Z]{{0,3}}[0-9](?:[ -]?[0-9])++)\b")
_ASSIGNED_VALUE = re.compile(r"""["']?[ \t]{0,4}[:=][ \t]{0,4}["']?([^\s"',;&]{8,}+)""")
_API_KEY = re.compile(
    r"\b(?:AKIA[A-Z0-9]{16}\b|(?:ghp_|xox[bp]-|sk[_-])[A-Za-z0-9_-]{20,}+)"
)
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z]+\.?|[0-9]+[a-z]{2})){1,4}\Z"
)


class Anchor(NamedTuple):
    """The position of an anchor. Text before ``floor`` was consumed by an earlier match."""

    start: int
    end: int
    floor: int


class ParseResult(NamedTuple):
    """The span a parser consumed and whether it is valid PII. Scanning resumes at ``end``."""

    start: int
    end: int
    is_valid: bool = False


def _expand_left(
    text: str, start: int, min_start: int, allowed_chars: frozenset[str]
) -> int:
    while start > min_start and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _parse_email(
    text: str, at: Anchor, domain_pattern: re.Pattern = _DOMAIN
) -> ParseResult:
    start = _expand_left(text, at.start, at.floor, _EMAIL_LOCAL_CHARACTERS)
    match = start < at.start and domain_pattern.match(text, at.end)
    return (
        ParseResult(start, match.end(), True)
        if match
        else ParseResult(at.start, at.end)
    )


def _parse_obfuscated_email(text: str, at: Anchor) -> ParseResult:
    has_leading_space = text[at.start - 1 : at.start] == " "
    return _parse_email(
        text, at._replace(start=at.start - has_leading_space), _OBFUSCATED_DOMAIN
    )


def _parse_ipv4(text: str, anchor: Anchor) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, anchor.start)
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return ParseResult(
        *match.span(),
        len(octets) == 4
        and all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_card(text: str, anchor: Anchor) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, anchor.start)
    digits = _extract_digits(match[0])
    luhn_sum = sum(digits[::-2]) + sum(sum(divmod(2 * n, 10)) for n in digits[-2::-2])
    return ParseResult(*match.span(), 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, anchor: Anchor) -> ParseResult:
    end = _PHONE_DIGITS.match(text, anchor.end).end()
    return ParseResult(
        anchor.start, end, 8 <= len(_extract_digits(text[anchor.start : end])) <= 15
    )


def _parse_ipv6(text: str, anchor: Anchor) -> ParseResult:
    start = _expand_left(text, anchor.start, anchor.floor, _IPV6_CHARACTERS)
    end = _HEX_GROUPS.match(text, anchor.end).end()
    is_delimited = not (
        text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    )
    if not is_delimited or sum(map(bool, text[start:end].split(":"))) < 3:
        return ParseResult(start, end)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return ParseResult(start, end)
    return ParseResult(start, end, True)


def _parse_url_credentials(text: str, anchor: Anchor) -> ParseResult:
    match = _URL_CREDENTIALS.match(text, anchor.end)
    return (
        ParseResult(*match.span(), True)
        if match
        else ParseResult(anchor.start, anchor.end)
    )


def _parse_iban(text: str, anchor: Anchor) -> ParseResult:
    """Parse the longest IBAN that passes the mod-97 checksum, dropping trailing groups as needed."""
    match = anchor.start >= 2 and _IBAN.match(text, anchor.start - 2)
    candidate = match[0] if match else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return ParseResult(match.start(), match.start() + len(candidate), True)
        candidate = candidate.rpartition(" ")[0]
    return ParseResult(anchor.start, _GROUPED_DIGITS.match(text, anchor.start).end())


def _parse_after_keyword(
    value: re.Pattern, digit_count_range: range, text: str, anchor: Anchor
) -> ParseResult:
    """Parse the value that follows a whole-word keyword match."""
    match = not text[anchor.start - 1 : anchor.start].isalpha() and value.match(
        text, anchor.end
    )
    if not match:
        return ParseResult(anchor.start, anchor.end)
    return ParseResult(
        *match.span(1), len(_extract_digits(match[1])) in digit_count_range
    )


def _parse_secret(text: str, anchor: Anchor) -> ParseResult:
    """Parse a vendor-prefixed API key, or a keyword's assigned value unless purely alphabetic."""
    if match := _API_KEY.match(text, anchor.start):
        return ParseResult(
            *match.span(), match[0].isupper() or bool(_extract_digits(match[0]))
        )
    if match := _ASSIGNED_VALUE.match(text, anchor.end):
        return ParseResult(*match.span(1), not match[1].rstrip(".!?").isalpha())
    return ParseResult(anchor.start, anchor.end)


def _parse_street_address(text: str, anchor: Anchor) -> ParseResult:
    is_street_suffix = (
        text[anchor.start + 1].isupper()
        and not text[anchor.end : anchor.end + 1].isalpha()
    )
    min_start = max(anchor.floor, anchor.start - _STREET_LOOKBEHIND_CHARS)
    match = is_street_suffix and _STREET_ADDRESS_PREFIX.search(
        text, min_start, anchor.start
    )
    return (
        ParseResult(match.start(), anchor.end, True)
        if match
        else ParseResult(anchor.start, anchor.end)
    )


# Maps each PII kind to its parser and its anchors, which must be lowercase.
PII_DETECTORS: dict[str, tuple[Callable[[str, Anchor], ParseResult], Iterable[str]]] = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ipv4, string.digits),
    "card": (_parse_card, string.digits),
    "phone": (_parse_phone, [f"+{digit}" for digit in string.digits]),
    "masked_email": (_parse_obfuscated_email, ["[at]", "(at)"]),
    "ipv6": (_parse_ipv6, [":"]),
    "login": (_parse_url_credentials, ["://"]),
    "iban": (_parse_iban, string.digits),
    "local_phone": (
        partial(_parse_after_keyword, _LOCAL_PHONE, range(7, 16)),
        ["tel", "telephone", "phone", "mobile", "fax"],
    ),
    "ssn": (
        partial(_parse_after_keyword, _SSN, range(9, 10)),
        ["ssn", "social security"],
    ),
    "account": (
        partial(_parse_after_keyword, _ACCOUNT, range(6, 21)),
        ["account", "acct", "routing", "passport"],
    ),
    "secret": (
        _parse_secret,
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api key",
            "apikey",
            "access_key",
        ]
        + ["akia", "ghp_", "xoxb-", "xoxp-", "sk-", "sk_"],
    ),
    "street": (
        _parse_street_address,
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
    ),
}


def find_pii(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace a ``spans`` column with the kind, start and end of every PII match.

    Offsets are in code points and ends are exclusive. Spans are ordered by kind, as listed in
    ``PII_DETECTORS``, and then by start. Spans of the same kind are leftmost, non-overlapping
    matches, and substrings of a candidate that fails validation are not retried. Spans of different
    kinds may overlap. Each row is scanned independently and in full. A null or empty text has no
    spans.
    """
    automaton = _build_anchor_automaton()

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan(automaton, texts)], pa.list_(_SPAN_TYPE)
        )

    find_spans_udf = make_text_udf(
        find_spans, "array<struct<kind:string,start:bigint,end:bigint>>"
    )
    return documents.withColumn("spans", find_spans_udf(make_valid_utf8(text_column)))


def redact_pii(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. A null text stays null.

    Overlapping spans are merged into one placeholder, named after the earliest span. Ties go to the
    longest span.
    """
    automaton = _build_anchor_automaton()

    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_spans(*scan_result) for scan_result in _scan(automaton, texts)],
            pa.string(),
        )

    redact_udf = make_text_udf(redact_texts, "string")
    return documents.withColumn(text_column, redact_udf(make_valid_utf8(text_column)))


def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (_, anchors) in PII_DETECTORS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (*automaton.get(anchor, (len(anchor),)), kind))
    automaton.make_automaton()
    return automaton


def _scan(
    automaton: ahocorasick.Automaton, texts: pa.Array
) -> Iterable[tuple[str | None, list]]:
    """Yield each text with its PII spans."""
    for text, lowercase_text in zip(
        texts.to_pylist(), pc.ascii_lower(texts).to_pylist(), strict=True
    ):
        resume_offsets, spans_by_kind = {}, {}
        for last_index, (length, *kinds) in automaton.iter(lowercase_text or ""):
            start = last_index + 1 - length
            for kind in kinds:
                if start >= (min_start := resume_offsets.get(kind, 0)):
                    result = PII_DETECTORS[kind][0](
                        text, Anchor(start, last_index + 1, min_start)
                    )
                    resume_offsets[kind] = result.end
                    if result.is_valid:
                        spans_by_kind.setdefault(kind, []).append(
                            (kind, result.start, result.end)
                        )
        yield text, [
            span for kind in PII_DETECTORS for span in spans_by_kind.get(kind, ())
        ]


def _redact_spans(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return text and "".join([*parts, text[cursor:]])
