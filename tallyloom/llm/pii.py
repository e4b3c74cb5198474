"""PII detection by anchor matching and expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords
such as "IBAN". A small parser expands each anchor into a candidate span, which is then validated.
Text between anchors is not rescanned, and no shuffle is needed.
"""

import ipaddress
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import text_or_empty

_DIGITS = frozenset(digits)
_DOMAIN_LABEL_CHARS = frozenset(ascii_letters + digits + "-")
_EMAIL_LOCAL_CHARS = _DOMAIN_LABEL_CHARS | frozenset("._%+")
_URL_USERINFO_CHARS = _EMAIL_LOCAL_CHARS | frozenset("~!$&'*=:")
_PHONE_CHARS = frozenset(digits + " ().-")
_IBAN_CHARS = frozenset(ascii_uppercase + digits)
_IPV6_TOKEN_CHARS = _DOMAIN_LABEL_CHARS | frozenset(":")
_KEYWORD_SEPARATORS = frozenset(" :#.")
_MAX_IBAN_LENGTH = 34

Bounds = tuple[int, int]


class PiiType(NamedTuple):
    """Detection rules for one type of PII.

    Attributes:
        name: Label given to spans of this type.
        anchors: Literal strings. Every occurrence must contain or follow one of them.
        expand: Takes the text, the anchor's bounds and ``floor``, the end of this type's previous
            candidate. Returns the bounds of a candidate starting at or after ``floor``, or None.
        is_valid: Returns whether to report a candidate. Scanning resumes after it either way.
    """

    name: str
    anchors: Sequence[str]
    expand: Callable[[str, Bounds, int], Bounds | None]
    is_valid: Callable[[str], bool] = bool


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _iter_group_ends(
    text: str, pos: int, allowed: frozenset[str], separators: str
) -> Iterator[int]:
    """Yield the end of each group of allowed characters joined by single separators from ``pos``."""
    while (end := _scan_forward(text, pos, allowed)) > pos:
        yield end
        if end == len(text) or text[end] not in separators:
            return
        pos = end + 1


def _extract_digits(candidate: str) -> list[int]:
    return [int(char) for char in candidate if char in _DIGITS]


def _expand_email(text: str, anchor: Bounds, floor: int) -> Bounds | None:
    start = _scan_backward(text, anchor[0], _EMAIL_LOCAL_CHARS, floor)
    label_ends = list(_iter_group_ends(text, anchor[1], _DOMAIN_LABEL_CHARS, "."))
    return (
        (start, label_ends[-1]) if start < anchor[0] and len(label_ends) > 1 else None
    )


def _expand_ip(text: str, anchor: Bounds, floor: int) -> Bounds | None:
    start = _scan_backward(text, anchor[0], _DIGITS, floor)
    octet_ends = list(islice(_iter_group_ends(text, start, _DIGITS, "."), 4))
    return (start, octet_ends[-1]) if len(octet_ends) == 4 else None


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _expand_number(text: str, anchor: Bounds, floor: int) -> Bounds | None:
    group_ends = list(_iter_group_ends(text, anchor[0], _DIGITS, " -"))
    return (anchor[0], group_ends[-1]) if group_ends else None


def _is_card(candidate: str) -> bool:
    """Return whether the candidate has 13 to 19 digits and passes the Luhn check."""
    card_digits = _extract_digits(candidate)
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    return (
        13 <= len(card_digits) <= 19
        and (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0
    )


def _expand_phone(text: str, anchor: Bounds, floor: int) -> Bounds | None:
    start = anchor[0]
    untrimmed_end = _scan_forward(
        text, start + text.startswith("+", start), _PHONE_CHARS
    )
    end = _scan_backward(text, untrimmed_end, _PHONE_CHARS - _DIGITS, start)
    return (start, end) if end > start else None


def _expand_ipv6(text: str, anchor: Bounds, floor: int) -> Bounds:
    """Expand to the whole token to avoid matching an address inside a longer identifier."""
    return _scan_backward(text, anchor[0], _IPV6_TOKEN_CHARS, floor), _scan_forward(
        text, anchor[1], _IPV6_TOKEN_CHARS
    )


def _is_ipv6(candidate: str) -> bool:
    """Validate an IPv6 address, requiring at least three groups to exclude ``::`` in source code."""
    if sum(map(bool, candidate.split(":"))) < 3:
        return False
    try:
        return bool(ipaddress.IPv6Address(candidate))
    except ValueError:
        return False


def _expand_login(text: str, anchor: Bounds, floor: int) -> Bounds | None:
    end = _scan_forward(text, anchor[1], _URL_USERINFO_CHARS)
    return (anchor[1], end) if text.startswith("@", end) else None


def _expand_iban(text: str, anchor: Bounds, floor: int) -> Bounds | None:
    """Find the longest run of groups with a valid checksum, since an uppercase word may follow."""
    start = anchor[0]
    lookahead = text[start : start + 2 * _MAX_IBAN_LENGTH]
    valid_ends = [
        end
        for end in _iter_group_ends(lookahead, 0, _IBAN_CHARS, " ")
        if _is_iban(lookahead[:end])
    ]
    return (start, start + valid_ends[-1]) if valid_ends else None


def _is_iban(candidate: str) -> bool:
    """Validate an IBAN's length, country and check digit format, and mod-97 checksum (ISO 13616)."""
    iban = candidate.replace(" ", "")
    if not (
        15 <= len(iban) <= _MAX_IBAN_LENGTH
        and iban[:2].isalpha()
        and iban[2:4].isdigit()
    ):
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_ssn(candidate: str) -> bool:
    """Return whether the candidate has nine digits with a valid area, group and serial number."""
    ssn = "".join(map(str, _extract_digits(candidate)))
    area, group, serial = ssn[:3], ssn[3:5], ssn[5:]
    has_valid_parts = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return len(ssn) == 9 and has_valid_parts


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda candidate: min_digits <= len(_extract_digits(candidate)) <= max_digits


def _build_keyword_pii_type(
    name: str,
    keywords: Sequence[str],
    expand: Callable[[str, Bounds, int], Bounds | None],
    is_valid: Callable[[str], bool] = bool,
) -> PiiType:
    """Build a PII type whose value follows a keyword in lower, upper, title or sentence case."""

    def expand_after_keyword(text: str, anchor: Bounds, floor: int) -> Bounds | None:
        if text[anchor[0] - 1 : anchor[0]].isalnum():
            return None
        start = _scan_forward(text, anchor[1], _KEYWORD_SEPARATORS)
        return (
            None if text.startswith("+", start) else expand(text, (start, start), floor)
        )

    case_fns = (str.lower, str.upper, str.title, str.capitalize)
    return PiiType(
        name,
        sorted({case_fn(keyword) for keyword in keywords for case_fn in case_fns}),
        expand_after_keyword,
        is_valid,
    )


BASE_PII_TYPES = (
    PiiType("email", ["@"], _expand_email),
    PiiType("ip", [f".{digit}" for digit in digits], _expand_ip, _is_ip),
    PiiType("card", list(digits), _expand_number, _is_card),
    PiiType(
        "phone",
        [f"+{digit}" for digit in digits],
        _expand_phone,
        _digit_count_validator(9, 15),
    ),
)
PII_TYPES = (
    *BASE_PII_TYPES,
    PiiType("ipv6", [":"], _expand_ipv6, _is_ipv6),
    PiiType("login", ["http://", "https://", "ftp://", "ssh://"], _expand_login),
    _build_keyword_pii_type(
        "local_phone",
        ["tel", "phone", "mobile", "fax"],
        _expand_phone,
        _digit_count_validator(7, 15),
    ),
    _build_keyword_pii_type("iban", ["iban"], _expand_iban),
    _build_keyword_pii_type(
        "ssn", ["ssn", "social security number"], _expand_number, _is_ssn
    ),
    _build_keyword_pii_type(
        "account",
        ["account no", "account number", "acct"],
        _expand_number,
        _digit_count_validator(6, 17),
    ),
)


class PiiScanner:
    """Scans text for PII using an Aho-Corasick automaton built from the given types' anchors."""

    def __init__(self, pii_types: Sequence[PiiType] = PII_TYPES) -> None:
        if not pii_types:
            raise ValueError("a scan for personal data needs at least one kind")
        self._kinds = pii_types
        type_ids_by_anchor = defaultdict(list)
        for type_id, pii_type in enumerate(pii_types):
            for anchor in pii_type.anchors:
                type_ids_by_anchor[anchor].append(type_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, type_ids in type_ids_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), type_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each valid candidate, ordered by type and then start."""
        floors, matches = [0] * len(self._kinds), []
        for last_index, (length, type_ids) in self._anchors.iter(text):
            anchor = last_index + 1 - length, last_index + 1
            for type_id in type_ids:
                pii_type = self._kinds[type_id]
                floor = floors[type_id]
                if anchor[0] >= floor and (
                    bounds := pii_type.expand(text, anchor, floor)
                ):
                    floors[type_id] = bounds[1]
                    if pii_type.is_valid(text[slice(*bounds)]):
                        matches.append((type_id, *bounds))
        return [
            (self._kinds[type_id].name, start, end)
            for type_id, start, end in sorted(matches)
        ]


def detect_pii(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES, text_column: str = "text"
) -> DataFrame:
    """Add a ``personal_data`` column of PII spans, ordered by type and then start.

    Each span has a ``kind`` and code point offsets. Spans of the same kind are leftmost,
    non-overlapping matches; spans of different kinds may overlap. To redact them, see
    :func:`tallyloom.llm.spans.redact`. Rows are scanned independently, so duplicates are preserved.
    Null or empty text has no spans. Other columns pass through, except that an existing
    ``personal_data`` column is overwritten.
    """
    scanner = PiiScanner(pii_types)
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def personal_data(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.spans(text.as_py()) for text in texts], spans_type)

    return docs.withColumn("personal_data", personal_data(text_or_empty(text_column)))
