"""PII detection and redaction using anchor matching.

A single Aho-Corasick pass over a text finds the anchors: at-signs, plus signs, digits, URL schemes
and cue words. A small parser for each PII kind then expands the anchor to a candidate span and
validates it. Within a kind, candidates are consumed left to right and never overlap, and substrings
of an invalid candidate are not retried, so each parser scans a text at most once. As a result, a
card or phone number adjacent to another number fails validation; separate kinds handle those cases.
"""

import string
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.arrays import to_python_list
from paytally.llm.tasks import limit_arrow_batch_size, map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
_VARIANT_KINDS = ("other_email", "other_card", "other_phone")
PII_KINDS = (*BASE_KINDS, *_VARIANT_KINDS, "url", "handle", "account", "secret")

# Anchors must be lowercase. A cue is a keyword that precedes a sensitive value.
_PHONE_CUES = (
    "tel tél phone telephone téléphone telefon telefone teléfono mobile fax".split()
)
_ACCOUNT_CUES = ("iban", "account", "acct", "ssn", "social security", "cpf", "passport")
_SECRET_CUES = (
    "token secret password passwd api_key api-key apikey access_key secret_key".split()
)
# Obfuscated forms of "@" and ".", used to hide email addresses from crawlers.
_SPELLED_ATS = ("[at]", "(at)")
_SPELLED_DOTS = ("[dot]", "(dot)", " [dot] ", " (dot) ")
# Optional words between a cue and its value, matched in this order.
_FILLER_WORDS = ("number", "no", "nr", "id", "is")
# Query parameters that mark a URL as PII, matched by exact name or by suffix.
_SENSITIVE_PARAMS = {"user", "username", "session", "key"}
_SENSITIVE_PARAM_SUFFIXES = ("email", "phone", *_SECRET_CUES)

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | set(string.ascii_letters)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
# Latin letters only: in scripts without spaces, the end of an address cannot be determined.
_ACCENTED_CHARS = frozenset(filter(str.isalpha, map(chr, range(0xC0, 0x250))))
_ACCENTED_DOMAIN_LABEL_CHARS = _DOMAIN_LABEL_CHARS | _ACCENTED_CHARS
_IDENTIFIER_CHARS = _ALPHANUMERIC | {"_"}
_SCHEME_CHARS = _ALPHANUMERIC | {"+"}
_CUE_SEPARATOR_CHARS = frozenset(string.whitespace + "_.:=#\"'")
_PHONE_CHARS = _DIGITS | set(" ().-")
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | set("-._~+/=@!#$%^*")


class Span(NamedTuple):
    """A PII match at ``text[start:end]``, with offsets in code points."""

    kind: str
    start: int
    end: int


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match in ``text``.

    The full text is scanned. Spans are sorted by ``PII_KINDS`` order and then by start offset, and
    spans of different kinds may overlap. Null or empty text yields no spans. Duplicate rows and
    other columns are preserved.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        return pa.array(
            map(PiiScanner().find, to_python_list(texts.fill_null(""))),
            pa.list_(span_type),
        )

    limit_arrow_batch_size(docs.sparkSession)
    schema = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn("spans", map_texts(detect_batch, schema))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping matches are merged into one placeholder, named after the earliest match (the longest
    on ties). Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        find_spans = PiiScanner().find
        scanned = (
            (text, find_spans(text)) for text in to_python_list(texts.fill_null(""))
        )
        # Most texts contain no PII; return null for those to avoid serializing them back to the JVM.
        return pa.array(
            (_mask_spans(text, spans) if spans else None for text, spans in scanned),
            "str",
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "text", F.coalesce(map_texts(redact_batch, "string"), "text")
    )


class PiiScanner:
    """Scans text with an Aho-Corasick automaton that maps each anchor to its parsers."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for kind, anchors, parse in _PARSERS:
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parse))
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[Span]:
        """Return the PII spans in ``text``."""
        # bytes.lower() only affects ASCII letters, so character offsets are preserved.
        text = text.encode().lower().decode()
        spans, consumed = [], dict.fromkeys(PII_KINDS, 0)
        for last_index, (length, parsers) in self._automaton.iter(text):
            anchor_start = last_index + 1 - length
            for kind, parse in parsers:
                if anchor_start < consumed[kind]:
                    continue
                if candidate := parse(
                    _Anchor(text, anchor_start, last_index + 1, consumed[kind])
                ):
                    start, consumed[kind], is_valid = candidate
                    if is_valid:
                        spans.append(Span(kind, start, consumed[kind]))
        return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


class _Anchor(NamedTuple):
    """An anchor match at ``text[start:end]``. Candidates must not start before offset ``floor``."""

    text: str
    start: int
    end: int
    floor: int


# Parser result: (start, end, is_valid), or None if there is no candidate.
_Candidate = tuple[int, int, bool] | None


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _skip_chars(text: str, pos: int, allowed) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _skip_groups(text: str, pos: int, allowed, separators: str, most: int = -1) -> int:
    """Return the offset after up to ``most`` runs of allowed characters joined by single separators."""
    end = _skip_chars(text, pos, allowed)
    while pos < end and (most := most - 1) and text[end + 1 : end + 2] in allowed:
        if text[end] not in separators:
            break
        end = _skip_chars(text, end + 1, allowed)
    return end


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in _DIGITS]


def _parse_email(anchor: _Anchor) -> _Candidate:
    text, start = anchor.text, anchor.start
    while start > anchor.floor and text[start - 1] in _EMAIL_LOCAL_CHARS:
        start -= 1
    end = _skip_groups(text, anchor.end, _DOMAIN_LABEL_CHARS, ".")
    return (
        (start, end, True)
        if start < anchor.start and "." in text[anchor.end : end]
        else None
    )


def _parse_email_variant(anchor: _Anchor) -> _Candidate:
    """Parse an email address that contains accented letters or is obfuscated, e.g. with ``[at]``."""
    text = anchor.text
    is_obfuscated = anchor.end - anchor.start > 1
    start = local_end = anchor.start - (
        is_obfuscated and text.endswith(" ", 0, anchor.start)
    )
    while start > anchor.floor and (
        text[start - 1] in _EMAIL_LOCAL_CHARS or text[start - 1] in _ACCENTED_CHARS
    ):
        start -= 1
    pos = end = anchor.end + (is_obfuscated and text.startswith(" ", anchor.end))
    num_labels = 0
    while text[pos : pos + 1] in _ACCENTED_DOMAIN_LABEL_CHARS:
        end, num_labels = (
            _skip_chars(text, pos, _ACCENTED_DOMAIN_LABEL_CHARS),
            num_labels + 1,
        )
        pos = end + next(
            (len(dot) for dot in (".", *_SPELLED_DOTS) if text.startswith(dot, end)), 0
        )
    if start >= local_end or num_labels < 2:
        return None
    return start, end, is_obfuscated or not text[start:end].isascii()


def _parse_ip(anchor: _Anchor) -> _Candidate:
    end = _skip_groups(anchor.text, anchor.start, _DIGITS, ".", most=4)
    octets = [octet.lstrip("0") for octet in anchor.text[anchor.start : end].split(".")]
    is_valid = len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )
    return anchor.start, end, is_valid


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_card(anchor: _Anchor) -> _Candidate:
    end = _skip_groups(anchor.text, anchor.start, _DIGITS, " -")
    return anchor.start, end, _is_card_number(anchor.text[anchor.start : end])


def _parse_card_among_numbers(anchor: _Anchor) -> _Candidate:
    text = anchor.text
    start = anchor.start
    end = _skip_chars(anchor.text, anchor.start, _DIGITS)
    contexts = text[max(start - 2, 0) : start][::-1], text[end : end + 2]
    has_adjacent_number = any(
        context[1:] in _DIGITS and context[0] in " -" for context in contexts
    )
    return start, end, has_adjacent_number and _is_card_number(text[start:end])


def _read_phone_number(text: str, start: int) -> str:
    return text[start : _skip_chars(text, start, _PHONE_CHARS)].rstrip(" ().-")


def _parse_phone(anchor: _Anchor) -> _Candidate:
    number = _read_phone_number(anchor.text, anchor.end)
    is_valid = number[:1] in _DIGITS and 9 <= len(_extract_digits(number)) <= 15
    return anchor.start, anchor.end + len(number), is_valid


def _parse_phone_before_numbers(anchor: _Anchor) -> _Candidate:
    groups = _read_phone_number(anchor.text, anchor.end).split(" ")
    cumulative_digits = list(
        accumulate(len(_extract_digits(group)) for group in groups)
    )
    number = " ".join(groups[: bisect_right(cumulative_digits, 15)]).rstrip(" ().-")
    is_valid = (
        cumulative_digits[-1] > 15
        and number[:1] in _DIGITS
        and len(_extract_digits(number)) >= 9
    )
    return anchor.start, anchor.end + len(number), is_valid


def _parse_url(anchor: _Anchor) -> _Candidate:
    """Parse a URL, treating it as PII if it has a userinfo component or a sensitive query parameter."""
    text, start = anchor.text, anchor.start
    while start > anchor.floor and text[start - 1] in _SCHEME_CHARS:
        start -= 1
    rest = text[anchor.end : _skip_chars(text, anchor.end, _URL_CHARS)].rstrip(
        ".,;:!?*"
    )
    address, _, query = rest.partition("?")
    param_names = {
        pair.partition("=")[0] for pair in query.split("&") if pair.partition("=")[2]
    }
    is_sensitive = (
        name in _SENSITIVE_PARAMS or name.endswith(_SENSITIVE_PARAM_SUFFIXES)
        for name in param_names
    )
    return (
        start,
        anchor.end + len(rest),
        "@" in address.partition("/")[0] or any(is_sensitive),
    )


def _parse_handle(anchor: _Anchor) -> _Candidate:
    text = anchor.text
    end = _skip_chars(anchor.text, anchor.end, _IDENTIFIER_CHARS)
    is_standalone = (
        text[anchor.start - 1 : anchor.start] == " " and text[end : end + 1] != "("
    )
    is_username = 3 <= end - anchor.end <= 30 and text[anchor.end].isalpha()
    is_domain = (
        text[end : end + 1] == "." and text[end + 1 : end + 2] in _DOMAIN_LABEL_CHARS
    )
    return anchor.start, end, is_standalone and is_username and not is_domain


def _find_value_after_cue(anchor: _Anchor) -> int | None:
    """Return the value's offset in e.g. ``account no. 123``, or None if the cue is not a whole word."""
    text = anchor.text
    prev_char = text[anchor.start - 1 : anchor.start]
    next_char = text[anchor.end : anchor.end + 1]
    if prev_char.isalpha() or next_char.isalpha():
        return None
    pos = _skip_chars(text, anchor.end, _CUE_SEPARATOR_CHARS)
    for filler in _FILLER_WORDS:
        end = pos + len(filler)
        if text.startswith(filler, pos) and text[end : end + 1] in _CUE_SEPARATOR_CHARS:
            pos = _skip_chars(text, end, _CUE_SEPARATOR_CHARS)
    return pos


def _parse_local_phone(anchor: _Anchor) -> _Candidate:
    if (start := _find_value_after_cue(anchor)) is None:
        return None
    number = _read_phone_number(anchor.text, start)
    return start, start + len(number), 7 <= len(_extract_digits(number)) <= 15


def _parse_account(anchor: _Anchor) -> _Candidate:
    if (start := _find_value_after_cue(anchor)) is None:
        return None
    if iban := _match_iban_prefix(anchor.text[start : start + 43]):
        return start, start + len(iban), True
    end = _skip_groups(anchor.text, start, _ALPHANUMERIC, ".-/")
    if end - start < 6 and anchor.text[start:end].isdigit():
        end = _skip_groups(anchor.text, start, _DIGITS, " ")
    requires_checksum = anchor.text.startswith("iban", anchor.start)
    return (
        start,
        end,
        not requires_checksum
        and 6 <= len(_extract_digits(anchor.text[start:end])) <= 20,
    )


def _match_iban_prefix(value: str) -> str:
    """Return the longest prefix of whole groups that is a valid IBAN (ISO 13616), or an empty string."""
    groups = value[: _skip_groups(value, 0, _ALPHANUMERIC, " ")].split(" ")
    while (
        len(iban := "".join(groups)) >= 15
        and iban[:2].isalpha()
        and iban[2:4].isdigit()
    ):
        number = int(
            "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
        )
        if len(iban) <= 34 and number % 97 == 1:
            return " ".join(groups)
        groups.pop()
    return ""


def _parse_secret(anchor: _Anchor) -> _Candidate:
    start = _skip_chars(anchor.text, anchor.end, " :=\"'")
    if not {":", "="} & set(anchor.text[anchor.end : start]):
        return None
    return _parse_secret_at(anchor.text, start)


def _parse_bearer_token(anchor: _Anchor) -> _Candidate:
    return _parse_secret_at(anchor.text, anchor.end)


def _parse_secret_at(text: str, start: int) -> _Candidate:
    value = text[start : _skip_chars(text, start, _SECRET_CHARS)].rstrip(".")
    return start, start + len(value), len(value) >= 8 and not _DIGITS.isdisjoint(value)


_PARSERS = (
    ("email", "@", _parse_email),
    ("ip", string.digits, _parse_ip),
    ("card", string.digits, _parse_card),
    ("phone", "+", _parse_phone),
    ("other_email", ["@", *_SPELLED_ATS], _parse_email_variant),
    ("other_card", string.digits, _parse_card_among_numbers),
    ("other_phone", "+", _parse_phone_before_numbers),
    ("other_phone", _PHONE_CUES, _parse_local_phone),
    ("url", ["://"], _parse_url),
    ("handle", "@", _parse_handle),
    ("account", _ACCOUNT_CUES, _parse_account),
    ("secret", _SECRET_CUES, _parse_secret),
    ("secret", ["bearer "], _parse_bearer_token),
)
