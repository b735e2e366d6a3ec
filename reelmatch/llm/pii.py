"""Detection of plain and obfuscated PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from reelmatch.llm import arrays

KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind only prevents retrying a failed match within the same run of digits.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic, Greek and punctuation homoglyphs, mapped to their ASCII equivalents.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТХаеорсухѕіј", "ABEKMHOPCTXaeopcyxsij")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινο", "ABEZHIKMNOPTYXaivo")),
    **dict(zip("‐‒–—−。", "-----.")),
}
# The names of the digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Listing both cases of the first letter rejects non-matches much faster than IGNORECASE.
_DIGIT_NAME_PATTERN = "|".join(
    f"[{name[0]}{name[0].upper()}](?i:{name[1:]})" for name in _DIGITS_BY_NAME
)

_DOT_PATTERN = r" ?[\[({<] ?(?:dot|point|punkt|punto|\.) ?[\])}>] ?| dot |_dot_"
# A bare "at" is an ordinary word, so only match it when the following domain is also obfuscated.
_AT_PATTERN = rf" ?[\[({{<] ?(?:at|arobase|arroba|@) ?[\])}}>] ?| @ |_at_| at (?=[a-z0-9.-]+(?:{_DOT_PATTERN}))"
_SYMBOL_PATTERNS = {
    ".": _DOT_PATTERN,
    "@": _AT_PATTERN,
    "+": r"\bplus ?(?=[0-9])",
    "-": r"(?<=[0-9]) dash (?=[0-9])",
}
# Prefixes of all the symbol patterns, used as a lookahead to reject most positions quickly.
_SYMBOL_START_PATTERN = r"[\[({<_]| [\[({<@]| at | d[ao]|plus"

_SPAN_SCHEMA = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.struct({"spans": pa.list_(_SPAN_SCHEMA), "redacted": pa.string()})


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame, output: str = "pii") -> DataFrame:
    """Add a struct column with the PII `spans` in each text and the `redacted` text.

    Each span has a `kind`, `start` and `end` code point offsets into the original text, and a
    `disguised` flag for obfuscated matches. Detection runs on the original text first, then again
    after transducers normalize homoglyphs and spelled-out digits and symbols. Second-pass matches
    are mapped back to the original offsets and added unless a plain span of the same kind covers
    them. Spans are sorted by start, kind and end, and spans of different kinds may overlap.

    Null or empty text has no spans and is returned unchanged. Texts are scanned in linear time and
    never truncated. Rows are scanned independently, duplicates included. Empty input returns no
    rows.
    """
    scan_udf = arrays.make_text_udf(
        _scan_texts, from_arrow_type(_RESULT_SCHEMA).simpleString()
    )
    result = col(output)
    redacted = coalesce(result["redacted"], "text")
    scanned = docs.withColumn(output, scan_udf("text"))
    return scanned.withColumn(output, result.withField("redacted", redacted))


@dataclass(frozen=True)
class RewrittenText:
    """Rewritten text and its edits, each stored as `(start, end, source_start, source_end)`."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_range(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty range in the rewritten text back to its range in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        n_before = bisect_right(self.edits, offset, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[n_before - 1] if n_before else (0, 0, 0, 0)
        )
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces pattern matches from left to right and records their source offsets."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def __call__(self, source: str) -> RewrittenText:
        parts, edits = [], []
        read_offset = write_offset = 0
        for match in self.pattern.finditer(source):
            if (replacement := self.replace(match)) != match[0]:
                parts += [source[read_offset : match.start()], replacement]
                start = write_offset + match.start() - read_offset
                read_offset = match.end()
                write_offset = start + len(replacement)
                edits.append((start, write_offset, *match.span()))
        return RewrittenText("".join([*parts, source[read_offset:]]), edits)


def _as_ascii(match: re.Match) -> str:
    """Normalize a character to its ASCII equivalent, if any. Invisible characters are dropped."""
    category = unicodedata.category(match[0])
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(match[0]))
    normalized = unicodedata.normalize("NFKC", match[0])
    return (
        normalized
        if len(normalized) == 1 and normalized.isascii()
        else _HOMOGLYPHS.get(normalized, match[0])
    )


TRANSDUCERS = (
    Transducer(re.compile(r"[^\x00-\x7F]"), _as_ascii),
    Transducer(
        re.compile(
            rf"(?<!\w)({_DIGIT_NAME_PATTERN})\b(?:(?:, |[ -])(?=(?:{_DIGIT_NAME_PATTERN})\b))?"
        ),
        lambda match: _DIGITS_BY_NAME.get(match[1].lower(), match[0]),
    ),
    Transducer(
        re.compile(
            rf"(?={_SYMBOL_START_PATTERN})(?:({')|('.join(_SYMBOL_PATTERNS.values())}))",
            re.IGNORECASE,
        ),
        lambda match: list(_SYMBOL_PATTERNS)[match.lastindex - 1],
    ),
)


def find_spans(text: str) -> list[Span]:
    """Return the plain and obfuscated PII spans in `text`."""
    plain_spans = list(find_plain_spans(text))
    rewrites = [RewrittenText(text, [])]
    for transducer in TRANSDUCERS:
        rewrites.append(transducer(rewrites[-1].text))
    spans = list(plain_spans)
    if rewrites[-1].text != text:
        plain_spans.sort()
        for kind, start, end, _ in find_plain_spans(rewrites[-1].text):
            # Skip false positives from times and prices, such as "lunch @ 12.30".
            if kind == "email" and not rewrites[-1].text[end - 2 : end].isalpha():
                continue
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_range(start, end)
            if not _is_covered(Span(kind, start, end), plain_spans):
                spans.append(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        # Search backwards from the "@" to keep the scan linear on long runs of letters.
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _is_covered(span: Span, sorted_spans: list[Span]) -> bool:
    n_before = bisect_right(sorted_spans, span[:2], key=lambda other: other[:2])
    preceding = sorted_spans[n_before - 1] if n_before else None
    return (
        preceding is not None
        and preceding.kind == span.kind
        and preceding.end >= span.end
    )


def _redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag such as `[EMAIL]`. Overlapping spans merge under the first tag."""
    parts, read_offset = [], 0
    for span in spans:
        if span.start >= read_offset:
            parts += [text[read_offset : span.start], f"[{span.kind.upper()}]"]
        read_offset = max(read_offset, span.end)
    return "".join([*parts, text[read_offset:]])


def _scan_texts(texts: pa.Array) -> pa.Array:
    """Scan a batch for PII. `redacted` is null for unchanged texts to avoid sending them back."""
    scanned = ((text, find_spans(text)) for text in texts.to_pylist())
    rows = [(spans, _redact(text, spans) if spans else None) for text, spans in scanned]
    return pa.array(rows, _RESULT_SCHEMA)
