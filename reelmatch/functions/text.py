"""Text trimming, splitting, tokenization and hashing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    conv,
    encode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

_PADDING = "".join(map(chr, range(0x21)))
_GENRE_SEPARATORS = "|\t\n\x0b\f\r"


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020; Spark's `trim` only strips spaces."""
    return btrim(text, lit(_PADDING))


def split_fields(text: Column, separator: str) -> Column:
    """Split on a character, dropping trailing empty fields. Empty input yields one empty field."""
    pattern = re.escape(separator)
    trimmed = regexp_replace(text, rf"(?<!{pattern}){pattern}++\z", "")
    only_separators = (trimmed == "") & (text != "")
    return when(only_separators, array()).otherwise(split(trimmed, pattern))


def search_tokens(text: Column) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def genre_words(genres: Column) -> Column:
    """Lowercase the genre string and split on pipes and whitespace. Null is treated as empty."""
    text = lower(coalesce(genres, lit("")))
    return split_fields(
        translate(text, _GENRE_SEPARATORS, " " * len(_GENRE_SEPARATORS)), " "
    )


def name_hash(name: Column) -> Column:
    """Compute Java's `String.hashCode`: h = 31 * h + c over UTF-16 code units, wrapped to int32."""
    code_units = regexp_extract_all(F.hex(encode(name, "UTF-16BE")), lit(".{4}"), 0)
    return aggregate(
        code_units,
        lit(0).cast("bigint"),
        lambda acc, code_unit: (acc * 31 + conv(code_unit, 16, 10).cast("bigint"))
        % 2**32,
        lambda acc: (acc + 2**31) % 2**32 - 2**31,
    )
