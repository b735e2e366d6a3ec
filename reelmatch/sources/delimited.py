"""Parse delimited lines with no header, quoting or escaping into typed rows."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, inline, split, struct, when

from reelmatch.functions.numeric import parse_decimal, parse_integer
from reelmatch.functions.text import trim_padding
from reelmatch.schemas import MOVIE_TEXT_COLUMNS

FieldParsers = Mapping[str, Callable[[Column], Column]]

# The fields of each record type, in order, mapped to their parsers.
MOVIE_FIELDS: FieldParsers = {
    "mid": parse_integer,
    **dict.fromkeys(MOVIE_TEXT_COLUMNS, trim_padding),
}
RATING_FIELDS: FieldParsers = {
    "uid": parse_integer,
    "mid": parse_integer,
    "score": parse_decimal,
    "ts": parse_integer,
}
TAG_FIELDS: FieldParsers = {
    "uid": parse_integer,
    "mid": parse_integer,
    "tag": trim_padding,
    "ts": parse_integer,
}


@dataclass(frozen=True)
class LineFormat:
    """A delimiter and ordered field parsers. Empty fields are kept; extra fields are ignored."""

    separator: str
    fields: FieldParsers

    def parse(self, lines: DataFrame, column: str) -> DataFrame:
        """Add the typed fields and `reason`, the line's first parse error or null if it is valid.

        The reasons are `too_few_fields` and `bad_<field>`. Supports batch and streaming DataFrames.
        """
        raw_fields = col("_pieces")
        has_too_few_fields = get(raw_fields, len(self.fields) - 1).isNull()
        parsed_fields = [
            parser(get(raw_fields, i)).alias(name)
            for i, (name, parser) in enumerate(self.fields.items())
        ]
        errors = [when(col(name).isNull(), f"bad_{name}") for name in self.fields]
        split_expr = split(column, re.escape(self.separator), len(self.fields) + 1)
        # `inline` blocks predicate pushdown, so each line is split and parsed only once.
        record = inline(
            array(struct(*parsed_fields, has_too_few_fields.alias("_is_short")))
        )
        return (
            lines.withColumn("_pieces", split_expr)
            .select(*lines.columns, record)
            .withColumn(
                "reason", coalesce(when(col("_is_short"), "too_few_fields"), *errors)
            )
            .drop("_is_short")
        )
