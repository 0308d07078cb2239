"""Text expressions for display columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampType


def first_non_empty(*cols: Column) -> Column:
    """First value that is neither null nor empty text, else ''."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols], F.lit(""))


def ellipsize(text: Column, width: int = 150) -> Column:
    """Cut text longer than ``width`` code points to ``width - 3`` plus '...'."""
    t = F.coalesce(text, F.lit(""))
    return F.when(F.char_length(t) > width,
                  F.concat(F.substring(t, 1, width - 3), F.lit("..."))).otherwise(t)


def title_case(text: Column) -> Column:
    """Capitalise each run of letters and lower-case its remaining letters.

    ``initcap`` only splits on spaces; here a word is any run of letters, so
    'north-west' becomes 'North-West', as Python's ``str.title`` does.
    """
    pieces = F.regexp_extract_all(text, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(p.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(p, 1, 1)),
                                  F.lower(F.substring(p, 2, 1 << 30))))
        .otherwise(p))
    return F.when(text.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def fixed(value: Column, decimals: int) -> Column:
    """Number text with ``decimals`` places, rounded half to even, no grouping."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", value, F.lit(pattern))


def text_or_na(value: Column) -> Column:
    """Text of a value, 'NA' when null."""
    return F.coalesce(value.cast("string"), F.lit("NA"))


def row_digest(rows: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of the named columns: equal for equal rows only, nulls equal to nulls.

    Every value goes in with its length, so that neighbouring texts can't run together.
    """
    def part(name: str) -> Column:
        value, kind = F.col(name), rows.schema[name].dataType
        if isinstance(kind, DoubleType):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # -0.0 equals 0.0
        elif isinstance(kind, TimestampType):
            value = F.unix_micros(value)
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[part(c) for c in columns]).cast("binary"), 256))
