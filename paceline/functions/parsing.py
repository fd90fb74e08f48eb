"""Strict parsers for string fields in exports. Unparseable values become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.settings import OTHER_SPORT

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The accepted formats: decimal numbers, and ISO 8601 dates and times.
_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_TIME = (
    rf"^{_DATE}[ T]{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})?\z"
)

# Matches one CSV field and its leading comma. A truncated line may lack the closing quote.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf',("{_QUOTED_BODY}"?(?=,|\z)|[^,]*+)'
_QUOTED_FIELD = rf'^"({_QUOTED_BODY})"?\z'


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def has_utc_offset(text: Column) -> Column:
    """Check whether a valid timestamp string ends in ``Z`` or a UTC offset."""
    return text.endswith("Z") | F.substring(text, -len("+HH:MM"), 1).isin("+", "-")


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with an optional ``T``, fractional seconds and offset.

    Values without an offset are treated as UTC. Whole-second UTC values, which account for nearly
    all rows, take a fast path that avoids a time zone lookup.
    """
    base_length = len("YYYY-MM-DD HH:MM:SS")
    is_fast_path = F.substring(text, base_length + 1, base_length).isin(
        "", "Z", "+00:00"
    )
    seconds = F.unix_timestamp(
        F.substring(text, 1, base_length).try_cast("timestamp_ntz")
    )
    zoned = F.when(has_utc_offset(text), text).otherwise(F.concat(text, F.lit("Z")))
    ts = F.when(is_fast_path, F.timestamp_seconds(seconds)).otherwise(
        zoned.try_cast("timestamp")
    )
    return F.when(text.rlike(_DATE_TIME), ts)


def parse_enum(text: Column, choices: Sequence[str]) -> Column:
    """Return the entry in ``choices`` that matches ``text`` case-insensitively, or null.

    ``choices`` must be all lowercase or all uppercase. Only their letters are case-folded, because
    Spark's ``lower`` would first load Unicode case tables, which takes seconds on every executor.
    """
    letters = "".join(sorted({c for c in "".join(choices) if len(c.swapcase()) == 1}))
    case_folded = F.translate(text, letters.swapcase(), letters)
    return F.when(text.isin(*choices), text).when(
        case_folded.isin(*choices), case_folded
    )


def parse_sport(text: Column, sports: Sequence[str]) -> Column:
    """Return the lowercase sport label, mapping missing and unknown sports to ``other``."""
    return F.coalesce(parse_enum(text, sports), F.lit(OTHER_SPORT))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields.

    Fields may be double-quoted, with inner quotes escaped by doubling. Backslashes are literal.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(_QUOTED_FIELD), unquoted).otherwise(field)
