"""Lenient parsers for manually entered text. Invalid values become null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

_NUMBER_PATTERN = r"^\s*+([+-]?[0-9]++)(?:\.[0-9]*+)?\s*+\z"
_YEAR_FIRST_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FIRST_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def tidy(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to upper case. Tabs and nulls are preserved.

    The explicit null handling lets Catalyst rewrite a null check on the result as one on the raw
    text. Otherwise every such check, like those inferred for joins, would upper-case each row again.
    """
    return F.when(F.isnotnull(text), F.coalesce(F.upper(F.trim(text)), F.lit("")))


def parse_int(text: Column, usual: range = range(100)) -> Column:
    """Parse a 32-bit integer. ``7``, `` 7 ``, ``07``, ``+7`` and ``7.9`` all parse as 7.

    Args:
        usual: Common values that skip the regular expression when in canonical form. This only
            affects performance. Malformed text never reaches the cast, where each value would
            incur the cost of an exception.
    """
    is_common_value = text.isin([str(number) for number in usual])
    integer_text = F.when(is_common_value, text).when(
        text.rlike(_NUMBER_PATTERN), F.regexp_extract(text, _NUMBER_PATTERN, 1)
    )
    return integer_text.try_cast("int")


def parse_count(text: Column) -> Column:
    """Parse a count. Negative numbers are sentinel values for "unknown" and become null."""
    number = parse_int(text)
    return F.when(number >= 0, number)


def parse_date(text: Column) -> Column:
    """Parse ``2022-07-04`` or ``7/4/2022``. Other formats and invalid dates become null."""
    text = F.trim(text)
    year_first = F.when(text.rlike(_YEAR_FIRST_DATE_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_DATE_PATTERN),
        F.regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2"),
    )
    return year_first.try_cast("date")


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = number.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def is_digit_code(text: Column, num_digits: int) -> Column:
    """Check that the text is exactly ``num_digits`` ASCII digits. Never returns null."""
    return text.isNotNull() & text.rlike(rf"^[0-9]{{{num_digits}}}\z")


def is_valid_name(name: Column) -> Column:
    """Check that a name is non-empty and has no Unicode replacement character. Never returns null."""
    return name.isNotNull() & (name != "") & ~name.contains(REPLACEMENT_CHARACTER)


def split_fields(line: Column, separator: str = ";") -> Column:
    """Split a delimited line. Double-quoted fields may contain the separator and are unquoted."""
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    quoted_pattern = r'"(?:[^"]++|"")*+"'
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)),
        F.lit(f"({quoted_pattern}|[^{escaped_sep}]*+){escaped_sep}"),
        1,
    )

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.rlike(rf"^{quoted_pattern}\z"), unescaped).otherwise(field)

    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, "\\" + separator)
    )
