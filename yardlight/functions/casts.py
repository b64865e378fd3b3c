"""Safe casts for untrusted strings: validate the format, then cast, returning null for invalid values.

Spark's built-in casts are too lenient: they accept 'NaN', '1d' and '2026' as numbers or timestamps.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, substring, trim, try_to_date, when, year

from yardlight.errors import ConfigError
from yardlight.functions.times import UNIX_EPOCH, timestamp_ntz_literal

INTEGER = r"-?[0-9]+"
PLAIN_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]*)?"
NUMERIC_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
UTC_OFFSET_PATTERN = r"[+-]([01][0-9]|2[0-3]):[0-5][0-9]"

# Maps each strptime directive to its validation regex and Spark datetime pattern.
DATE_DIRECTIVES = {
    "%Y": ("(?!0000)[0-9]{4}", "yyyy"),
    "%y": ("[0-9]{2}", "yy"),
    "%m": ("[0-9]{1,2}", "M"),
    "%b": ("[A-Za-z]{3}", "MMM"),
    "%d": ("[0-9]{1,2}", "d"),
    "%H": ("([01]?[0-9]|2[0-3])", "H"),
    "%M": ("[0-5]?[0-9]", "m"),
    "%S": ("[0-5]?[0-9]", "s"),
}

# Valid range of Unix epoch seconds, from the start of year 1 to the end of year 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def safe_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing surrounding spaces and a minus sign."""
    return _cast_if_matches(trim(text), INTEGER, "int")


def safe_decimal(text: Column) -> Column:
    """Parse a decimal as a double, allowing surrounding spaces and a minus sign but no plus sign or exponent."""
    return _cast_if_matches(trim(text), PLAIN_DECIMAL_PATTERN, "double")


def safe_number(text: Column) -> Column:
    """Parse a finite number as a double, accepting spreadsheet export formats (' 7 ', '+07', '7e0')."""
    number = text.try_cast("double")
    return when(
        is_full_match(trim(text), NUMERIC_PATTERN) & (F.abs(number) < float("inf")),
        number,
    )


def whole_number(text: Column) -> Column:
    """Parse a :func:`safe_number` value as an int, returning null if it has a fractional part."""
    number = text.try_cast("double")
    return when(
        is_full_match(trim(text), NUMERIC_PATTERN) & (number % 1 == 0),
        number.try_cast("int"),
    )


def safe_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, "date")


def safe_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(text, f"{ISO_DATE_PATTERN} {TIME_PATTERN}", "timestamp_ntz")


def _parse_timestamp_ntz(text: Column, zone_pattern: str) -> Column:
    matches_format = is_full_match(
        text, f"{ISO_DATE_PATTERN}T{TIME_PATTERN}{zone_pattern}"
    )
    return when(matches_format, substring(text, 1, 19).try_cast("timestamp_ntz"))


def utc_from_zulu(text: Column) -> Column:
    """A time like ``2026-03-09T14:30:00Z``."""
    return _parse_timestamp_ntz(text, "Z")


def utc_from_offset(text: Column) -> Column:
    """A time like ``2026-03-09T09:30:00-05:00``, moved to UTC."""
    return _parse_timestamp_ntz(text, UTC_OFFSET_PATTERN) - substring(
        text, 20, 6
    ).try_cast("interval hour to minute")


def utc_from_epoch(text: Column) -> Column:
    """Parse integer Unix epoch seconds as a UTC timestamp."""
    seconds = _cast_if_matches(text, INTEGER, "long")
    return when(
        seconds.between(*EPOCH_RANGE),
        timestamp_ntz_literal(UNIX_EPOCH) + seconds.try_cast("interval second"),
    )


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a date using a strptime format. Two-digit years from 69 to 99 map to the 1900s."""
    regex = spark_pattern = ""
    for token in re.findall(r"%.?|[^%]+", date_format):
        if token.startswith("%") and token not in DATE_DIRECTIVES:
            raise ConfigError(
                f"date format {date_format!r}: {token} is not one of {', '.join(DATE_DIRECTIVES)}"
            )
        token_regex, token_pattern = DATE_DIRECTIVES.get(
            token, (re.escape(token), f"'{token}'")
        )
        regex += token_regex
        spark_pattern += token_pattern
    parsed_date = try_to_date(when(is_full_match(text, regex), text), spark_pattern)
    if "%y" in date_format:
        return add_months(
            parsed_date, when(year(parsed_date) >= 2069, -100 * 12).otherwise(0)
        )
    return parsed_date
