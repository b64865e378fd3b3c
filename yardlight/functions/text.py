"""Text cleaning, splitting and formatting functions."""

from collections.abc import Mapping
from itertools import accumulate
from string import Formatter, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    call_function,
    char,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    split,
    transform,
    when,
    zip_with,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches the content of a quoted CSV field. Possessive quantifiers avoid a backtracking stack on long fields.
QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'

# Base-26 place values for spreadsheet columns. Fourteen letters cover every column number that fits in a bigint.
LETTER_WEIGHTS = [26**exponent for exponent in range(14)]


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace, including the tabs and no-break spaces that ``trim`` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def equals_ignore_case(text: Column, expected: str) -> Column:
    """Check whether ``text`` equals ``expected``, ignoring case. Null input returns false."""
    return lower(text).eqNullSafe(expected.lower())


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def _unquote(field: Column) -> Column:
    pattern = f'(?s)^"({QUOTED_CONTENT_PATTERN})"?(.*)'
    content = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(content, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a CSV line into unquoted fields, preserving whitespace.

    ``from_csv`` needs the column count and delimiter up front, but here both vary by file.
    """
    escaped = concat(lit("\\"), delimiter)
    field_pattern = format_string(
        f'%1$s((?:"{QUOTED_CONTENT_PATTERN}"?)?[^%1$s]*+)', escaped
    )
    unquoted_fields = transform(
        regexp_extract_all(concat(delimiter, line), field_pattern, 1), _unquote
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, escaped))


def format_missing_names(expected: Column, actual: Column) -> Column:
    """Return the ``expected`` names missing from ``actual`` as a comma-separated string, preserving order."""
    return array_join(array_except(expected, actual), ",")


def extract_template_fields(template: str) -> list[str]:
    """Return the placeholder names in a template such as ``'{node} | {facility_type}'``."""
    return [name for _, name, _, _ in Formatter().parse(template) if name]


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute column values for a template's placeholders, rendering nulls as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(values[name].cast("string"))
    return concat_ws("", *parts)


def cell_address(row_no: Column, col_no: Column) -> Column:
    """Return a cell's address in A1 notation, e.g. ``AB3`` for row 3, column 28."""
    letters = zip_with(
        lit(LETTER_WEIGHTS),
        lit(list(accumulate(LETTER_WEIGHTS))),
        lambda weight, offset: when(
            col_no >= offset,
            char(call_function("div", col_no - offset, weight) % 26 + ord("A")),
        ),
    )
    return concat(array_join(reverse(letters), ""), row_no.cast("string"))


def column_number(address: str) -> int:
    """Parse the column number from an A1 address. The row is optional: ``AB3`` and ``AB`` both return 28."""
    letters = address.upper().rstrip(digits)
    if not letters or set(letters) - set(ascii_uppercase):
        raise ValueError(f"{address!r} names no column")
    return sum(
        (ascii_uppercase.index(letter) + 1) * weight
        for letter, weight in zip(letters[::-1], LETTER_WEIGHTS)
    )
