"""Strict CSV parsing expressions. Each parser returns null for malformed input."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from tallyhaul.errors import InputError

# Strings that represent missing values in the exports.
NULL_WORDS = ("", "NA", "N/A", "NULL", "NaN")

# RFC 4180. Possessive quantifiers keep matching time linear in the field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'

_DATE_FIELDS = {
    "yyyy": r"(?!0000)(\d{4})",
    **{letter: r"(\d\d?)" for letter in "MdHms"},
    **{letter * 2: r"(\d\d)" for letter in "MdHms"},
}


class DateFormat(NamedTuple):
    """A date regex and, for non-ISO formats, a replacement that puts its groups in ISO order."""

    pattern: str
    as_iso: str | None = None

    @classmethod
    def of(cls, date_format: str) -> "DateFormat":
        """The format that a notation such as `M/d/yyyy H:mm` describes.

        It may use `yyyy`, and M, d, H, m and s: doubled for two digits, or single for one or two.
        """
        tokens = [match[0] for match in re.finditer(r"([A-Za-z])\1*|.", date_format)]
        fields = [token for token in tokens if token.isalpha() and token != "T"]
        letters = [token[0] for token in fields]
        if set(fields) - _DATE_FIELDS.keys() or set("yMd") - set(letters):
            raise InputError(
                f"{date_format!r} is not a date format such as 'M/d/yyyy H:mm'."
            )
        groups = (
            f"${letters.index(unit) + 1}" if unit in letters else "0"
            for unit in "yMdHms"
        )
        pattern = "".join(
            _DATE_FIELDS.get(token) or re.escape(token) for token in tokens
        )
        return cls(pattern, "{}-{}-{} {}:{}:{}".format(*groups))


DATE_FORMATS = (
    DateFormat(r"(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"),
    DateFormat(r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})", "$3-$1-$2"),
)

COMMON_DATE_FORMATS = (
    *DATE_FORMATS,
    DateFormat(r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"),
)


def matches_fully(text: Column, pattern: str) -> Column:
    """Return true if all of `text` matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_record(line: Column) -> Column:
    """Return true if every quote in `line` delimits a quoted field or is escaped inside one."""
    return matches_fully(line, f"{_FIELD}(?:,{_FIELD})*+")


def split_record(line: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null for a malformed line."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    # Fast path: many CSV writers quote every field. Skip the field regex if no field contains a quote.
    inner = _strip_quotes(line)
    all_quoted = (
        line.startswith('"')
        & line.endswith('"')
        & (line != '"')
        & ~line.contains("\n")
        & ~replace(inner, lit('","')).contains('"')
    )
    newline_delimited = concat(
        lit('"'), replace(inner, lit('","'), lit('"\n"')), lit('"')
    )
    return (
        when(~line.contains('"'), split(line, ","))
        .when(all_quoted, split(newline_delimited, "\n"))
        .when(is_record(line), quoted_fields)
    )


def _strip_quotes(quoted: Column) -> Column:
    """Strip the enclosing quotes. Each is one byte, so slicing bytes avoids counting characters."""
    return substr(quoted.cast("binary"), lit(2), octet_length(quoted) - 2).cast(
        "string"
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by `split_record`."""
    inner = _strip_quotes(field)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(text: Column, null_words: Sequence[str] = NULL_WORDS) -> Column:
    """Replace the missing-value markers in `null_words` with null."""
    return when(~text.isin(*null_words), text)


def parse_timestamp(
    text: Column, formats: Sequence[DateFormat] = DATE_FORMATS
) -> Column:
    """Parse a valid date or timestamp in one of `formats` as `timestamp_ntz`."""
    iso_candidates = [
        when(
            matches_fully(text, pattern),
            regexp_replace(text, pattern, iso) if iso else text,
        )
        for pattern, iso in formats
    ]
    return coalesce(*iso_candidates).try_cast("timestamp_ntz")


def parse_amount(text: Column) -> Column:
    """Parse a signed amount with at most 16 integer digits and two decimal places."""
    return when(matches_fully(text, r"-?\d{1,16}(\.\d\d?)?"), text).cast(
        "decimal(18,2)"
    )


def parse_week(text: Column) -> Column:
    """Parse a one- or two-digit week number."""
    return when(matches_fully(text, r"\d\d?"), text).cast("int")


def parse_number(text: Column) -> Column:
    """Parse a signed decimal number of any length, without an exponent, as a double."""
    return when(matches_fully(text, r"-?\d+(\.\d+)?"), text).cast("double")


def parse_integer(text: Column) -> Column:
    """Parse a signed integer of at most 18 digits."""
    return when(matches_fully(text, r"-?\d{1,18}"), text).cast("long")


def parse_float(text: Column) -> Column:
    """Parse a floating-point literal such as `.5`, `1e-3` or `-inf`."""
    pattern = r"(?i)[-+]?((\d+\.?\d*|\.\d+)(e[-+]?\d+)?|inf(inity)?)"
    return when(matches_fully(text, pattern), text).cast("double")


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false`, ignoring case."""
    return when(matches_fully(text, "(?i)true|false"), text).cast("boolean")
