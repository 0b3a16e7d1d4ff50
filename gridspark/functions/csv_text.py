"""Parse CSV files stored in a string column, each with its own header.

`from_csv` maps fields to a fixed schema by position, but the feed reorders, adds and drops columns
from file to file. Lines end with LF or CRLF, and double-quoted fields may contain commas and
escaped (doubled) quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The quantifiers are possessive, so that a very long field needs no backtracking stack.
_QUOTED_PATTERN = r'"[^"\n]*+(?:""[^"\n]*+)*+"'
_UNQUOTED_FIELD_PATTERN = r"[^,\n]*+"
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_FIELD_PATTERN}"
_UNROLLED_FIELDS = 32
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def header_line(body: Column) -> Column:
    """Return the first line, without the byte order mark or line ending."""
    first_line = F.substring_index(F.substring_index(body, "\r\n", 1), "\n", 1)
    return F.regexp_replace(first_line, r"\A\x{FEFF}", "")


def data_lines(body: Column) -> Column:
    """Return the non-empty lines after the header."""
    header_end = F.instr(body, "\n")
    data = F.when(header_end > 0, F.substr(body, header_end + 1)).otherwise("")
    return F.array_remove(
        F.split(F.replace(data, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(field)


def has_line_wider_than(body: Column, max_fields: Column) -> Column:
    """Check whether any line after the header has more than `max_fields` fields."""
    # Matching a repeated group is slow, so first check that some line has enough commas.
    comma_pattern = F.repeat(
        F.lit(f"{_UNQUOTED_FIELD_PATTERN},"),
        F.least(max_fields, F.lit(_UNROLLED_FIELDS)),
    )
    exact_pattern = F.concat(
        F.lit(f"(?:{_FIELD_PATTERN},){{"), max_fields.cast("string"), F.lit("}+")
    )
    prefilter, exact_match = (
        F.regexp_like(body, F.concat(F.lit(r"\n"), p))
        for p in (comma_pattern, exact_pattern)
    )
    return prefilter & exact_match


def parse_finite_number(field: Column) -> Column:
    """Parse the field as a double, returning null unless it is a finite decimal number."""
    number = field.try_cast("double")
    # The cast also accepts hexadecimal, type suffixes and leading or trailing control characters.
    # Ruling those out with cheap byte checks lets nearly every field skip the regex.
    ends_in_digit = F.substring(field.cast("binary"), -1, 1).between(
        F.lit(b"0"), F.lit(b"9")
    )
    is_plain_decimal = (
        (field >= "+") & ends_in_digit & ~field.contains("x") & ~field.contains("X")
    )
    return F.when(
        (is_plain_decimal | field.rlike(_NUMBER_PATTERN))
        & (F.abs(number) < float("inf")),
        number,
    )
