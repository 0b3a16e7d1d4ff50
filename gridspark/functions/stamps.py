"""Parsing and arithmetic for timezone-naive market timestamps (TIMESTAMP_NTZ).

`date_trunc`, `date_format` and `timestamp_diff` convert naive timestamps through the session time
zone, which shifts any that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Matches timestamps such as 2024/01/30 07:05:00. Zero-padding is optional; year zero is invalid.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}/\d\d?/\d\d? \d\d?:\d\d?:\d\d?\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp_sql(text: str) -> str:
    """Build SQL that parses `text` as a timestamp, returning null if it is invalid.

    The cast validates the digits and the calendar date, but it also accepts other formats, so the
    format is checked first.
    """
    return (
        f"CASE WHEN {_is_padded_sql(text)} OR {text} RLIKE r'{_TIMESTAMP_PATTERN}' "
        f"THEN try_cast(replace({text}, '/', '-') AS TIMESTAMP_NTZ) END"
    )


def _is_padded_sql(text: str) -> str:
    """Build a byte-level check for the zero-padded format, so nearly all rows skip the regex."""
    template = "yyyy/mm/dd hh:mm:ss"

    def byte_at(i: int) -> str:
        return f"substr(CAST({text} AS BINARY), {i + 1}, 1)"

    separator_checks = [
        f"{byte_at(i)} = binary('{c}')"
        for i, c in enumerate(template)
        if not c.isalpha()
    ]
    ends_in_digit = f"{byte_at(len(template) - 1)} BETWEEN binary('0') AND binary('9')"
    checks = [
        f"octet_length({text}) = {len(template)}",
        f"{text} > '0001'",
        ends_in_digit,
    ]
    return f"({' AND '.join(checks + separator_checks)})"


def parse_timestamp_once_sql(text: str) -> str:
    """Like `parse_timestamp_sql`, but avoid reparsing in downstream filters.

    Catalyst inlines an expression into every filter that uses it. A single-element `explode`
    prevents that, so each timestamp is parsed once. It must be at the top level of a `select`.
    """
    return f"explode(array({parse_timestamp_sql(text)}))"


def parse_timestamp(column: str) -> Column:
    """Parse the named string column as a timestamp, returning null for invalid values."""
    return F.expr(parse_timestamp_sql(column))


def parse_timestamp_once(column: str) -> Column:
    """Like `parse_timestamp`, but as a top-level column that downstream filters do not reparse."""
    return F.expr(parse_timestamp_once_sql(column))


def format_iso(timestamp: Column) -> Column:
    """Format as ISO 8601, e.g. `2024-01-31T20:00:07.120000`, omitting a zero fraction."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string, returning null if it is invalid or lacks a full date."""
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d"), text.try_cast("timestamp_ntz"))


def at_hour(date: Column | str, hour: Column) -> Column:
    """Return the start of the given hour on the given date."""
    return F.to_date(date).cast("timestamp_ntz") + hour.cast("interval hour")


def is_weekend(date: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= 5


def epoch_seconds(timestamp: Column) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01 00:00:00."""
    return (timestamp - F.expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of `epoch_seconds`."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return timestamp + F.lit(seconds).cast("interval second")


def floor_timestamp(timestamp: Column, step_seconds: int) -> Column:
    """Round a whole-second timestamp down to a multiple of `step_seconds`."""
    return timestamp - F.pmod(epoch_seconds(timestamp), step_seconds).cast(
        "interval second"
    )


def ceil_timestamp(timestamp: Column, step_seconds: int) -> Column:
    """Round a whole-second timestamp up to a multiple of `step_seconds`."""
    return timestamp + F.pmod(-epoch_seconds(timestamp), step_seconds).cast(
        "interval second"
    )
