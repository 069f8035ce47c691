"""Parse error classification and lossless repair of malformed log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.layout import MONTHS

_TIME_PREFIX_PATTERN = r"\A(?:\S++\s++){3}\["
_STATUS_PREFIX_PATTERN = rf'{_TIME_PREFIX_PATTERN}[^\]]*+\]\s++"[^"]*+"\s++'
_ISO_TIME = r"([0-9]{4})-(0[1-9]|1[0-2])-([0-9]{2})T([0-9:]{8})(Z|[+-][0-9:]+)"
_LONG_MONTH = (
    "January|February|March|April|June|July|August|September|October|November|December"
)

# Error type -> regex that detects it; the first match takes precedence. These patterns apply to
# the time field of lines that match the log format.
TIME_ERROR_PATTERNS = {
    "iso_time": rf"\A{_ISO_TIME}\z",
    "long_month": rf"\A[0-9]{{1,2}}/(?:{_LONG_MONTH})/",
    "no_offset": r"\A\S+\z",
    "impossible_time": "",
}
# These patterns apply to lines that do not match the log format.
LAYOUT_ERROR_PATTERNS = {
    "blank": r"\A\s*\z",
    "leading_space": r"\A\s",
    "server_message": r"\A(?:#|\[[a-z]+\])\s",
    "address_list": r"\A\S+,\s",
    "extra_field": r"\A(?:[^\s\[]++\s++){4,9}\[",
    "escaped_quote": r'\\"',
    "no_agent": rf"{_STATUS_PREFIX_PATTERN}\d{{3}}\s++\S+\z",
    "bad_status": rf"{_STATUS_PREFIX_PATTERN}(?!\d{{3}}\s)\S++\s",
    "cut_off": _TIME_PREFIX_PATTERN,
    "other": "",
}


def classify_parse_error(line: Column, has_layout: Column, time: Column) -> Column:
    """Return a rejected line's error type from its parsed fields. Null lines count as blank."""

    def first_match(patterns: dict[str, str], text: Column) -> Column:
        return F.coalesce(
            *(F.when(text.rlike(f"(?U){p}"), name) for name, p in patterns.items())
        )

    layout_error = first_match(LAYOUT_ERROR_PATTERNS, F.coalesce(line, F.lit("")))
    return F.when(has_layout, first_match(TIME_ERROR_PATTERNS, time)).otherwise(
        layout_error
    )


def repair_line(line: Column, error_type: Column) -> Column:
    """Return the repaired line if the error is purely a formatting issue, otherwise null.

    Values are never inferred, so lines that are truncated, lack a UTC offset or list multiple
    client addresses are not repaired.
    """
    iso_time = rf"(?U)({_TIME_PREFIX_PATTERN}){_ISO_TIME}\]"
    month = F.element_at(
        F.lit(list(MONTHS)), F.regexp_extract(line, iso_time, 3).try_cast("int")
    )
    time_replacement = F.concat(F.lit("$1$4/"), month, F.lit("/$2:$5 $6]"))
    long_month = rf"(?U)({_TIME_PREFIX_PATTERN}\d\d?/[A-Za-z]{{3}})[a-z]+"
    repairs = {
        "leading_space": F.regexp_replace(line, r"(?U)\A\s+", ""),
        "escaped_quote": F.replace(line, F.lit('\\"'), F.lit("%22")),
        "iso_time": F.regexp_replace(line, iso_time, time_replacement),
        "long_month": F.regexp_replace(line, long_month, "$1"),
    }
    return F.coalesce(
        *(F.when(error_type == name, repair) for name, repair in repairs.items())
    )
