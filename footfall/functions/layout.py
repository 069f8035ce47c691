"""The access-log line format and the expressions that parse its fields.

    ip_address identity user_name [time] "request_line" status size "referrer" "user_agent"

Nearly every line is *canonical*: ASCII, with single spaces, a three-token request and a
fixed-width timestamp. Canonical lines take a fast path that splits on the first ten spaces. Other
lines are first normalized to canonical form by the more expensive Unicode-aware regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a token that is missing from the request line.
MISSING_PLACEHOLDER = "other"

# Month abbreviations used in server logs, matched case-insensitively.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Each character class is a single range, which Java's regex engine scans several times faster.
_CANONICAL_LINE_PATTERN = (
    r"\A[!-~]+ [!-~]+ [!-~]+ "
    r"\[[0-9][0-9]/[A-Z][a-z][a-z]/[1-9][0-9][0-9][0-9]"
    r":(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][01][0-9][0-5][0-9]\] "
    r'"[#-~]+ [#-~]+ [#-~]+" [0-9][0-9][0-9] [!-~]+ "[#-~]*" "[ -~]*"'
)

# Matches e.g. 07/Mar/2024:09:05:31 -0500. The date itself is validated later, when it is cast.
_TIME_PATTERN = (
    r"(?: (?=[0-9]/))?(?<day>[0-9]{1,2}+/[A-Za-z]{3}/(?!0000)[0-9]{4})"
    r":(?<hour>2[0-3]|[01]?[0-9]):(?<minute>[0-5]?[0-9]):(?<second>[0-5]?[0-9])\s++"
    r"(?:(?<zoneHours>[+-](?:[01][0-9]|2[0-3]))(?<colon>:?)(?<zoneMinutes>[0-5][0-9])"
    r"(?:\k<colon>(?<zoneSeconds>[0-5][0-9]))?|Z)"
)
_FIELD_PATTERNS = (
    r"(?<address>\S++)",
    r"(?<identity>\S++)",
    r"(?<user>\S++)",
    rf"\[(?:{_TIME_PATTERN}|[^\]]++)\]",
    r'"\s*+(?<verb>[^\s"]*+)\s*+(?<path>[^\s"]*+)\s*+(?<protocol>[^\s"]*+)[^"]*+"',
    r"(?<status>\d{3})",
    r"(?<size>\S++)",
    r'"(?<referrer>[^"]*+)"',
    r'"(?<agent>[^"]*+)"',
)
# Matches any line in full; all groups are empty if the line does not follow the log format. (?U)
# enables Unicode matching for whitespace and the status digits.
_ANY_LINE_PATTERN = r"(?Us)\A(?:" + r"\s++".join(_FIELD_PATTERNS) + r")?.*"
# Zero padding keeps the time and offset components numeric even when their groups are empty.
_CANONICAL_LINE_REPLACEMENT = (
    "${address} ${identity} ${user} "
    "[${day}:0${hour}:0${minute}:0${second} ${zoneHours}${zoneMinutes}${zoneSeconds}0000000] "
    '"${verb} ${path} ${protocol}" ${status} ${size} "${referrer}" "${agent}"'
)
_TIME_AND_REQUEST_PATTERN = r'(?U)\A(?:\S++\s++){3}\[([^\]]++)\]\s++"([^"]*+)"'

# Tokens of a canonical line, such as
#   10.0.0.1 - ann [07/Mar/2024:09:05:31 -0500] "GET /a HTTP/1.1" 200 512 "referrer" "user agent"
# Tokens keep their brackets and quotes, and the last one holds everything after the size.
_WORDS = [f"words[{index}]" for index in range(11)]
(
    _ADDRESS,
    _IDENTITY,
    _USER,
    _STAMP,
    _ZONE,
    _VERB,
    _PATH,
    _PROTOCOL,
    _STATUS,
    _SIZE,
    _REST,
) = _WORDS


def tokenize_line(line: Column) -> Column:
    """Normalize a line to canonical form and split it into the tokens used by ``FIELDS``."""
    normalized = F.regexp_replace(line, _ANY_LINE_PATTERN, _CANONICAL_LINE_REPLACEMENT)
    return F.split(
        F.when(line.rlike(_CANONICAL_LINE_PATTERN), line).otherwise(normalized),
        " ",
        len(_WORDS),
    )


def _seconds_sql(hours: str, minutes: str, seconds: str) -> str:
    return f"(int({hours}) * 3600 + int({minutes}) * 60 + int({seconds}))"


def _date_sql(day: str, month_at: int) -> str:
    map_entries = ", ".join(
        f"'{name}', '-{number:02}-'" for number, name in enumerate(MONTHS, 1)
    )
    month = (
        f"try_element_at(map({map_entries}), lower(substr({_STAMP}, {month_at}, 3)))"
    )
    return f"concat(substr({_STAMP}, {month_at + 4}, 4), {month}, {day})"


def _fill_missing_sql(token: str) -> str:
    return f"if({token} = '', '{MISSING_PLACEHOLDER}', {token})"


_SECOND_OF_DAY = _seconds_sql(
    f"substring_index(substring_index({_STAMP}, ':', -3), ':', 1)",
    f"substring_index(substring_index({_STAMP}, ':', -2), ':', 1)",
    f"substring_index({_STAMP}, ':', -1)",
)
_UTC_OFFSET_SECONDS = f"if(startswith({_ZONE}, '-'), -1, 1) * " + _seconds_sql(
    f"substr({_ZONE}, 2, 2)",
    f"substr({_ZONE}, 4, 2)",
    f"if(octet_length({_ZONE}) > 6, substr({_ZONE}, 6, 2), '0')",
)
_DAY = "try_cast(date AS date)"

# The logged date (with a one- or two-digit day) formatted as yyyy-MM-dd. It is derived from the
# text rather than the parsed timestamp, so it remains the server's local date.
DATE_TEXT = f"""if(
    substr({_STAMP}, 3, 1) = '/',
    {_date_sql(f"'0' || substr({_STAMP}, 2, 1)", month_at=4)},
    {_date_sql(f"substr({_STAMP}, 2, 2)", month_at=5)})"""

# Field name -> SQL expression over the columns ``value``, ``words`` and ``date`` (``DATE_TEXT``).
# ``day`` and ``instant`` are null unless the line is a valid request.
FIELDS = {
    "has_layout": f"coalesce({_STATUS}, '') != ''",
    "ip_address": _ADDRESS,
    "identity": _IDENTITY,
    "user_name": _USER,
    "time": f"regexp_extract(value, r'{_TIME_AND_REQUEST_PATTERN}', 1)",
    "date": "date",
    "day": _DAY,
    "offset_seconds": _UTC_OFFSET_SECONDS,
    "instant": f"timestamp_seconds(unix_date({_DAY}) * 86400L + {_SECOND_OF_DAY} - {_UTC_OFFSET_SECONDS})",
    "request_line": f"regexp_extract(value, r'{_TIME_AND_REQUEST_PATTERN}', 2)",
    "http_verb": _fill_missing_sql(f"substr({_VERB}, 2)"),
    "path": _fill_missing_sql(_PATH),
    "protocol": _fill_missing_sql(f"""substring_index({_PROTOCOL}, '"', 1)"""),
    "status": _STATUS,
    "size": _SIZE,
    "bytes": rf"if({_SIZE} RLIKE r'\A[0-9]{{1,15}}\z', bigint({_SIZE}), NULL)",
    "referrer": f"""split({_REST}, '"', 5)[1]""",
    "user_agent": f"""split({_REST}, '"', 5)[3]""",
}
