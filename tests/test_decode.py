"""Reading a line. The lines, the deliberately corrupted ones too, are made up for the tests."""

from __future__ import annotations

from datetime import UTC, datetime
from random import Random

import pytest

from footfall.definitions import load_definition
from footfall.functions.layout import FIELDS
from footfall.operators.decode import (
    decode_lines,
    filter_lines_containing,
    to_log_rows,
    decode_requests,
)
from footfall.reports.lines import line_groups, parse_all_fields
from footfall.schemas import ACCESS_LINES_SCHEMA
from tests.compare import assert_equals_sql
from tests.samples import (
    make_access_lines_df,
    deliveries,
    line,
    log_row,
    collect_sorted_rows,
    write_parquet,
)

# Time as written -> (date, instant in UTC, offset in seconds).
VALID_TIMES = {
    "10/Oct/2000:23:59:59 -0700": ("2000-10-10", (2000, 10, 11, 6, 59, 59), -25200),
    "10/Oct/2000:00:00:01 +0530": ("2000-10-10", (2000, 10, 9, 18, 30, 1), 19800),
    "1/Oct/2000:3:5:6 +0000": ("2000-10-01", (2000, 10, 1, 3, 5, 6), 0),
    " 1/oCT/2000:03:05:06 Z": ("2000-10-01", (2000, 10, 1, 3, 5, 6), 0),
    "29/Feb/2000:00:00:00\t -00:30": ("2000-02-29", (2000, 2, 29, 0, 30, 0), -1800),
    "31/Dec/1969:23:59:59 +235959": ("1969-12-31", (1969, 12, 31, 0, 0, 0), 86399),
    "01/Jan/0099:00:00:00 -01:02:03": ("0099-01-01", (99, 1, 1, 1, 2, 3), -3723),
}
BAD_TIMES = [
    *("10/Oct/2000:13:55:36", "2000-10-10T13:55:36Z", "10/October/2000:13:55:36 +0000"),
    *(
        "30/Feb/2000:00:00:00 +0000",
        "29/Feb/1900:00:00:00 +0000",
        "00/Oct/2000:00:00:00 +0000",
    ),
    *(
        "10/Okt/2000:00:00:00 +0000",
        "10/Oct/0000:00:00:00 +0000",
        " 10/Oct/2000:00:00:00 +0000",
    ),
    *(
        "10/Oct/2000:24:00:00 +0000",
        "10/Oct/2000:00:60:00 +0000",
        "10/Oct/2000:00:00:60 +0000",
    ),
    *(
        "10/Oct/2000:00:00:00 +2400",
        "10/Oct/2000:00:00:00 +0060",
        "10/Oct/2000:00:00:00 +01",
    ),
    *(
        "10/Oct/2000:00:00:00 z",
        "10/Oct/2000:00:00:00 +01:0203",
        "10/Oct/2000:00:00:00 +0000 ",
    ),
    "\u0661\u0660/Oct/2000:00:00:00 +0000",
]
MALFORMED_LINES = [
    *(
        None,
        "",
        "hello world",
        f" {line()}",
        line()[:-1],
        line().removesuffix(' "-" "WebView"'),
    ),
    *(
        line(status=20),
        line(status=2000),
        line(user="a b"),
        line(""),
        line(request=r"GET /\"x"),
    ),
]
# Request line -> (verb, path, protocol).
REQUEST_LINES = {
    "get /A?x=1 HTTP/1.1": ("get", "/A?x=1", "HTTP/1.1"),
    "": ("other", "other", "other"),
    "   ": ("other", "other", "other"),
    "GET": ("GET", "other", "other"),
    "  GET   /a": ("GET", "/a", "other"),
    "GET /a b HTTP/1.1": ("GET", "/a", "b"),
    "GET\xa0/é\u3000X": ("GET", "/é", "X"),
    "GET /a\x01b! X": ("GET", "/a\x01b!", "X"),
    "GET  /$1\\x${path}": ("GET", "/$1\\x${path}", "other"),
}
DEVICES = {
    "Phone MOBILE": "mobile",
    "Tablet Mobile web": "mobile",
    "Tablet SomeWebKit": "tablet",
    "SomeWebCrawler": "desktop",
    "curl/8": "other",
    "": "other",
    "x\x85mobile": "mobile",
    r"web \"q\" Mobile": "desktop",
}


def read(spark, lines, *names):
    """The named fields of each request, in the order of the lines."""
    return [
        row[1:]
        for row in collect_sorted_rows(
            decode_requests(make_access_lines_df(spark, lines), "line_id", *names)
        )
    ]


def test_the_date_stays_as_written_while_the_instant_takes_the_offset(spark):
    found = read(spark, map(line, VALID_TIMES), "date", "instant", "offset_seconds")
    assert found == [
        (date, datetime(*instant, tzinfo=UTC), offset)
        for date, instant, offset in VALID_TIMES.values()
    ]


def test_a_bad_time_keeps_the_layout_but_is_no_request(spark):
    decoded = decode_lines(
        make_access_lines_df(spark, map(line, BAD_TIMES)),
        "has_layout",
        "day",
        "instant",
    )
    assert collect_sorted_rows(decoded) == [(True, None, None)] * len(BAD_TIMES)


def test_lines_without_the_layout(spark):
    decoded = decode_lines(
        make_access_lines_df(spark, MALFORMED_LINES), "has_layout", "day", "instant"
    )
    assert collect_sorted_rows(decoded) == [(False, None, None)] * len(MALFORMED_LINES)


def test_no_field_fails_on_a_line_that_is_no_request(spark):
    lines = [*MALFORMED_LINES, *map(line, BAD_TIMES)]
    assert len(
        collect_sorted_rows(decode_lines(make_access_lines_df(spark, lines), *FIELDS))
    ) == len(lines)


def test_the_request_line_splits_at_any_white_space(spark):
    lines = [line(request=request) for request in REQUEST_LINES]
    assert read(spark, lines, "http_verb", "path", "protocol") == list(
        REQUEST_LINES.values()
    )


def test_the_first_device_keyword_decides(spark):
    found = read(spark, [line(agent=agent) for agent in DEVICES], "device")
    assert found == [(device,) for device in DEVICES.values()]


def test_addresses_and_statuses_stay_text(spark):
    written = [
        ("h.example", "999"),
        ("::1", "000"),
        ('a"b]c', "200"),
        ("é", "\u0664\u0660\u0664"),
    ]
    lines = [line(address=address, status=status) for address, status in written]
    assert read(spark, lines, "ip_address", "status") == written


def test_only_up_to_fifteen_ascii_digits_are_bytes(spark):
    sizes = {
        "0": 0,
        "007": 7,
        "9" * 15: 10**15 - 1,
        "1" * 16: None,
        "-": None,
        "+1": None,
    }
    found = read(spark, [line(size=size) for size in sizes], "bytes")
    assert found == [(number,) for number in sizes.values()]


def test_separators_and_trailing_text_change_nothing(spark):
    plain = line()
    lines = [plain, f'{plain} "x" 0.1', plain + plain, f"{plain}\u2028z"]
    lines += [plain.replace(" ", space) for space in ("\t", "  ", "\xa0", "\u2003 ")]
    assert collect_sorted_rows(to_log_rows(make_access_lines_df(spark, lines))) == [
        log_row()
    ] * len(lines)


def test_huge_lines_are_read_whole(spark):
    path = "/" + "x" * 1_000_000
    whole = line(request=f"GET {path} HTTP/1.1", agent="a " * 500_000 + "mobile")
    lines = [whole, whole.replace(" ", "\t", 1), whole[:-1], '" [' * 300_000]
    assert read(spark, lines, "path", "device") == [(path, "mobile")] * 2


def test_the_sieve_keeps_lines_with_any_of_the_texts(spark):
    lines = make_access_lines_df(
        spark, [line(status=403), line(status=404), line(), None]
    )
    assert collect_sorted_rows(
        filter_lines_containing(lines, "403", "404").select("line_id")
    ) == [(0,), (1,)]


@pytest.mark.parametrize("query", [parse_all_fields, line_groups])
def test_randomly_damaged_lines_read_as_the_definition_says(spark, tmp_path, query):
    random = Random(7)

    def damaged() -> str:
        text = line(
            random.choice(list(VALID_TIMES)), agent=random.choice(list(DEVICES))
        )
        for _ in range(random.randint(1, 3)):
            place = random.randrange(len(text))
            new = random.choice(["", *' \t\xa0"[]:/+-\\$!0123569Zaé\u0664'])
            text = text[:place] + new + text[place + random.randint(0, 1) :]
        return text

    rows = deliveries(damaged() for _ in range(60_000))
    write_parquet(tmp_path / "access_lines.parquet", rows, ACCESS_LINES_SCHEMA)
    assert_equals_sql(
        query(spark, str(tmp_path)), load_definition(query.__name__), tmp_path
    )
