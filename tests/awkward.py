"""Generate an edge-case dataset. All data is synthetic, including the corrupt lines and logins.

Values are drawn from short lists and time gaps fall on either side of the jobs' thresholds, so a
few thousand rows cover the ties and boundary conditions that would occur in billions.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import accumulate
from pathlib import Path
from random import Random

from footfall import schemas
from tests.samples import line, write_parquet

GATEWAY_IP = "10.0.0.1"
SITE = "https://www.site.example"

# The last two values sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_ADDRESSES = [
    "10.0.0.01",
    "256.1.1.1",
    "::1",
    "Host",
    "host",
    'a"b]',
    "\uff5a",
    "\U0001f600",
]
ADDRESSES = [f"10.{n % 3}.{n % 2}.{n}" for n in range(2, 14)] + [
    "0.0.0.0",
    "255.255.255.255",
]
CLIENTS = [GATEWAY_IP] * 11 + ADDRESSES + EDGE_CASE_ADDRESSES
USER_AGENTS = [
    "WebView",
    "webview",
    "Tablet Mobile web",
    "TABLET",
    "curl",
    "",
    "-",
    "möbile web",
]
PAGES = ["/", "/cart", "/checkout", "/checkout/done", "/a", "/A", "/a/12/7", "/é"]
PATHS = PAGES * 3 + [
    *(
        "/static/x.css",
        "/api/1",
        "/a//b/?x",
        "/../1/",
        "//",
        "?",
        "*",
        "7",
        "/a/\u0661",
        "/?a?b=1",
    ),
    *(
        "/s?q=a+b&q=%C3%A9&=x&&flag",
        "/s?q=%zz+1&q=%FF+&q=%EF%BF%BD",
        "/s?q=%2541&Q=a=b&q=%-1",
    ),
    *("/?utm_campaign=a", "/?xutm_campaign=c&utm_campaign="),
]
STATUSES = ["200"] * 6 + [
    "302",
    "304",
    "403",
    "404",
    "410",
    "500",
    "503",
    "000",
    "\u0664" * 3,
]
SIZES = ["0", "7", "007", "1200", "-", "x", "5000000000", "9" * 15, "1" * 16, "\u0661"]
REFERRERS = [
    "-",
    "",
    "HTTP://Out.example:80/x",
    "http://É.example?",
    "https://",
    SITE,
    "x y",
]
ZONES = [timezone(timedelta(seconds=s)) for s in (0, 0, -18000, 20700, 86399, -86340)]
PAUSES = [0, 0, 1, 1, 30, 59, 60, 299, 300, 301, 600, 601, 1799, 1800, 1801]
INTERVAL_PATTERNS = [
    [9000] * 9,
    [9000] * 7 + [9900, 1, 2],
    [900] * 7 + [991] * 3,
    [9000, 9900] * 12 + [1],
]
DELAYS = [-5, 0, 0.5, 2, 3600, 3600.9, 3601, 10800, 50000, 200000]
BAD_LINES = [
    None,
    "",
    "junk",
    f" {line()}",
    line(status=2000),
    line("30/Feb/2024:00:00:00 Z"),
]
BAD_DATES = [
    "24-01-09",
    "2024-02-30",
    "2024-1-9",
    "2024-01-09 ",
    "0000-01-01",
    "",
    "a/=%41",
    "007",
]

FIRST_LINE_TIME = datetime(2024, 3, 3, 23, tzinfo=UTC)
LOG_DAYS = [
    date(2023, 12, 29) + timedelta(n)
    for n in (0, 2, 3, 4, 9, 10, 11, 17, 32, 33, 45, 50)
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write the input tables, leaving ``log_objects`` empty, and return the directory path."""
    rng = Random(seed)
    requests = list(_generate_requests(rng))
    tables = {
        "access_lines": (
            _generate_deliveries(rng, requests),
            schemas.ACCESS_LINES_SCHEMA,
        ),
        "user_logs": (_generate_log_rows(rng), schemas.LOG_TABLE_SCHEMA),
        "address_bans": (_generate_bans(rng, requests), schemas.ADDRESS_BANS_SCHEMA),
        "address_labels": (_labels(rng), schemas.ADDRESS_LABELS_SCHEMA),
        "erasure_requests": (
            _generate_erasure_requests(rng),
            schemas.ERASURE_REQUESTS_SCHEMA,
        ),
        "ip_blocks": (_generate_ip_blocks(), schemas.IP_BLOCKS_SCHEMA),
        "log_objects": ([], schemas.LOG_OBJECTS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, schema)
    return str(output_dir)


def _generate_timestamps(
    rng: Random, count: int, gaps: list[int]
) -> Iterator[datetime]:
    timestamp = FIRST_LINE_TIME + timedelta(
        days=rng.randrange(10), minutes=rng.choice([0, 30, 59])
    )
    for _ in range(count):
        timestamp += timedelta(seconds=rng.choice(gaps))
        yield timestamp


def _generate_requests(rng: Random) -> Iterator[dict]:
    choice = rng.choice
    for _ in range(45):
        address = choice(CLIENTS)
        agent = choice(USER_AGENTS)
        user = f"user{rng.randrange(30)}"
        for timestamp in _generate_timestamps(rng, 30, PAUSES):
            path = choice(PATHS)
            yield dict(
                time=timestamp,
                address=address,
                agent=agent,
                user=choice(["-", user]),
                request=choice(
                    [f"GET {path} HTTP/1.1"] * 8 + [f" get\u00a0{path}", "GET", ""]
                ),
                status=choice(STATUSES),
                size=choice(SIZES),
                referrer=choice([choice(REFERRERS), SITE + choice(PATHS)]),
            )
    for address in (GATEWAY_IP, GATEWAY_IP, *rng.sample(CLIENTS, 3)):
        for timestamp in _generate_timestamps(rng, 70, [0, 1, 2, 4]):
            yield dict(time=timestamp, address=address, status=choice([200, 200, 500]))
        for timestamp in _generate_timestamps(
            rng, 60, [0, 0, 1, 1, 1, 100, 300, 599, 600, 600, 601]
        ):
            login_attempt = dict(
                request="POST /login?n=1 HTTP/1.1", status=choice([401] * 7 + [302])
            )
            yield dict(
                time=timestamp,
                address=address,
                user=choice(["-", "ann", "Bo"]),
                **login_attempt,
            )
    for address in ADDRESSES:
        probe_ids = range(choice([0, 0, 1, 3]), choice([10, 12, 15]))
        for i, timestamp in zip(probe_ids, _generate_timestamps(rng, 15, [1])):
            yield dict(
                time=timestamp, address=address, request=f"GET /{i}.php", status=404
            )
    for step in range(17):
        click = dict(
            request=f"GET /{'d' * (step + 1)} HTTP/2", referrer=f"{SITE}/{'d' * step}"
        )
        yield dict(
            time=FIRST_LINE_TIME, address=GATEWAY_IP, user=f"guest{step}", **click
        )
    for i, delay in enumerate([-1, 0, 3 * 86400, 7 * 86400, 7 * 86400 + 1]):
        buyer = dict(address=GATEWAY_IP, agent=f"buyer {i}")
        yield dict(
            time=FIRST_LINE_TIME, request=f"GET /?a&utm_campaign={delay}&b", **buyer
        )
        yield dict(
            time=FIRST_LINE_TIME + timedelta(seconds=delay),
            request="GET /checkout/done",
            **buyer,
        )
    for i, gaps in enumerate(INTERVAL_PATTERNS):
        for seconds in accumulate([0, *gaps]):
            ping_time = FIRST_LINE_TIME + timedelta(seconds=seconds)
            yield dict(
                time=ping_time,
                address=GATEWAY_IP,
                request=f"GET /ping/{i}?at={seconds}",
            )
    for day in (
        (99, 3, 1),
        (1582, 10, 10),
        (1969, 12, 31),
        (2024, 2, 12),
        (9999, 6, 1),
    ):
        yield dict(
            time=datetime(*day, 23, 59, 59, tzinfo=UTC), address=GATEWAY_IP, status=500
        )


def _generate_deliveries(rng: Random, requests: list[dict]) -> Iterator[tuple]:
    choice = rng.choice
    line_ids = rng.sample(range(-9, 10**6), len(requests))
    for line_id, request in zip(line_ids, requests):
        log_line = line(
            **{**request, "time": request["time"].astimezone(choice(ZONES))}
        )
        text = choice(
            [log_line] * 30
            + [f'{log_line} "x"', log_line.replace(" - ", "\t-\u2003", 1)]
        )
        text = (
            choice(BAD_LINES) if rng.random() < 0.02 and "guest" not in text else text
        )
        sent_at = request["time"] if request["time"].year == 2024 else FIRST_LINE_TIME
        server = choice(["web-1", "web-1", "WEB-1", "web-2", "", None])
        received_at = sent_at + timedelta(seconds=choice(DELAYS))
        for delay_days in choice([[0]] * 20 + [[0, 0], [0, 3]]):
            yield line_id, server, received_at + timedelta(days=delay_days), text


def _generate_log_rows(rng: Random) -> Iterator[tuple]:
    choice = rng.choice
    dates = (
        [*map(str, LOG_DAYS)] * 5
        + BAD_DATES
        + ["0099-03-01", "1582-10-10", "1970-01-02"]
    )
    for _ in range(1200):
        row = (
            choice([*CLIENTS, None, None, "", f"{GATEWAY_IP} "]),
            choice(["GET", "GET", "get", "POST", "other", None]),
            choice([*PATHS, None, "", "other", '/"quoted",\\\t']),
            choice(dates),
            choice(["mobile", "tablet", "desktop", "other", "Mobile", "", None]),
            choice([*STATUSES, "20", "-", "", None]),
        )
        yield from [row] * choice([1, 1, 1, 3])
    for address in ADDRESSES:
        for i in range(choice([9, 10, 14])):
            path = choice([f"/{i}.php?x"] * 9 + PAGES[:1])
            yield address, "GET", path, str(LOG_DAYS[3]), "other", choice(
                ["403", "404"]
            )


def _generate_bans(rng: Random, requests: list[dict]) -> Iterator[tuple]:
    for ban_id, request in enumerate(rng.sample(requests[:2000], 40)):
        start = request["time"] + timedelta(seconds=rng.choice([0, 0, 0.5, -0.5, -300]))
        duration = rng.choice([-5, 0, 0.2, 1, 300, 300, 1800, 90000, None])
        end = None if duration is None else start + timedelta(seconds=duration)
        yield ban_id, request["address"], start, end


def _labels(rng: Random) -> Iterator[tuple]:
    for label_id in range(40):
        labelled_at = datetime(2024, 3, rng.choice([1, 1, 7, 8]), tzinfo=UTC)
        yield label_id, rng.choice(CLIENTS), rng.choice(
            [True, False, None]
        ), labelled_at


def _generate_erasure_requests(rng: Random) -> Iterator[tuple]:
    for request_id in range(25):
        first_day, last_day = (
            rng.choice([*LOG_DAYS, None, None, None]) for _ in range(2)
        )
        erasure_request = (
            request_id,
            rng.choice([*CLIENTS, None, ""]),
            first_day,
            last_day,
        )
        yield from [erasure_request] * rng.choice([1, 1, 2])
    yield 25, ADDRESSES[0], None, None


def _generate_ip_blocks() -> list[tuple]:
    return [
        ("0.0.0.0/0", "everyone"),
        ("10.0.0.0/8", "wide"),
        ("10.0.0.0/16", "über"),
        ("10.0.0.1/32", "gateway"),
        ("10.1.0.0/16", None),
        ("10.1.1.0/24", "wide"),
        ("10.2.0.0/29", "unknown"),
        ("128.0.0.0/1", ""),
    ]
