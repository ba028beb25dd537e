"""A made-up paged trip endpoint for tests: deterministic pages, some failing once.

Each hour of the requested window holds three trips; page offsets and limits
follow the request. A request for offset 4 answers 503 on its first attempt
in each worker process.
"""

from __future__ import annotations

import urllib.parse
from datetime import datetime, timedelta

from tripflow.schema import RAW_COLUMNS

_attempts: dict[str, int] = {}


def trips_between(start: datetime, end: datetime) -> list[str]:
    rows, t = [], start
    while t < end:
        for k in range(3):
            begin = t + timedelta(minutes=15 * k)
            fields = [f"{begin:%Y%m%d%H%M}-{k}", "cab", begin.strftime("%Y-%m-%dT%H:%M:%S.000"),
                      (begin + timedelta(minutes=15)).strftime("%Y-%m-%dT%H:%M:%S.000"), "900", "2.5"]
            rows.append(",".join(fields + [""] * (len(RAW_COLUMNS) - len(fields))))
        t += timedelta(hours=1)
    return rows


def serve(url: str) -> tuple[int, str]:
    query = urllib.parse.parse_qs(urllib.parse.urlsplit(url).query)
    where = query["$where"][0]
    lo, hi = (datetime.fromisoformat(part.split("'")[1]) for part in where.split(" and "))
    offset, limit = int(query["$offset"][0]), int(query["$limit"][0])
    _attempts[url] = _attempts.get(url, 0) + 1
    if offset == 4 and _attempts[url] == 1:
        return 503, '{"error": "try again"}'
    page = trips_between(lo, hi)[offset : offset + limit]
    return 200, "\n".join([",".join(RAW_COLUMNS), *page]) + "\n"


def serve_logged(url: str) -> tuple[int, str]:
    """Serves every request at once and notes it in the file that the address names."""
    query = urllib.parse.parse_qs(urllib.parse.urlsplit(url).query)
    lo, hi = (datetime.fromisoformat(part.split("'")[1]) for part in query["$where"][0].split(" and "))
    offset, limit = int(query["$offset"][0]), int(query["$limit"][0])
    with open(query["log"][0], "a") as log:
        log.write(f"{lo} {offset}\n")
    page = trips_between(lo, hi)[offset : offset + limit]
    return 200, "\n".join([",".join(RAW_COLUMNS), *page]) + "\n"


def always_failing(url: str) -> tuple[int, str]:
    return 500, '{"error": "down"}'
