"""Pure-Python reference implementations that compute the loaders' expected output row by row."""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime

from tremorsight.functions.hours import parse_utc

_WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def reference_dump_rows(
    lines: Iterable[dict], project_filter: Callable[[str], bool]
) -> Counter:
    """Count the (project, article, views, date, hour) tuples of valid lines that pass ``project_filter``."""
    row_counts = Counter()
    for line in lines:
        name_match = re.match(
            r"pageviews-([0-9]{8})-([0-9]{2})0000\.gz", line["file_name"]
        )
        hour = name_match and _parse_hour(name_match[1] + name_match[2])
        text = line["line"].decode(errors="replace").strip(_WHITESPACE)
        fields = re.match(r"([^ ]*) ([^ ]*) ([+-]?[0-9]+)( |\Z)", text)
        if (
            hour
            and fields
            and project_filter(fields[1])
            and -(2**63) <= int(fields[3]) < 2**63
        ):
            row_counts[
                fields[1], fields[2], int(fields[3]), hour.date(), hour.hour
            ] += 1
    return row_counts


def to_dump_row_counts(rows: Iterable[dict]) -> Counter:
    """Convert stored dump rows to the format returned by :func:`reference_dump_rows`."""
    return Counter(tuple(row.values())[:5] for row in rows)


def parse_json_array(body: str | None, field_name: str) -> list[dict]:
    """Return an array field of a JSON object, or an empty list if the body is invalid or the field is missing or null."""
    try:
        return json.loads(body)[field_name] or []
    except (ValueError, TypeError, KeyError):
        return []


def parse_item_hour(item: dict) -> datetime | None:
    """Parse the hourly timestamp of an API response item, returning None if it is missing or invalid."""
    return _parse_hour(item.get("timestamp") or "")


def _parse_hour(digits: str) -> datetime | None:
    if not re.fullmatch("[0-9]{8}([01][0-9]|2[0-3])", digits):
        return None
    try:
        return parse_utc(f"{digits[:8]}T{digits[8:]}")
    except ValueError:
        return None
