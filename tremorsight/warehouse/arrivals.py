"""Incremental reads of raw tables, with a cost proportional to the new data rather than the full history.

Progress is tracked by ``ingest_time``, never by event time, so late-arriving revisions and hours
are not skipped. A *bookmark* stores the latest processed ingest time and a summary of each ingest day.
If the table is partitioned by ``ingest_date``, partitions whose files are unchanged are not scanned.
"""

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorsight.functions.hours import valid_date_or_unknown, parse_utc, utc_date
from tremorsight.warehouse.incremental import within_days

log = logging.getLogger(__name__)

INGEST_DATE = "ingest_date"


@dataclass(frozen=True)
class RawSnapshot:
    """A snapshot of an append-only table as of ingest time ``cutoff``, or its current state if unset."""

    stored: DataFrame
    cutoff: datetime | None = None

    def rows(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the rows for the given ingest days (all by default), without the partition column."""
        df = self.stored
        ingest_time = F.col("ingest_time")
        if days is not None:
            is_partitioned = INGEST_DATE in df.columns
            df = df.filter(
                F.col(INGEST_DATE).isin(sorted(days))
                if is_partitioned
                else within_days(ingest_time, days)
            )
        return (
            df.filter(ingest_time < F.lit(self.cutoff)) if self.cutoff else df
        ).drop(INGEST_DATE)

    def listings(self) -> dict[date, str] | None:
        """Return a digest of the file names per ingest day, or None if not partitioned by ingest date."""
        if INGEST_DATE not in self.stored.columns:
            return None
        digests = defaultdict(lambda: hashlib.blake2s(digest_size=8))
        for path in sorted(self.stored.inputFiles()):
            day, file_name = re.search(rf"/{INGEST_DATE}=([^/]+)/(.+)", path).groups()
            digests[date.fromisoformat(day)].update(file_name.encode())
        return {day: digest.hexdigest() for day, digest in digests.items()}

    def until(self, as_of: datetime) -> DataFrame:
        """Return rows that include the latest load up to ``as_of``. If partitioned, two ingest days suffice."""
        digests = self.listings()
        return self.rows(
            digests
            and sorted(day for day in digests if day <= as_of.astimezone(UTC).date())[
                -2:
            ]
        )


class _IngestDaySummary(NamedTuple):
    """The bookmark entry for one ingest day. ``files`` is None if a cutoff excluded some of the day's rows."""

    n_rows: int
    files: str | None
    first_about: str
    last_about: str


@dataclass(frozen=True)
class PendingIncrement:
    """Unprocessed raw ``rows``, their ingest ``days``, and the bookmark (``mark``) to commit after processing.

    ``from_scratch`` indicates a full refresh: ``rows`` holds all rows, and existing output must be replaced.
    ``behind`` indicates that the cutoff precedes the bookmark, as when a series of runs is replayed. In that
    case the increment is empty.
    """

    raw: RawSnapshot
    rows: DataFrame
    days: frozenset[date]
    mark: dict
    from_scratch: bool = False
    behind: bool = False

    def all_about(self, event_time_col: str, days: Collection[date]) -> DataFrame:
        """Return all rows, old and new, with an event time on ``days``. Only overlapping ingest days are scanned."""
        event_days = [day.isoformat() for day in days]
        ingest_days = {
            ingest_day
            for ingest_day, summary in _parse_bookmark_days(self.mark).items()
            if any(
                summary.first_about <= day <= summary.last_about for day in event_days
            )
        }
        return self.raw.rows(ingest_days).filter(
            within_days(F.col(event_time_col), days)
        )


def arrivals(
    snapshot: RawSnapshot, bookmark: dict | None, about: str = "ingest_time"
) -> PendingIncrement:
    """Return the rows appended to a raw table since ``bookmark``.

    A fetch loaded out of order changes its ingest day's row count, so that whole day is reprocessed. If
    processed rows were deleted or rewritten, the table was corrected, which triggers a full refresh. The
    bookmark also records the date range of the event time column ``about``, for ``PendingIncrement.all_about``.
    """
    bookmark = bookmark if bookmark and "days" in bookmark else None
    previous = _parse_bookmark_days(bookmark)
    watermark = bookmark and bookmark["through"]
    if (
        watermark is not None
        and snapshot.cutoff
        and snapshot.cutoff
        <= parse_utc("1970-01-01") + timedelta(microseconds=watermark)
    ):
        return PendingIncrement(
            snapshot, snapshot.rows(()), frozenset(), bookmark, behind=True
        )

    listings = snapshot.listings()
    cutoff_day = snapshot.cutoff.astimezone(UTC).date() if snapshot.cutoff else date.max
    digests = {
        day: digest for day, digest in (listings or {}).items() if day < cutoff_day
    }
    current = {
        day: previous[day]
        for day in digests
        if day in previous and previous[day].files == digests[day]
    }
    days_to_scan = (
        None
        if listings is None
        else {day for day in listings.keys() - current if day <= cutoff_day}
    )

    ingest_time = F.col("ingest_time")
    event_day = valid_date_or_unknown(utc_date(about))
    is_new = (
        F.lit(True)
        if watermark is None
        else ingest_time > F.timestamp_micros(F.lit(watermark))
    )
    daily_stats_df = (
        snapshot.rows(days_to_scan)
        .groupBy(valid_date_or_unknown(utc_date(ingest_time)))
        .agg(
            F.count("*"),
            F.count_if(~is_new),
            F.unix_micros(F.max(ingest_time)),
            F.min(event_day),
            F.max(event_day),
        )
    )
    counts_at_watermark = {day: summary.n_rows for day, summary in current.items()}
    max_ingest_times = [] if watermark is None else [watermark]
    for (
        day,
        n_rows,
        n_at_watermark,
        max_ingest_time,
        min_day,
        max_day,
    ) in daily_stats_df.collect():
        current[day], counts_at_watermark[day] = (
            _IngestDaySummary(
                n_rows, digests.get(day), min_day.isoformat(), max_day.isoformat()
            ),
            n_at_watermark,
        )
        max_ingest_times.append(max_ingest_time)

    appended_days = {
        day
        for day in current
        if day not in previous or current[day].n_rows > previous[day].n_rows
    }
    rewritten_days = {
        day
        for day in (previous.keys() & digests) - appended_days
        if previous[day].files not in (None, digests[day])
    }
    if changed_days := rewritten_days | {
        day
        for day in previous
        if counts_at_watermark.get(day, 0) < previous[day].n_rows
    }:
        log.warning(
            "Raw rows ingested on %s have changed; rebuilding",
            ", ".join(map(str, sorted(changed_days))),
        )
        return arrivals(snapshot, None, about)

    summaries = {
        day.isoformat(): list(summary) for day, summary in sorted(current.items())
    }
    new_bookmark = {"through": max(max_ingest_times, default=None), "days": summaries}
    if bookmark is None:
        return PendingIncrement(
            snapshot,
            snapshot.rows(),
            frozenset(appended_days),
            new_bookmark,
            from_scratch=True,
        )
    backdated_days = {
        day
        for day in appended_days
        if counts_at_watermark[day] > (previous[day].n_rows if day in previous else 0)
    }
    return PendingIncrement(
        snapshot,
        snapshot.rows(appended_days).filter(
            is_new | within_days(ingest_time, backdated_days)
        ),
        frozenset(appended_days),
        new_bookmark,
    )


def _parse_bookmark_days(bookmark: dict | None) -> dict[date, _IngestDaySummary]:
    return (
        {
            date.fromisoformat(day): _IngestDaySummary(*summary)
            for day, summary in bookmark["days"].items()
        }
        if bookmark
        else {}
    )
