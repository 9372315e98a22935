"""Idempotent appends to raw tables, so that no file or document is loaded twice.

Every raw row records its source: a file, a feed snapshot or an API response. A companion ledger
table lists the processed sources, and is written after their rows. A run interrupted between the
two writes leaves some or all rows of sources that are not in the ledger; the next run appends only
the missing rows. Duplicates within a source are preserved.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorsight.frames import cached
from tremorsight.functions.hours import utc_date
from tremorsight.warehouse.table import Table

log = logging.getLogger(__name__)

LOADED = "loaded"


@dataclass(frozen=True)
class DocumentReport:
    """Counts for one load: documents by outcome, rows added and items rejected."""

    documents: dict[str, int]
    n_rows: int
    n_bad_items: int

    @property
    def troubled(self) -> bool:
        """Whether any document or item was rejected."""
        return bool(self.n_bad_items or self.documents.keys() - {LOADED})


def get_ledger(target: Table) -> Table:
    """Return the ledger table that records each source processed for ``target`` and its outcome."""
    return target.companion("ledger")


def find_partial_load_rows(
    target: Table, sources_df: DataFrame, partitions: Collection[date]
) -> DataFrame | None:
    """Return the rows an interrupted run wrote for the given sources, or None if there are none (the usual case)."""
    if target.partition_folders().keys().isdisjoint(partitions):
        return None
    existing_df = target.read(partitions).join(
        sources_df, sources_df.columns, "left_semi"
    )
    return None if existing_df.isEmpty() else existing_df


def append_missing_rows(
    target: Table, df: DataFrame, existing_df: DataFrame | None
) -> None:
    """Append ``df``, skipping one occurrence of a row for each occurrence in ``existing_df``."""
    target.append(
        df if existing_df is None else df.exceptAll(existing_df.select(*df.columns))
    )


def load_documents(
    documents_df: DataFrame,
    id_col: str,
    parse: Callable[[DataFrame], DataFrame],
    flatten: Callable[[DataFrame], DataFrame],
    target: Table,
) -> DocumentReport:
    """Append the rows of all documents that are not in the ledger yet.

    ``id_col`` uniquely identifies each document. ``parse`` returns one row per document with its
    ``fetched_at``, ``outcome``, ``n_rows`` and ``n_bad_items``; ``flatten`` converts those into raw rows.
    The target is partitioned by fetch date.
    """
    target.create(flatten(parse(documents_df)).schema)
    ledger = get_ledger(target)
    pending_df = (
        documents_df.join(ledger.read(), id_col, "left_anti")
        if ledger.exists()
        else documents_df
    )

    with cached(parse(pending_df.hint("rebalance"))) as parsed_df:
        load_stats = (
            parsed_df.groupBy(utc_date("fetched_at").alias("day"), "outcome")
            .agg(
                F.count("*").alias("n"),
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_bad_items").alias("n_bad"),
            )
            .collect()
        )
        days = {row.day for row in load_stats if row.n_rows}
        if days:
            append_missing_rows(
                target,
                flatten(parsed_df),
                find_partial_load_rows(target, parsed_df.select(id_col), days),
            )
        if load_stats:
            entries_df = parsed_df.select(
                id_col, "fetched_at", "outcome", "n_rows", "n_bad_items"
            )
            ledger.append(entries_df.hint("rebalance"))

    outcome_counts = Counter()
    for row in load_stats:
        outcome_counts[row.outcome] += row.n
    report = DocumentReport(
        dict(outcome_counts),
        sum(row.n_rows for row in load_stats),
        sum(row.n_bad for row in load_stats),
    )
    log.log(
        logging.WARNING if report.troubled else logging.INFO,
        "%s; details are in %s",
        report,
        ledger.path,
    )
    return report
