"""Partitioning and clustering layouts shared by multiple tables."""

from tremorsight.warehouse import Layout

# Most revisions affect recent earthquakes, so updating an event table rewrites only one or two monthly partitions.
BY_EVENT_MONTH = Layout(
    "event_month", dated_by="event_time", monthly=True, cluster_by=("event_id",)
)

# For hourly per-page counts, which are fetched and restated one day at a time.
BY_HOUR_DATE = Layout(
    "hour_date", dated_by="hour_ts", cluster_by=("project", "article")
)

# For aggregates with a few rows per hour, where daily partitions would produce small files.
BY_HOUR_MONTH = Layout(
    "hour_month", dated_by="hour_ts", monthly=True, cluster_by=("hour_ts",)
)

# For rows quarantined at ingestion.
BY_INGEST_MONTH = Layout("ingest_month", dated_by="ingest_time", monthly=True)
