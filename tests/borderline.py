"""A synthetic dataset of exact boundary values that randomly generated rows rarely cover."""

from tests.rows import at, dump_file_name, make_dump_row, hourly, manifest, quake, view
from tremorsight.streaming.scores import LATENESS_HOURS

# Each case uses a separate window: (hourly views before the event, hourly views from the event hour onward).
CASES = {
    "plain": ([8, 10, 12], [10, 30, 16, 4]),
    "on the threshold": ([8, 10, 12], [16]),
    "under the threshold": ([8, 10, 12], [15]),
    "back on the mean": ([8, 12], [50, 30, 20, 10, 9]),
    "one baseline hour": ([10], [30]),
    "flat": ([7, 7], [7]),
    "zeros": ([0, 0], [0]),
    "nulls": ([8, None, 12], [None]),
    "no baseline": ([], [30]),
    "no response": ([8, 10], []),
    "complete": ([0] * 48, [1] * 48),
    "one hour short": ([1] * 48, [1] * 47),
}
HOURS_PER_CASE = 200


def generate_boundary_tables() -> dict[str, list[dict]]:
    """Generate rows for the input tables, including each case in both the API and dump pageviews."""
    events, api_rows, dump_rows = [], [], []
    for i, (name, (baseline_views, response_views)) in enumerate(CASES.items()):
        hour = i * HOURS_PER_CASE
        events.append(
            quake(
                name,
                at(hour, minutes=20),
                {"net": "ten" if i < 10 else "rest"},
                magnitude=6.0,
            )
        )
        case_rows = hourly(
            "Valdoria", hour - len(baseline_views), baseline_views + response_views
        )
        api_rows += case_rows + hourly("Valdoria", hour - 2, [999] * 4, agent="spider")
        dump_rows += [
            make_dump_row("en.pedia", "Earthquake", row["hour_ts"], row["views"] or 0)
            for row in case_rows
        ]

    # The minimum number of hours required for a correlation, and one fewer.
    events.append(quake("correlated", at(-200)))
    api_rows += hourly("Three hours", -201, [1, 5, 2]) + hourly(
        "Two hours", -201, [1, 5]
    )
    dump_rows += [
        make_dump_row("de.pedia", f"{n} hours", at(-500 + hour), hour)
        for n in (47, 48)
        for hour in range(n)
    ]
    # Ingested exactly when the first window closes.
    api_rows.append(
        view("Two hours", at(-200), 5, ingest_time=at(-200 + 73 + LATENESS_HOURS))
    )

    files = [dump_file_name(at(hour)) for hour in (-1, 0)]
    return {
        "seismic_events": events,
        "api_pageviews": api_rows,
        "dump_pageviews": dump_rows,
        "dump_lines": [
            {"file_name": name, "line": b"en.pedia Earthquake 1 0"} for name in files
        ],
        "manifests": [
            manifest("no width", files, window={"pre_hours": 0, "post_hours": 0})
        ],
        "tracked_articles": [{"article": "Earthquake", "added_at": None}],
    }
