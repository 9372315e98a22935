"""A small dataset with frequent edge cases: ties, nulls, boundary values, duplicates and late-arriving rows.

All data is synthetic, including the corrupted lines and documents.
"""

import itertools
import json
import random
from datetime import datetime, timedelta

from tests.rows import (
    NOON,
    at,
    dump_file_name,
    make_dump_row,
    manifest,
    quake,
    response,
    make_snapshot,
    format_api_timestamp,
    view,
)

# Hour offsets from noon on 15 March, covering about three weeks across late February and most of March.
_HOUR_OFFSETS = [*range(-400, -300), *range(-130, 350)]
_OUTAGE_HOURS = range(40, 70)

# U+FF5E sorts before U+1F30B by code point, but after it in UTF-16.
_EVENT_IDS = ["a", "A", "a ", "\uff5e", "\U0001f30b", *[f"q{i}" for i in range(70)]]
_PLACES = ["1 km N of X, Valdoria"] * 4 + [
    "Y, Z,  New Téhu ",
    "Flat",
    "X, Zero",
    "X, Rare",
    "X,",
    "X, valdoria",
    None,
]
_COORDINATES = [
    (10.0, 20.0),
    (10.3, 20.2),
    (0.0, 179.9),
    (0.0, -179.9),
    (90.0, 0.0),
    (89.8, 170.0),
    (95.0, 0.0),
    (None, 0.0),
]
_TITLES = [
    "Earthquake",
    "Valdoria",
    "valdoria",
    "_Valdoria_",
    "Flat",
    "",
    "_",
    "T%C3%A9hu",
    "Te\u0301hu",
    "Téhu",
]
_EDGE_CASE_TITLES = [
    "100%",
    "100%25",
    "%FF",
    "a+b",
    "A%2Bb",
    "%2541",
    "%41",
    "éa",
    "Éa",
    "\uff5e",
    "\U0001f30b",
    "x" * 2000,
]
_BAD_LINES = [
    b"",
    b" ",
    b"de.pedia Short",
    b"de.pedia\tTabs\t3",
    b"de.pedia  5 0",
    b"de.pedia Gap  5",
    b"EN.pedia Upper 2 0",
    b"enu.pedia Other 2 0",
    b"de.pedia Bytes\xff\xe2\x82 4 0",
    "\xa0\u3000de.pedia Padded 4\u2003".encode(),
    "de.pedia Digits ٣ 0".encode(),
    *[
        b"en.pedia Earthquake %s 0" % views
        for views in (b"12x", b"1.5", b"1_000", b"+7", b"-3", b"007", b"+")
    ],
    *[b"de.pedia Large %d 0" % views for views in (2**32, 2**63)],
]
_BAD_BODIES = [
    None,
    "",
    "<html>Busy</html>",
    "null",
    "[]",
    "{}",
    '{"features": [], "items": []}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "seismic_events": _generate_events(rng),
        "api_pageviews": _generate_api_rows(rng),
        "dump_pageviews": _generate_dump_rows(rng),
        "dump_lines": _generate_dump_lines(rng),
        "manifests": _generate_manifests(),
        "feed_snapshots": _generate_snapshots(rng),
        "api_responses": _generate_responses(rng),
        "tracked_articles": [
            {"article": article, "added_at": None}
            for article in [
                "Valdoria",
                "Valdoria",
                "Earthquake",
                "Rare",
                "",
                "a b*~/?+%",
                "Téhu",
                "\U0001f30b",
            ]
        ],
    }


def _generate_events(rng: random.Random) -> list[dict]:
    def random_event_time() -> datetime | None:
        hour = rng.choice(
            [
                rng.randint(-480, 430),
                rng.choice(_HOUR_OFFSETS),
                rng.choice([0, 72, 144]),
            ]
        )
        millis = rng.choice([0, 0, 1, -1, rng.randrange(3_600_000)])
        return at(hour, milliseconds=millis) if rng.random() > 0.05 else None

    rows = []
    for event_id in [*_EVENT_IDS, None, None]:
        event_time, place, (latitude, longitude) = (
            random_event_time(),
            rng.choice(_PLACES),
            rng.choice(_COORDINATES),
        )
        for _ in range(rng.randint(1, 5)):
            updated_time = (event_time or NOON) + timedelta(
                hours=rng.choice([-1, 1, 1, 30, 300])
            )
            aliases = rng.choice(
                [
                    f",{event_id},",
                    f",{rng.choice(_EVENT_IDS)},,other{rng.randrange(40)},",
                    "",
                    None,
                ]
            )
            row = quake(
                event_id,
                event_time if rng.random() > 0.15 else random_event_time(),
                {
                    "ids": aliases,
                    "felt": rng.choice([None, 0, 7, 90]),
                    "tsunami": rng.choice([None, 0, 1]),
                },
                updated_time=updated_time if rng.random() > 0.1 else None,
                ingest_time=updated_time + timedelta(hours=rng.choice([0, 0, 5, 400])),
                latitude=latitude,
                longitude=longitude,
                depth_km=rng.choice([None, -11.0, 0.0, 12.5, 70.0, 300.0]),
                magnitude=rng.choice(
                    [None, -9.99, -0.5, 0.0, 2.25, 4.0, 5.0, 5.99, 6.0, 7.5, 10.5]
                ),
                place_description=place,
            )
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_api_rows(rng: random.Random) -> list[dict]:
    view_generators = {
        "Valdoria": lambda hour: rng.randint(20, 30)
        + hour % 24
        + rng.choice([0] * 60 + [90, 900]),
        "New_Téhu": lambda hour: rng.choice([0, 0, 0, 1, 2, -1, None]),
        "Earthquake": lambda hour: rng.randint(0, 40) + 500 * (0 <= hour < 4),
        "Flat": lambda hour: 7,
        "Zero": lambda hour: 0,
        "": lambda hour: rng.randint(1, 3),
    }
    rows = [view("Rare", at(hour), 3 + hour % 5) for hour in range(-120, 340, 50)]
    for (article, generate_views), hour in itertools.product(
        view_generators.items(), _HOUR_OFFSETS
    ):
        if hour in _OUTAGE_HOURS or rng.random() < 0.03:
            continue
        row = view(article, at(hour), None if hour == 9 else generate_views(hour))
        reingest_time = row["ingest_time"] + timedelta(hours=rng.choice([0, 24, 300]))
        variants = [
            row,
            {
                **row,
                "views": row["views"] and row["views"] + rng.choice([-1, 2]),
                "ingest_time": reingest_time,
            },
            {**row, "views": None, "ingest_time": reingest_time},
            {**row, "agent": "spider"},
            {
                **row,
                "access": "desktop",
                "project": rng.choice(["en.pedia", "de.pedia"]),
            },
            {
                **row,
                "request_params": json.dumps(
                    {
                        "start": format_api_timestamp(at(hour + 1)),
                        "end": format_api_timestamp(at(hour + 200)),
                    }
                ),
            },
        ]
        rows += [
            row,
            *[
                variant
                for variant in variants
                if article != "Flat" and rng.random() < 0.03
            ],
        ]
    rng.shuffle(rows)
    return rows


def _generate_dump_rows(rng: random.Random) -> list[dict]:
    rows = [
        make_dump_row("de.pedia", "Valdoria", at(45), 5, view_hour=hour)
        for hour in (24, -1, 100)
    ]
    rows.append(make_dump_row("tiny.pedia", "Once", at(3), 9))
    rows += [
        make_dump_row("null.pedia", title, at(3), views)
        for title, views in (("Up", 4), ("Down", -4))
    ]
    for hour, project in itertools.product(range(-90, 110), ["en.pedia", "de.pedia"]):
        if hour in _OUTAGE_HOURS:
            continue
        for title in rng.sample(_TITLES, rng.choice([2, 8])) + rng.sample(
            _EDGE_CASE_TITLES, 1
        ):
            row = make_dump_row(
                project,
                title,
                at(hour),
                7 if title == "Flat" else rng.choice([1, 1, 2, 3, -2, 0, 60]),
            )
            reingest_time = row["ingested_at"] + timedelta(hours=rng.choice([0, 50]))
            variants = [
                row,
                {
                    **row,
                    "views": row["views"] + rng.choice([-1, 1]),
                    "ingested_at": reingest_time,
                },
            ]
            rows += [row, *[variant for variant in variants if rng.random() < 0.04]]
    rng.shuffle(rows)
    return rows


def _generate_dump_lines(rng: random.Random) -> list[dict]:
    file_names = [dump_file_name(at(hour)) for hour in range(-8, 26) if hour != 5]
    file_names += [
        dump_file_name(at(2)) + ".1",
        "pageviews-20250315-240000.gz",
        "pageviews-20250230-010000.gz",
        "notes 100%.txt",
    ]
    pages = [
        b"%s %s" % page
        for page in itertools.product(
            [b"en.pedia", b"de.pedia"], [b"Earthquake", b"Valdoria"]
        )
    ]
    return [
        {"file_name": file_name, "line": line}
        for file_name in file_names
        for line in [
            b"%s %d 0" % (page, rng.randint(0, 9)) for page in rng.choices(pages, k=4)
        ]
        + rng.choices(_BAD_LINES, k=5)
    ]


def _generate_manifests() -> list[dict]:
    files = [dump_file_name(at(hour)) for hour in range(-6, 25)]
    valid_manifest = manifest("whole", files, at(0.5))
    return [
        valid_manifest,
        manifest(
            "on the hour",
            [*files[5:9], *files[5:7], files[8] + ".1", dump_file_name(at(100))],
        ),
        manifest(
            "typos",
            [
                *files[:9],
                "pageviews-20250315-240000.gz",
                "pageviews-20250317-240000.gz",
                None,
            ],
        ),
        manifest("empty", []),
        manifest("no list", files[0]),
        manifest("no url", files, base_url=7),
        manifest("no event", files[:2], event=None, window=None),
        manifest("event in words", files[:2], event="the big one", window=[6, 24]),
        manifest("vague", files[:2], event={"event_time_utc": "at noon"}),
        manifest("backward", files[4:9], window={"pre_hours": -1, "post_hours": 2}),
        {"manifest_name": "cut off", "body": valid_manifest["body"][:-3]},
        {"manifest_name": "trailing", "body": valid_manifest["body"] + "}"},
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    events = _generate_events(rng)
    snapshots = [
        make_snapshot(
            i,
            at(rng.randrange(0, 500, 10)),
            rng.choices(events, k=12),
            url=f"feed/{i % 3}",
        )
        for i in range(30)
    ]
    incomplete_features = [
        {"id": "bare"},
        {"id": "zero", "properties": {"time": 0, "updated": 0}, "geometry": None},
        {},
    ]
    bodies = [
        *_BAD_BODIES,
        snapshots[0]["body"][:-2],
        snapshots[0]["body"] + "x",
        json.dumps({"features": incomplete_features}, indent=2),
    ]
    return snapshots + [
        {**snapshots[0], "snapshot_id": 100 + i, "body": body}
        for i, body in enumerate(bodies)
    ]


def _generate_responses(rng: random.Random) -> list[dict]:
    requests = itertools.product(
        ["Valdoria", "Valdoria", "Flat", 'New "one"'], [-20, 330, 354]
    )
    responses = [
        response(i, article, start_hour, rng.choices([7, 7, 30, None], k=25))
        for i, (article, start_hour) in enumerate(requests)
    ]
    invalid_timestamps = [
        "2025031524",
        "2025023001",
        "202503151",
        "20250315120",
        " 2025031512",
        "2025031512\n",
        None,
    ]
    items = [
        {"timestamp": timestamp, "views": 1} for timestamp in invalid_timestamps
    ] + [{"timestamp": "2025033123"}]
    bad_items_body = json.dumps({"items": items})
    faults = [
        {"body": body}
        for body in [*_BAD_BODIES, responses[0]["body"][:-2], bad_items_body]
    ] + [{"http_status": 503}]
    return responses + [
        {**responses[0], "response_id": 100 + i, **fault}
        for i, fault in enumerate(faults)
    ]
