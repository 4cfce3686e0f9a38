"""Small input tables of edge-case values. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta

from tripstar import schema

CSV_HEADER = ",".join(schema.TRIP_FIELDS)
VALID_LINE = "Alder,POINT (1.0 10.0),POINT (2.0 20.0),2021-03-01 08:00:00,kiosk"

REGIONS = [
    *["Alder"] * 3,
    *[None] * 2,
    *[
        "alder",
        " Alder ",
        "",
        " ",
        "NA",
        "null",
        "Caf\u00e9",
        "Cafe\u0301",
        "\uff5e",
        "#1",
    ],
    *['Birch, "East"', "back\\slash\\", "two\nlines", "cr\rlf\r\n", '""', "nul\0"],
    "\U0001f697" * 100,
]
DATASOURCES = [
    *["kiosk", "cheap_mobile"] * 3,
    *["Cheap_Mobile", "kiosk ", " ", "tram", "a,b", "beacon", "\U0001f68b" * 255],
]
POINTS = [
    *[("1.0", "10.0")] * 8,
    *[("1.00", "10.0"), ("01", "10"), ("1.00005", "10.00005"), ("1.0001", "10.0")],
    *[("0", "0"), ("-0.0", "0.000"), ("-0.00001", "-0.00001"), ("-0.001", "0.01")],
    *[("21.29", "-47.90"), ("21.30", "-47.9001"), ("21.31", "-47.92"), ("100", "10")],
    *[("180", "5"), ("-179.99999", "5"), ("12", "90"), ("-100", "89.99995")],
    *[
        ("180.00000000000000000001", "5"),
        ("412.5", "5"),
        ("1.2.3", "-"),
        ("\u0661", "\u0662.5"),
    ],
    *[("1." + "1" * 23, "2"), ("1.", ".5"), ("2.0", "20.07")],
]
TIMESTAMP_STRINGS = [
    *[
        "2024-03-10 02:30:00",
        "2024-03-10 03:30:00",
        "2024-11-03T01:30:00.5",
        "2025-02-01 00:00",
    ],
    *[
        "2024-02-29",
        " 2024-02-29 10:15 ",
        "2024-06-01T00:39:44Z",
        "2025-01-01 00:00:00.000001",
    ],
    *[
        "2024-06-01 00:39:44.25-03:30",
        "1582-10-10 10:10:10",
        "0001-01-01",
        "9999-12-31 23:59:59",
    ],
    *[
        "2023-02-29",
        "0000-01-01",
        "2024-01-01 24:00",
        "2024-01-01 10:15Z",
        "junk",
        "",
        None,
    ],
]
NON_ISO_TIMESTAMP_STRINGS = [
    *[
        "30/02/2025",
        " 13/2/2025 ",
        "03/02/2025T10:15",
        "2/13/2025",
        "1/1/0000",
        "001/1/2025",
    ],
    *[
        "1-2-2025",
        "1.2.2025",
        "1/2/20255",
        "2025/1/011",
        "2025/10/1",
        "2025/2/03 01:02:03.5Z",
    ],
]
TIMESTAMPS = [
    *[datetime(2024, 3, 10, 1, 45) + timedelta(minutes=30 * n) for n in range(4)],
    datetime(2024, 3, 10, 3, 45, 0, 1),
    datetime(2024, 3, 11, 3, 45, 0, 1),
    datetime(2024, 3, 12, 3, 45, 0, 2),
    datetime(2024, 4, 30, 23, 50),
    datetime(2024, 5, 1, 0, 10, 0, 500000),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 5),
    datetime(2028, 2, 29),
    None,
]
FILE_CONTENTS = [
    "",
    "\ufeff",
    " \t\r\n\n",
    CSV_HEADER,
    f"\ufeff\n \n{CSV_HEADER}\r{VALID_LINE}\r\r\t\r{VALID_LINE}",
    f"\ufeff\ufeff{CSV_HEADER}\n{VALID_LINE}\n",
    f"{CSV_HEADER.upper()}\n{VALID_LINE},extra\n",
    f"{CSV_HEADER.replace(',', ';')}\n{VALID_LINE.replace(',', ';')}\n",
    f"{CSV_HEADER} \n{VALID_LINE}\n",
    f"{CSV_HEADER}\n{VALID_LINE}\n{VALID_LINE},\n",
    f"{CSV_HEADER}\n{VALID_LINE}\n{VALID_LINE[:30]}",
    f"{CSV_HEADER}\n{VALID_LINE}\n,,,,\n",
    f"{CSV_HEADER},region,\r\n{VALID_LINE},Birch,\r\n",
    '"datasource","a,b",datetime,destination_coord,"origin_coord",region\n'
    '"say ""hi"", twice","",NA,POINT (3 4),"x POINT (2.0 20.0), y"," Cedar "\n'
    '"""",",",,POINT (3 4),POINT (3 4),""\n'
    "back\\slash\\,#,null,POINT (5 6),POINT (7 8),\x0b\u2028\n",
    f"{CSV_HEADER}\n{VALID_LINE}",
    f"{CSV_HEADER}\n{VALID_LINE}",
]

_random = random.Random(7)
pick = _random.choice


def _generate_point() -> str:
    point = "POINT ({} {})".format(*pick(POINTS))
    return pick([point, point, f"SRID=4326;{point} POINT (9 9)"])


def _generate_raw_trips() -> list[tuple]:
    uploads = {
        upload_id: [
            (
                pick(REGIONS),
                _generate_point(),
                _generate_point(),
                pick(TIMESTAMP_STRINGS),
                pick(DATASOURCES),
            )
            for _ in range(num_rows)
        ]
        for upload_id, num_rows in [
            (7, 40),
            (-3, 4),
            (2**40, 60),
            (5, 12),
            (6, 3),
            (4, 5),
        ]
    }
    valid_fields = ("Alder", "POINT (1.0 10.0)", "POINT (1.0 10.0)")
    uploads[4] += [
        (*valid_fields, timestamp, "kiosk")
        for timestamp in ("2025-01-01", "2025-01-01 00:00", "", "?")
    ]
    uploads[5] += [
        ("r" * 101, None, "point (1 2)", None, ""),
        ("Alder", "POINT(1 2)", f"POINT (1 {'2' * 26})", None, "d" * 256),
        ("Elm", "POINT (77 7)", "POINT (+1 2)", None, None),
    ]
    uploads[11] = [
        (*valid_fields, timestamp, "tram") for timestamp in NON_ISO_TIMESTAMP_STRINGS
    ]
    uploads[12] = [
        (*valid_fields, timestamp, "kiosk")
        for timestamp in reversed(NON_ISO_TIMESTAMP_STRINGS)
    ]
    uploads[6] += [(None, *valid_fields[1:], "", "tram")]
    uploads[8] = [*reversed(uploads[6][:3]), ("", *valid_fields[1:], None, "tram")]
    uploads[9] = [*uploads[6], uploads[6][0]]
    uploads[10] = [*uploads[6], uploads[6][1]]
    rows = [(upload_id, *row) for upload_id, trips in uploads.items() for row in trips]
    return [(3 * index - 20, *row) for index, row in enumerate(rows)]


def _generate_locations() -> list[tuple]:
    points = [
        POINTS[0],
        *POINTS[7::2],
        ("-0.0", "0.000"),
        (None, "1"),
        (None, "1"),
        ("", ""),
    ]
    points += [("1.01", "10.07"), ("21.3", "-47.97"), ("-150", "7")]
    ids = [-4, *range(2, 2 * len(points) - 2, 2), 2**33]
    regions = ["Alder", None, "r" * 120, "", *(pick(REGIONS) for _ in points)]
    return [(id_, region, y, x) for id_, region, (x, y) in zip(ids, regions, points)]


def _generate_facts(
    location_ids: list, datasource_ids: list, fact_ids: list
) -> list[tuple]:
    origin_ids = location_ids + location_ids[:2] * 5
    return [
        (
            id_,
            pick(origin_ids),
            pick(location_ids),
            pick(datasource_ids),
            pick(TIMESTAMPS),
        )
        for id_ in fact_ids
    ]


def _generate_edge_case_tables() -> dict[schema.Table, list[tuple]]:
    locations = _generate_locations()
    datasource_names = [
        "tram",
        "kiosk",
        None,
        "cheap_mobile",
        "kiosk",
        "",
        "idle",
        "kiosk ",
    ]
    facts = _generate_facts(
        [row[0] for row in locations] + [999], [1, 2, 3, 4, 5, 6, 8, 99], range(-9, 300)
    )
    facts += [
        (2**34 + n, 2, -4, 5, timestamp)
        for n, timestamp in enumerate([TIMESTAMPS[11], None] * 3)
    ]
    facts += [(2**35 + n, -4, 4, 2, datetime(2024, 7, 4, 12)) for n in range(9)]
    imported_points = [*POINTS[6:], (None, "1"), ("1" * 26, "1"), ("", "")]
    imported_ids = [None, None, 1, 1, *range(40, 1, -1)]
    nan, inf = float("nan"), float("inf")
    return {
        schema.RAW_TRIPS: _generate_raw_trips(),
        schema.TRIP_UPLOADS: [
            (upload_id, "../same.csv", datetime(2024, 3, 17, 2, 30, 0, micros))
            for upload_id, micros in [(-3, 0), (1, 0), (5, 0), (7, 0), (2**40, 999999)]
        ],
        schema.TRIP_FILES: [
            (9 * index - 100, "../same.csv", text)
            for index, text in enumerate(FILE_CONTENTS)
        ],
        schema.LOCATIONS: locations,
        schema.DATASOURCES: list(enumerate(datasource_names, start=1)),
        schema.FACTS: facts,
        schema.IMPORTED[schema.LOCATIONS]: [
            (id_, pick([*REGIONS, "r" * 101]), y, x)
            for id_, (x, y) in zip(imported_ids, imported_points * 2)
        ],
        schema.IMPORTED[schema.DATASOURCES]: [
            *[
                (None, "a"),
                (1, "kiosk"),
                (2, "b"),
                (2, "b"),
                (3, "c"),
                (3, "d"),
                (4, None),
            ],
            *[(5, "e" * 256), (9, "new"), (7, "new"), (8, "newer"), (6, "")],
        ],
        schema.IMPORTED[schema.FACTS]: _generate_facts(
            [*range(40, 0, -1), None, 77],
            [*range(11), None],
            [None, None, 5, *range(150, 0, -1)],
        )
        + [(None, 88, 88, 88, None)] * 2,
        schema.DELETE_REQUESTS: [
            *[(1, 2, None), (2, 2, 1), (3, None, None), (4, 999, 99), (5, 2**33, 7)]
        ],
        schema.WITHDRAW_REQUESTS: list(enumerate([6, 6, None, 5, 1, 8, 777, 2**40])),
        schema.REPORT_AREAS: [
            (1, "everything", -inf, -inf, inf, inf),
            (2, "one point", 1.0, 10.0, 1.0, 10.0),
            (3, None, -0.5, -0.5, -0.0, 0.5),
            (4, "swapped", 22.0, 48.0, -20.0, -48.0),
            (5, "open", -180.0, -90.0, None, 90.0),
            (6, "not a number", -180.0, -90.0, nan, 90.0),
            (7, "edge", 180.0, -1e300, 1e300, 90.0),
            (8, "off the map", 200.0, 0.0, 500.0, 10.0),
        ],
    }


EDGE_CASE_TABLES = _generate_edge_case_tables()
