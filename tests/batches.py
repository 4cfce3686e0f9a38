"""Two sample uploads and the hand-computed result of loading them into an empty warehouse."""

from datetime import datetime

CSV_HEADER = "region,origin_coord,destination_coord,datetime,datasource"

FIRST_BATCH = [
    "Alder,POINT (1.0 10.0),POINT (2.0 20.0),2021-03-01 08:00:00,kiosk",
    "Birch,POINT (2.0 20.0),POINT (2.0 20.0),2021-03-02 09:00:00,cheap_mobile",
    "Cedar,POINT (1.0 10.0),POINT (-3.5 -30.5),2021-03-03 10:00:00,kiosk",
    "Alder,POINT (1.00 10.0),POINT (1.0 10.0),2021-03-28 02:30:00,beacon",
    "Birch,POINT (2.0 20.0),POINT (1.0 10.0),not-a-date,cheap_mobile",
    "Cedar,POINT (4.0 40.0),POINT (4.0 40.0),2021-04-01 00:00:00,kiosk",
]
SECOND_BATCH = [
    "Dogwood,POINT (-3.5 -30.5),POINT (6.0 60.0),2021-04-02 12:00:00,tram",
    "Alder,POINT (7.0 70.0),POINT (1.0 10.0),2021-03-30 12:00:00,kiosk",
]

# Synthetic test data: one valid row and one with a deliberately malformed point.
MALFORMED_BATCH = [
    "Elm,POINT (8.0 80.0),POINT (9.0 9.0),2021-05-01 00:00:00,ferry",
    "Elm,POINT(8.0 80.0),POINT (9.0 9.0),2021-05-01 00:00:00,",
]

# Expected table contents after loading FIRST_BATCH and then SECOND_BATCH.
DATASOURCE_ROWS = [(1, "kiosk"), (2, "cheap_mobile"), (3, "beacon"), (4, "tram")]
LOCATION_ROWS = [
    (1, "Alder", "10.0", "1.0"),
    (2, "Birch", "20.0", "2.0"),
    (3, "Alder", "10.0", "1.00"),
    (4, "Cedar", "40.0", "4.0"),
    (5, "Cedar", "-30.5", "-3.5"),
    (6, "Alder", "70.0", "7.0"),
    (7, "Dogwood", "60.0", "6.0"),
]
FACT_ROWS = [
    (1, 1, 2, 1, datetime(2021, 3, 1, 8)),
    (2, 2, 2, 2, datetime(2021, 3, 2, 9)),
    (3, 1, 5, 1, datetime(2021, 3, 3, 10)),
    (4, 3, 1, 3, datetime(2021, 3, 28, 2, 30)),
    (5, 2, 1, 2, None),
    (6, 4, 4, 1, datetime(2021, 4, 1)),
    (7, 5, 7, 4, datetime(2021, 4, 2, 12)),
    (8, 6, 1, 1, datetime(2021, 3, 30, 12)),
]
STAR_ROWS = [LOCATION_ROWS, DATASOURCE_ROWS, FACT_ROWS]


def make_csv_text(lines: list[str]) -> str:
    return "\n".join([CSV_HEADER, *lines, ""])


def make_raw_rows(uploads: dict[int, list[str]]) -> list[tuple]:
    return [
        (100 * upload_id + index, upload_id, *line.split(","))
        for upload_id, lines in uploads.items()
        for index, line in enumerate(lines)
    ]
