"""Schemas and column constraints for the trip warehouse and its input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maximum lengths of dimension values, in Unicode code points.
MAX_REGION_LENGTH = 100
MAX_COORDINATE_LENGTH = 25
MAX_SOURCE_NAME_LENGTH = 255
MAX_CALENDAR_LABEL_LENGTH = 20

# The header of an uploaded trip file.
TRIP_FIELDS = ("region", "origin_coord", "destination_coord", "datetime", "datasource")

POINT = ("longitude", "latitude")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and constraints.

    ``key`` is the surrogate key, and ``natural_key`` identifies a dimension member.
    A table without a key may be partitioned by month on its ``month_of`` column, so that
    an update rewrites only the affected partitions.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    natural_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    month_of: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


LOCATIONS = Table(
    "dim_location",
    {"id": "bigint", "region": "string", "latitude": "string", "longitude": "string"},
    key="id",
    natural_key=POINT,
    max_lengths={
        "region": MAX_REGION_LENGTH,
        "latitude": MAX_COORDINATE_LENGTH,
        "longitude": MAX_COORDINATE_LENGTH,
    },
)

DATASOURCES = Table(
    "dim_datasource",
    {"id": "bigint", "source_name": "string"},
    key="id",
    natural_key=("source_name",),
    max_lengths={"source_name": MAX_SOURCE_NAME_LENGTH},
)

CALENDAR = Table(
    "dim_time",
    {
        "time_id": "bigint",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "year": "int",
        "quarter": "int",
        "week_of_year": "int",
        "day_of_week": "int",
        "day_name": "string",
        "month_name": "string",
        "quarter_name": "string",
        "fiscal_year": "int",
        "fiscal_quarter": "int",
    },
    key="time_id",
    natural_key=("full_date",),
    not_null=(
        "full_date",
        "day",
        "month",
        "year",
        "quarter",
        "week_of_year",
        "day_of_week",
    ),
    max_lengths=dict.fromkeys(
        ("day_name", "month_name", "quarter_name"), MAX_CALENDAR_LABEL_LENGTH
    ),
)

FOREIGN_KEYS = {
    "location_orig_id": LOCATIONS,
    "location_dest_id": LOCATIONS,
    "datasource_id": DATASOURCES,
}

FACTS = Table(
    "fact_trips",
    {
        "id": "bigint",
        "location_orig_id": "bigint",
        "location_dest_id": "bigint",
        "datasource_id": "bigint",
        "datetime": "timestamp_ntz",
    },
    key="id",
    not_null=tuple(FOREIGN_KEYS),
)

# Ingestion channels: rows in raw_trips, file contents in trip_files, and CSV files whose ids the
# warehouse assigns. Each channel has its own id space, so an upload is identified by the
# composite key (``loaded_from``, ``upload_id``).
FROM_UPLOAD, FROM_FILE, FROM_CSV = CHANNELS = ("upload", "file", "csv")

# Maps each fact to its source row in an upload.
FACT_LINEAGE = Table(
    "fact_lineage",
    {
        "id": "bigint",
        "upload_id": "bigint",
        "row_seq": "bigint",
        "loaded_from": "string",
    },
)

# The outcome of every processed upload. Rejected uploads may be resubmitted.
UPLOAD_LOG = Table(
    "upload_log",
    {
        "upload_id": "bigint",
        "file_name": "string",
        "status": "string",
        "rows_read": "bigint",
        "bad_rows": "bigint",
        "facts_added": "bigint",
        "null_times": "bigint",
        "new_datasources": "bigint",
        "new_origins": "bigint",
        "new_destinations": "bigint",
        "reasons": "string",
        "loaded_from": "string",
        "content_hash": "bigint",
    },
    key="upload_id",
)

RAW_TRIPS = Table(
    "raw_trips",
    {
        "row_seq": "bigint",
        "upload_id": "bigint",
        **dict.fromkeys(TRIP_FIELDS, "string"),
    },
)

TRIP_UPLOADS = Table(
    "trip_uploads",
    {"upload_id": "bigint", "file_name": "string", "received_at": "timestamp_ntz"},
)

TRIP_FILES = Table(
    "trip_files", {"file_id": "bigint", "file_name": "string", "content": "string"}
)

DELETE_REQUESTS = Table(
    "delete_requests",
    {"request_id": "bigint", "location_id": "bigint", "datasource_id": "bigint"},
)

WITHDRAW_REQUESTS = Table(
    "withdraw_requests", {"request_id": "bigint", "upload_id": "bigint"}
)

REPORT_AREAS = Table(
    "report_areas",
    {
        "area_id": "bigint",
        "area_name": "string",
        "min_longitude": "double",
        "min_latitude": "double",
        "max_longitude": "double",
        "max_latitude": "double",
    },
)

# Tables from an external warehouse, delivered as plain files with no enforced constraints.
IMPORTED = {
    LOCATIONS: Table("import_locations", LOCATIONS.columns),
    DATASOURCES: Table("import_datasources", DATASOURCES.columns),
    FACTS: Table("import_facts", FACTS.columns),
}
