"""Schemas for feed records and the tables that store them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Field names for each nested section of a feed record.
SECTION_FIELDS = {
    "flight": "iata icao number".split(),
    "aircraft": "iata registration serial type".split(),
    "airline": "id name iata icao".split(),
    "codeshare": "airline_iata airline_icao flight_iata flight_number".split(),
    "departure": (
        "airport iata icao terminal gate delay scheduled estimated actual timezone"
    ).split(),
    "arrival": (
        "airport iata icao terminal gate baggage delay scheduled estimated actual timezone"
    ).split(),
}
_SHORT_PREFIXES = {"departure": "dep", "arrival": "arr"}

# Maps each of the 38 flattened columns to its path in the nested record.
FEED_PATHS = {
    f"{_SHORT_PREFIXES.get(section, section)}_{field}": f"{section}.{field}"
    for section, fields in SECTION_FIELDS.items()
    for field in fields
} | {"flight_status": "flight_status", "flight_updated": "updated"}
FEED_COLUMNS = list(FEED_PATHS)

INTEGER_COLUMNS = ["airline_id", "dep_delay", "arr_delay"]
TIMESTAMP_COLUMNS = [
    *(
        f"{prefix}_{suffix}"
        for prefix in ("dep", "arr")
        for suffix in ("scheduled", "estimated", "actual")
    ),
    "flight_updated",
]


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _feed_types(columns: Iterable[str]) -> dict[str, DataType]:
    type_overrides = dict.fromkeys(INTEGER_COLUMNS, IntegerType())
    type_overrides |= dict.fromkeys(TIMESTAMP_COLUMNS, TimestampNTZType())
    return {name: type_overrides.get(name, StringType()) for name in columns}


# Read every leaf field as a string so invalid values can be detected and reported when cast.
_RECORD_FIELD_TYPES = {
    section: _schema(**dict.fromkeys(fields, StringType()))
    for section, fields in SECTION_FIELDS.items()
} | {"flight_status": StringType(), "updated": StringType()}

RECORD_SCHEMA = _schema(**_RECORD_FIELD_TYPES)

RESPONSES_SCHEMA = _schema(
    poll_id=LongType(),
    retrieved_at=TimestampNTZType(),
    http_status=IntegerType(),
    body=StringType(),
)

BATCHED_RECORDS_SCHEMA = _schema(
    record_seq=LongType(),
    batch_id=LongType(),
    retrieved_at=TimestampNTZType(),
    **_RECORD_FIELD_TYPES,
)

REPORTS_SCHEMA = _schema(
    report_id=LongType(),
    batch_id=LongType(),
    data_retrieved_at=TimestampNTZType(),
    **_feed_types(FEED_COLUMNS),
)
# The warehouse archive also stores each report's index in its response (null if imported).
ARCHIVE_SCHEMA = StructType([*REPORTS_SCHEMA, StructField("position", IntegerType())])

_FIRST_AIRCRAFT_COLUMN = FEED_COLUMNS.index("aircraft_iata")
BRONZE_SCHEMA = _schema(
    record_id=StringType(),
    data_retrieved_at=TimestampNTZType(),
    api_call_id=StringType(),
    flight_id=StringType(),
    **_feed_types(FEED_COLUMNS[:_FIRST_AIRCRAFT_COLUMN]),
    aircraft_icao=StringType(),
    **_feed_types(FEED_COLUMNS[_FIRST_AIRCRAFT_COLUMN:]),
    raw_json=StringType(),
    ingested_at=TimestampNTZType(),
)
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

# Lineage stored alongside the 45 bronze columns: a row's load batch and its sequence number in it.
# Both are null for rows that were imported rather than loaded.
LINEAGE_SCHEMA = _schema(batch_id=LongType(), record_seq=LongType())
STORED_BRONZE_SCHEMA = StructType(BRONZE_SCHEMA.fields + LINEAGE_SCHEMA.fields)

MARKERS_SCHEMA = _schema(run_id=LongType(), last_timestamp=StringType())

REGIONS_SCHEMA = _schema(
    airport_iata=StringType(), country_name=StringType(), region_name=StringType()
)
