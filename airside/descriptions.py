"""Catalog descriptions for the bronze table, the models and their columns."""

from __future__ import annotations

RELATION_DESCRIPTIONS = {
    (
        "bronze",
        "flights",
    ): "Feed records as loaded: all rows of each flight from its last batch.",
    (
        "staging",
        "stg_flights",
    ): "Each flight's latest bronze row that names both of its airports.",
    (
        "marts",
        "fct_flights",
    ): "One row per flight, with its duration, delays and status label.",
    ("marts", "dim_airlines"): "One id, ICAO code and name for each airline IATA code.",
    (
        "marts",
        "dim_airports",
    ): "Each airport code and name, with the roles in which it appears.",
}


def _describe_endpoint_columns(prefix: str, endpoint: str) -> dict[str, str]:
    """Return departure or arrival column descriptions, keyed by bronze and model column names."""
    descriptions = {
        ("iata", "airport_iata"): f"Three-letter IATA code of the {endpoint} airport.",
        ("icao", "airport_icao"): f"Four-letter ICAO code of the {endpoint} airport.",
        (
            "airport",
            "airport_name",
        ): f"Name of the {endpoint} airport, as the feed spells it.",
        ("terminal", "terminal"): f"Terminal at the {endpoint} airport.",
        ("gate", "gate"): f"Gate at the {endpoint} airport.",
        (
            "delay",
            "delay_minutes",
        ): f"Minutes of {endpoint} delay according to the feed.",
        (
            "scheduled",
            "scheduled_time",
        ): f"Time of {endpoint} by the timetable, in UTC.",
        (
            "estimated",
            "estimated_time",
        ): f"The feed's latest forecast of the {endpoint} time, in UTC.",
        (
            "actual",
            "actual_time",
        ): f"When the {endpoint} took place, in UTC; null until then.",
        (
            "timezone",
            "timezone",
        ): f"IANA zone of the {endpoint} airport; not applied to any time.",
    }
    return {
        name: description
        for (bronze_suffix, model_suffix), description in descriptions.items()
        for name in (f"{prefix}_{bronze_suffix}", f"{endpoint}_{model_suffix}")
    } | {
        f"{endpoint}_delay_minutes_actual": f"Actual minus scheduled {endpoint} time; negative if early.",
        f"is_missing_{endpoint}_airport": f"Whether the {endpoint} airport has neither code.",
    }


# A column name has the same meaning in every relation that contains it.
COLUMN_DESCRIPTIONS = {
    "record_id": "Random UUID of this bronze row.",
    "api_call_id": "Reserved for the service's own request id; loads leave it null.",
    "raw_json": "The whole record as JSON, unknown keys included; null if from the archive.",
    "flight_key": "MD5 of the flight id and the scheduled departure.",
    "flight_id": "What loads replace by: the IATA flight code, or ICAO in a batch that has none.",
    "flight_identifier": "Code to show: IATA, else ICAO, else the bare number.",
    "flight_iata": "Flight code with the airline's IATA prefix.",
    "flight_icao": "Flight code with the airline's ICAO prefix.",
    "flight_number": "Flight code without a prefix, kept as text.",
    "flight_status": "Status as the feed words it, such as scheduled, active or landed.",
    "flight_status_description": "Status for display; one without a label is passed on.",
    "flight_updated": "When the feed last changed the record, in UTC.",
    "flight_status_updated_at": "When the feed last changed the record, in UTC.",
    "is_invalid_flight_id": "Whether the flight id is null.",
    "aircraft_iata": "IATA code of the aircraft model.",
    "aircraft_icao": "ICAO code of the aircraft model; null until filled from the raw JSON.",
    "aircraft_registration": "Tail mark of the aircraft.",
    "aircraft_serial": "The maker's serial number of the aircraft.",
    "aircraft_type": "Name of the aircraft model.",
    "airline_id": "The feed's number for the airline that sells the flight.",
    "airline_name": "Name of the airline, as the feed spells it.",
    "airline_iata": "Two-character IATA code of the airline.",
    "airline_icao": "Three-letter ICAO code of the airline.",
    "codeshare_airline_iata": "IATA code of the airline whose flight is resold.",
    "codeshare_airline_icao": "ICAO code of the airline whose flight is resold.",
    "codeshare_flight_iata": "IATA code of the resold flight; null if flown under its own code.",
    "codeshare_flight_number": "Number of the resold flight.",
    **_describe_endpoint_columns("dep", "departure"),
    **_describe_endpoint_columns("arr", "arrival"),
    "arr_baggage": "Baggage belt at the arrival airport.",
    "scheduled_flight_duration_hours": "Scheduled arrival minus scheduled departure, in hours.",
    "airport_iata": "Three-letter IATA code; it has a row for each spelling of its name.",
    "airport_name": "Name of the airport, as the feed spells it.",
    "airport_roles": "Whether flights arrive here, depart here, or both.",
    "appearance_count": "Number of roles, one or two; not a number of flights.",
    "data_retrieved_at": "When the poll ran, in UTC.",
    "ingested_at": "When the row was stored in bronze, in UTC.",
    "record_ingested_at": "When the flight's row was stored in bronze, in UTC.",
    "fact_table_loaded_at": "When this row was built, in UTC.",
    "dim_loaded_at": "When this row was built, in UTC.",
}
