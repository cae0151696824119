"""Declared schemas of the raw operational tables, as the jobs receive them.

Times, dates and vitals arrive as text and are typed by the loaders; declaring the schema
avoids an inference pass over the files and pins the types whatever the files contain.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()

MERCHANTS = _schema(
    ("merchant_id", S), ("merchant_name", S), ("email", S), ("city", S),
    ("risk_score", I), ("kyc_status", S), ("onboarding_date", S),
)
SETTLEMENTS = _schema(
    ("settlement_id", S), ("merchant_id", S), ("settlement_ts", S),
    ("gross_amount", D), ("fee_amount", D), ("settlement_status", S),
)
PATIENTS = _schema(("patient_id", S), ("care_team", S))
OBSERVATIONS = _schema(
    ("observation_id", S), ("patient_id", S), ("reading_ts", S),
    ("systolic", S), ("heart_rate", S), ("device_status", S),
)
REACTORS = _schema(("reactor_id", S), ("reactor_name", S), ("facility", S))
RUNS = _schema(
    ("run_id", S), ("reactor_id", S), ("process_type", S), ("start_ts", S), ("end_ts", S),
    ("input_mass", D), ("output_mass", D), ("run_status", S),
)
CAMPAIGNS = _schema(("campaign_id", S), ("campaign_name", S), ("channel", S))
IMPRESSIONS = _schema(
    ("impression_id", S), ("campaign_id", S), ("impression_ts", TS),
    ("watched_seconds", D), ("ad_length_seconds", D), ("spend_amount", D),
    ("clicked", S), ("delivery_status", S),
)
TRIPS = _schema(
    ("trip_id", S), ("partner", S), ("dispatch_ts", S), ("promised_ts", S), ("actual_ts", S),
    ("distance_km", D), ("fare_amount", D), ("status", S), ("delay_reason", S),
)
SWAPS = _schema(
    ("swap_id", L), ("station_id", L), ("swap_date", S), ("battery_type", S), ("energy_kwh", D),
)
LOANS = _schema(
    ("loan_id", L), ("book_id", L), ("member_id", L), ("borrow_date", S), ("return_date", S),
    ("category", S), ("branch", S),
)
RIDES = _schema(
    ("ride_id", L), ("customer_id", L), ("driver_id", L), ("requested_at", TS),
    ("source", S), ("destination", S), ("distance", D), ("earnings", D),
)
TRIAGE_CASES = _schema(
    ("case_id", S), ("department", S), ("arrival_time", S), ("doctor_start_time", S), ("priority", S), ("status", S),
)
VACCINE_BATCHES = _schema(
    ("batch_id", S), ("product_name", S), ("manufacture_date", S), ("expiry_date", S),
    ("potency_pct", D), ("release_status", S),
)
MUSIC_TRACKS = _schema(
    ("track_id", S), ("artist_name", S), ("genre", S), ("release_date", S), ("status", S), ("stream_count", L),
)
IRRIGATION_RECORDS = _schema(
    ("record_id", L), ("field_id", L), ("irrigation_date", S), ("crop_type", S), ("liters_used", D),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "merchants": MERCHANTS,
    "settlements": SETTLEMENTS,
    "patients": PATIENTS,
    "observations": OBSERVATIONS,
    "reactors": REACTORS,
    "runs": RUNS,
    "campaigns": CAMPAIGNS,
    "impressions": IMPRESSIONS,
    "trips": TRIPS,
    "swaps": SWAPS,
    "loans": LOANS,
    "rides": RIDES,
    "triage_cases": TRIAGE_CASES,
    "vaccine_batches": VACCINE_BATCHES,
    "music_tracks": MUSIC_TRACKS,
    "irrigation_records": IRRIGATION_RECORDS,
}
