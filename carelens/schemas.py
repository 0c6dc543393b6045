"""Column layouts of the five raw extracts.

Raw extracts are positional: a landed CSV file has no header, so its column
names come from these lists. Every column is a nullable string except the
landing time ``received_at`` of the two fact extracts.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

IDENTITY_COLUMNS = ["hospital_name", "address", "city", "state", "zip_code",
                    "county_name", "phone_number"]

# Topics of the national comparison columns of the hospital extract, in order.
COMPARISON_TOPICS = ["mortality", "safety_of_care", "readmission", "patient_experience",
                     "effectiveness_of_care", "timeliness_of_care",
                     "efficient_use_of_medical_imaging"]

# Patient-survey dimensions and the fields reported for each, in order.
SURVEY_DIMENSIONS = ["communication_with_nurses", "communication_with_doctors",
                     "responsiveness_of_hospital_staff", "pain_management",
                     "communication_about_medicines", "cleanliness_and_quietness",
                     "discharge_information", "overall_rating_of_hospital"]
SURVEY_FIELDS = ["floor", "achievement_threshold", "benchmark", "baseline_rate",
                 "performance_rate", "achievement_points", "improvement_points",
                 "dimension_score"]

HOSPITAL_GENERAL = (
    ["provider_id"] + IDENTITY_COLUMNS
    + ["hospital_type", "hospital_ownership", "emergency_services",
       "meets_criteria_for_meaningful_use_of_ehrs", "hospital_overall_rating",
       "hospital_overall_rating_footnote"]
    + [f"{topic}_national_comparison{suffix}"
       for topic in COMPARISON_TOPICS for suffix in ("", "_footnote")]
)

MEASURE_DATES = ["measure_name", "measure_id", "measure_start_quarter",
                 "measure_start_date", "measure_end_quarter", "measure_end_date"]

EFFECTIVE_CARE = (
    ["provider_id"] + IDENTITY_COLUMNS
    + ["condition", "measure_id", "measure_name", "score", "sample", "footnote",
       "measure_start_date", "measure_end_date", "received_at"]
)

READMISSIONS = (
    ["provider_id"] + IDENTITY_COLUMNS
    + ["measure_name", "measure_id", "compared_to_national", "denominator", "score",
       "lower_estimate", "higher_estimate", "footnote", "measure_start_date",
       "measure_end_date", "received_at"]
)

SURVEY_RESPONSES = (
    ["provider_number"] + IDENTITY_COLUMNS[:-1]
    + [f"{dim}_{field}" for dim in SURVEY_DIMENSIONS for field in SURVEY_FIELDS]
    + ["hcahps_base_score", "hcahps_consistency_score"]
)

RAW_COLUMNS = {
    "hospital_general": HOSPITAL_GENERAL,
    "measure_dates": MEASURE_DATES,
    "effective_care": EFFECTIVE_CARE,
    "readmissions": READMISSIONS,
    "survey_responses": SURVEY_RESPONSES,
}

RAW_TABLES = tuple(RAW_COLUMNS)
FACT_TABLES = ("effective_care", "readmissions")
TIMESTAMP_COLUMNS = {"received_at"}


def raw_schema(table: str, typed_timestamps: bool = True) -> StructType:
    """The schema of a raw extract; with ``typed_timestamps=False`` all strings."""
    return StructType([
        StructField(name,
                    TimestampType() if typed_timestamps and name in TIMESTAMP_COLUMNS
                    else StringType(), True)
        for name in RAW_COLUMNS[table]
    ])
