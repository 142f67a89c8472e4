"""Table specs for a city's crime reports and its offence code list."""

from recension.spec import Field, TableSpec

# Source columns in file order, with their types, length limits and display names.
REPORTS = TableSpec(
    prefix="reports",
    fields=(
        Field("id", "bigint", label="Record ID"),
        Field("case_number", "string", 10, "Case Number"),
        Field("orig_date", "timestamp_ntz", label="Report Date"),
        Field("block", "string", 50, "Block"),
        Field("iucr", "string", 10, "IUCR Code"),
        Field("primary_type", "string", 100, "Primary Classification"),
        Field("description", "string", 100, "Secondary Classification"),
        Field("location_description", "string", 100, "Location Description"),
        Field("arrest", "boolean", label="Arrest"),
        Field("domestic", "boolean", label="Domestic"),
        Field("beat", "string", 10, "Beat"),
        Field("district", "string", 5, "District"),
        Field("ward", "int", label="Ward"),
        Field("community_area", "string", 10, "Community Area"),
        Field("fbi_code", "string", 10, "FBI Code"),
        Field("x_coordinate", "int", label="X Coordinate"),
        Field("y_coordinate", "int", label="Y Coordinate"),
        Field("year", "int", label="Year"),
        Field("updated_on", "timestamp_ntz", label="Last Update"),
        Field("latitude", "double", label="Latitude"),
        Field("longitude", "double", label="Longitude"),
        Field("location", "string", 50),
    ),
    key=("id",),
    tracked=(
        "orig_date",
        "iucr",
        "primary_type",
        "description",
        "location_description",
        "arrest",
        "domestic",
        "fbi_code",
    ),
)

CODES = TableSpec(
    prefix="codes",
    fields=(
        Field("iucr", "string", 5),
        Field("primary_description", "string", 50),
        Field("secondary_description", "string", 100),
        Field("index_code", "string", 1),
        Field("active", "boolean"),
    ),
    key=("iucr",),
    tracked=("primary_description", "secondary_description", "index_code", "active"),
    unique_key=True,
)

# Columns that summarise a report in the change list.
SUMMARY_COLUMNS = (
    "case_number",
    "orig_date",
    "block",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "updated_on",
)

# Dataset name for crime reports in the location and time index, which is shared by several datasets.
INDEX_DATASET = "crime_reports"
