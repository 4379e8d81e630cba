"""Table schemas and column lists, from raw input to the published table."""

PRICE_KEY = ("time_interval", "resource_name", "commodity_type")

# Columns expected in every daily file.
RAW_COLUMNS = (
    "time_interval",
    "region_name",
    "commodity_type",
    "resource_type",
    "resource_name",
    "marginal_price",
)

CLEAN_COLUMNS = (*RAW_COLUMNS, "is_battery", "source", "source_url", "ingested_at_utc")
CLEAN_SCHEMA = (
    "time_interval timestamp_ntz, region_name string, commodity_type string, "
    "resource_type string, resource_name string, marginal_price double, is_battery boolean, "
    "source string, source_url string, ingested_at_utc timestamp_ntz"
)

# Columns required to publish a price table.
REQUIRED_PRICE_COLUMNS = (
    "time_interval",
    "region_name",
    "commodity_type",
    "resource_name",
    "marginal_price",
)

# Resource attributes provided by the lookup table.
ATTRIBUTES = ("plant_name", "unit_generator", "location", "fuel", "operator_owner")
LOOKUP_COLUMNS = ("resource_name", *ATTRIBUTES)

# Normalized header aliases used for the lookup columns in manually maintained workbooks.
LOOKUP_ALIASES = {
    "full_resource_name": "resource_name",
    "resource": "resource_name",
    "resources": "resource_name",
    "plant": "plant_name",
    "unit": "unit_generator",
    "generator": "unit_generator",
    "unit_gen": "unit_generator",
    "unit_generators": "unit_generator",
    "province": "location",
    "fuel_type": "fuel",
    "energy_type": "fuel",
    "operator": "operator_owner",
    "owner": "operator_owner",
    "operator_and_owner": "operator_owner",
    "operator_owner_name": "operator_owner",
}

# Column order and display names of the published table.
PUBLISHED_COLUMNS = (
    "time_interval",
    "resource_name",
    "plant_name",
    "marginal_price",
    "unit_generator",
    "fuel",
    "commodity_type",
    "operator_owner",
    "region_name",
    "location",
    "ingested_at_utc",
    "source",
    "source_url",
)
DISPLAY_NAMES = {
    "plant_name": "Plant name",
    "unit_generator": "unit/generator",
    "location": "Location",
    "operator_owner": "operator/owner",
}

# Legacy sheets have the ingestion timestamp as the last column.
LEGACY_PUBLISHED_COLUMNS = (
    *PUBLISHED_COLUMNS[:10],
    "source",
    "source_url",
    "ingested_at_utc",
)
