"""Constants for the market and its published price files."""

from datetime import timedelta

# The publisher and its download page, recorded on every loaded row.
PUBLISHER = "RSVMKT"
SOURCE_URL = "https://market.example/reserve/"

# Daily files are stored at <base path><prefix><yyyyMMdd>.csv. Download links use the base64-encoded path.
FALLBACK_BASE_PATH = "/var/www/html/wp-content/uploads/downloads/data/MPRESERVE/"
FILE_PREFIX = "MP_RESERVE_"
LINK_PARAMETER = "md_file"

# Display names for the codes used in the daily files.
COMMODITY_NAMES = {
    "Dr": "Dispatchable",
    "Rd": "Regulating Down",
    "Ru": "Regulating Up",
    "Fr": "Contingency",
}
REGION_NAMES = {"CLUZ": "Luzon", "CVIS": "Visayas", "CMIN": "Mindanao"}
BATTERY_NAME_MARKER = "_BAT"

# Prices clear every five minutes. Market time is UTC+8 with no daylight saving time.
INTERVAL = timedelta(minutes=5)
UTC_OFFSET = timedelta(hours=8)

# Prices at or above this threshold count as spikes.
SPIKE_PRICE = 5000.0
