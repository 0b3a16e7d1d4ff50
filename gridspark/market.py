"""Market constants shared by all models and reports."""

INTERVAL_MINUTES = 5
INTERVAL_SECONDS = INTERVAL_MINUTES * 60
INTERVALS_PER_DAY = 24 * 60 // INTERVAL_MINUTES
TRADING_PERIOD_SECONDS = 30 * 60

# Market time is a fixed offset from UTC, without daylight saving.
UTC_OFFSET_HOURS = 10

# Prices strictly above this threshold (AUD/MWh) are spikes.
SPIKE_PRICE = 300

# Time-of-use bands. Peak runs from 07:00:00 to 21:59:59 on every day of the week.
PEAK = "peak"
OFF_PEAK = "off_peak"
FIRST_PEAK_HOUR = 7
LAST_PEAK_HOUR = 21
PEAK_HOURS = LAST_PEAK_HOUR - FIRST_PEAK_HOUR + 1
OFF_PEAK_HOURS = 24 - PEAK_HOURS

# Default regions to load and accept, unless a job overrides them: (code, name, zone, market).
HOME_REGIONS = (
    ("NSW1", "New South Wales", "East Coast", "NEM"),
    ("VIC1", "Victoria", "East Coast", "NEM"),
    ("QLD1", "Queensland", "East Coast", "NEM"),
    ("SA1", "South Australia", "East Coast", "NEM"),
    ("TAS1", "Tasmania", "East Coast", "NEM"),
)
HOME_REGION_IDS = tuple(region[0] for region in HOME_REGIONS)
