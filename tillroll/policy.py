"""The retail chain's business rules, used as defaults throughout the library."""

from datetime import UTC, date, datetime

from tillroll.functions.calendar import Period

# Receipt statuses used by the reports.
COMPLETED = "COMPLETED"
RETURNED = "RETURNED"

# Arms of a store experiment.
CONTROL = "CONTROL"
TREATMENT = "TREATMENT"

# Placeholders for a customer without an ID and a vendor without a master record.
ANONYMOUS_CUSTOMER = "CUST_00000"
UNKNOWN_VENDOR = "Vendor Desconocido"

# Stores excluded from the sales reports while their receipts are under audit.
EXCLUDED_STORES = ("TIENDA_037",)

# Exclusion rules for each analysis type, in order of precedence.
ANALYSIS_EXCLUSION_RULES = {
    "reporting": ("ZERO_AMOUNT", "PRE_OPENING", "AB_CONFLICT"),
    "sales": ("ZERO_AMOUNT", "PRE_OPENING_STORE"),
    "experiment": ("ZERO_AMOUNT", "PRE_OPENING_STORE", "AB_STORE"),
}

# Reporting periods: the full history, the half-year for year-over-year comparison, the latest
# quarter, and the POS feed monitoring window.
HISTORY_PERIOD = Period(date(2024, 1, 1), date(2025, 6, 30))
COMPARISON_PERIOD = Period(date(2025, 1, 1), date(2025, 6, 30))
LAST_QUARTER = Period(date(2025, 4, 1), date(2025, 6, 30))
MONITORING_PERIOD = Period(date(2025, 6, 23), date(2025, 8, 31))

# Morning and noon refresh times at the end of the monitoring period.
LAST_REFRESHES = (
    datetime(2025, 8, 31, 6, tzinfo=UTC),
    datetime(2025, 8, 31, 12, tzinfo=UTC),
    datetime(2025, 9, 1, 6, tzinfo=UTC),
)

# Months a store must have been open to count towards comparable-store sales.
MIN_TENURE_MONTHS = 13

# Days without a sale that suggest a stockout, and the lookback window for baseline sales.
MIN_GAP_DAYS = 3
LOOKBACK_DAYS = 30

# Date tolerance, in days, for a re-entered receipt.
MAX_REKEYED_DAYS = 1

# A floor area at least this many times its replacement value is treated as a data entry error.
AREA_TYPO_FACTOR = 5

# Feed timing: load frequency, expected store reporting delay, and the grace period for late data.
LOAD_INTERVAL = "30 minutes"
EXPECTED_DELAY_HOURS = 2
GRACE_HOURS = 3

# A store is inactive after this many hours without a sale; hours before 06:00 UTC do not count.
MIN_SILENT_HOURS = 4
FIRST_TRADING_HOUR = 6
