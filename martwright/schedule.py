"""Default dates for the current reporting cycle.

Jobs never read the system clock, so runs are reproducible. Each job takes its dates as
arguments and defaults to the values here.
"""

from datetime import date, datetime

LOAD_TIME = datetime(2025, 1, 1, 3, 0)
LAST_MART_REFRESH = date(2024, 11, 15)

# The closed months that a backfill restates.
FIRST_RESTATED_MONTH = "2024-08"
LAST_RESTATED_MONTH = "2024-10"

# Customer reports include orders created before this date.
REPORT_DATE = date(2024, 12, 1)
CAMPAIGN_START = date(2024, 12, 1)
CAMPAIGN_END = date(2025, 2, 28)

# Run timestamps used to replay the refresh log.
REFRESH_TIMES = (
    datetime(2021, 12, 31, 12, 0),
    datetime(2024, 11, 15, 12, 0),
    datetime(2024, 11, 30, 12, 0),
    datetime(2024, 12, 1, 12, 0),
)

# Each model is trained on data available before its cutoff and evaluated on later data.
PRODUCT_TYPE_CUTOFF = date(2024, 1, 1)
PROPENSITY_CUTOFF = date(2024, 6, 1)
FORECAST_CUTOFF = date(2024, 7, 1)
RECOMMENDATION_CUTOFF = date(2024, 7, 1)
