"""Default parameters of the scheduled jobs.

Time-dependent jobs take ``as_of`` explicitly (never the wall clock), so a rerun
over the same input gives the same answer. These defaults are what the command line
and the registered queries use when the caller passes nothing.
"""

AS_OF = "2025-12-31 00:00:00"     # UTC
HOT_WINDOW_DAYS = 7
HOT_HIT_THRESHOLD = 50
COLD_WINDOW_DAYS = 30
HIT_RATIO_WINDOW_DAYS = 7
SNAPSHOT_MONTH = "2025-06-01"
PREVIOUS_SNAPSHOT_MONTH = "2025-05-01"
AWARD_YEAR = 2024
DATA_GOV_SOURCE = "data_gov_tw"
# base URL of the upstream open-data portal's dataset pages; slug is appended
DATA_GOV_BASE_URL = "https://data.gov.tw/dataset/"
