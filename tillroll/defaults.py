"""Business constants and default dates for jobs."""

from datetime import date, datetime

# The product categories that the shop sells.
CATEGORIES = ("Electronics", "Clothing", "Sports", "Home", "Books")

# A well-formed email address. Must be matched against the whole value.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Streaming jobs partition previously seen sales into ranges of 2 ** 24 IDs, a few hundred megabytes each.
SALE_RANGE_BITS = 24

# The logical date of a daily run, export or report.
RUN_DATE = date(2025, 10, 1)

# Merge jobs initialise the target with rows loaded before this cutoff, then merge in the rest.
MERGE_FROM = datetime(2025, 9, 1)
RESTATE_FROM = datetime(2025, 9, 30)

# The incremental load stops once at this time, then resumes with later deliveries after a restart.
RESTART_AT = datetime(2025, 10, 2)

# The date of the load to roll back.
WITHDRAWN_DATE = date(2025, 2, 14)

# Customers last seen before this date have their names and addresses erased.
DORMANT_BEFORE = date(2024, 10, 1)

# Models are trained only on sales dated before these cutoffs.
HOLDOUT_FROM = date(2025, 7, 1)
FORECAST_FROM = date(2025, 9, 1)
