"""Domain constants for an insurance book of business."""

# Allowed values for the book's categorical columns.
LINES_OF_BUSINESS = ("Auto", "Homeowners", "Commercial Property", "General Liability")
CLAIM_STATUSES = ("Open", "Closed", "Reopened")
TRANSACTION_TYPES = ("OPEN", "PAYMENT", "CLOSE", "REOPEN")

# The loss measures that are developed to ultimate, and the label for the total across all lines.
MEASURES = ("paid", "incurred")
ALL_LINES = "All lines"

LINE = "line_of_business"
BY_LINE = (LINE,)

# Earned premium and exposure use a fixed 365-day year, even in leap years.
DAYS_PER_YEAR = 365
