"""Default reference dates for reports, used unless the caller overrides them."""

from datetime import date, datetime

# The as-of date for evaluating support and certificate dates.
REPORT_DATE = date(2025, 3, 10)

# The end of the last backup window in the log.
BACKUP_CUTOFF = datetime(2025, 3, 10, 6)

# Models are trained on jobs started before this time and evaluated on later ones.
TRAINING_CUTOFF = datetime(2025, 3, 3)

# The start of the first time window requested from the backup servers.
FIRST_BACKUP_WINDOW = datetime(2025, 2, 3, 6)
