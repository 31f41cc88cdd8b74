"""Training and holdout split for the imputation models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hold out entire sales to prevent leakage between lots from the same sale.
HOLDOUT_DAYS_OF_MONTH = (10, 20, 30)


def role(missing: Column) -> Column:
    """Return ``missing`` for lots to impute, ``check`` for holdout lots, null for training lots."""
    is_holdout = F.dayofmonth("report_date").isin(*HOLDOUT_DAYS_OF_MONTH)
    return F.when(missing, "missing").when(is_holdout, "check")
