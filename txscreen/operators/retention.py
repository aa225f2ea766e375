"""Reader-side retention of the transaction log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_retention(log: DataFrame, as_of: datetime) -> DataFrame:
    """Rows of the log visible at ``as_of``.

    The log has ``written_at`` and ``expires_at``; rows without an expiry
    (bulk-loaded rows) are always visible, others from when they were written
    until they expire. The stored log keeps every row; retention is the
    reader's choice, so no job ever deletes history to apply it.
    """
    return log.where(
        F.col("expires_at").isNull()
        | ((F.col("written_at") <= F.lit(as_of)) & (F.lit(as_of) < F.col("expires_at")))
    )
