"""The blacklisting rules and the screening decision, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import REASON_BOTH, REASON_FROM, REASON_NEITHER, REASON_TO


def volume_breach(cnt: Column, prev_max_cnt: Column, max_limit: Column) -> Column:
    """greatest(previous max, count) > limit; a NULL previous max means a new row."""
    return F.greatest(prev_max_cnt, cnt) > max_limit


def acceleration_breach(cnt: Column, prev_cnt: Column, chg_limit: Column) -> Column:
    """count / previous count > limit in real division; false when there is no
    previous count or it is zero."""
    return F.coalesce(
        F.try_divide(cnt.cast("double"), prev_cnt.cast("double")) > chg_limit, F.lit(False)
    )


def decision_reason(from_blacklisted: Column, to_blacklisted: Column) -> Column:
    """First matching reason; both flags must be non-NULL booleans."""
    return (
        F.when(from_blacklisted & to_blacklisted, F.lit(REASON_BOTH))
        .when(from_blacklisted, F.lit(REASON_FROM))
        .when(to_blacklisted, F.lit(REASON_TO))
        .otherwise(F.lit(REASON_NEITHER))
    )
