"""Look up messages in the log tables at a cost independent of log size.

Every copy of a message has the same ``received_at``, and the logs are sorted by its hour. A lookup
therefore only needs to read the few Parquet pages that cover the requested messages' hours.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from tillbook.storage.warehouse import Snapshot

# Above this limit, ranges are merged across the smallest gaps, which only widens the scan.
_MAX_HOUR_RANGES = 64


def received_hour() -> Column:
    """Return ``received_at`` in epoch hours, since Parquet has no statistics for Spark's default timestamp type."""
    return expr("int(floor(unix_seconds(received_at) / 3600))")


def _covering_hour_ranges(hours: list[int]) -> list[tuple[int, int]]:
    """Return inclusive ``(first, last)`` ranges that together cover the given hours."""
    gaps = [
        (before, after)
        for before, after in pairwise(sorted(hours))
        if after > before + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_HOUR_RANGES - 1]
    bounds = (
        sorted([min(hours), max(hours), *(hour for gap in widest_gaps for hour in gap)])
        if hours
        else []
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))


@dataclass(frozen=True)
class MailHistory:
    """Prunes log tables to the rows that may match ``mail``, which must have ``msg_id`` and ``received_at``."""

    mail: DataFrame

    @cached_property
    def _may_concern(self) -> Column:
        # Safe to collect: the number of distinct hours is bounded by the time span, not the row count.
        hours, *id_range = self.mail.agg(
            collect_set(received_hour()), F.min("msg_id"), F.max("msg_id")
        ).first()
        hour_filters = (
            f"received_hour BETWEEN {first} AND {last}"
            for first, last in _covering_hour_ranges(hours)
        )
        return expr(" OR ".join(["received_hour IS NULL", *hour_filters])) & col(
            "msg_id"
        ).between(*id_range)

    def of(self, log: Snapshot) -> DataFrame:
        """Return a superset of the log rows for ``mail``, with the message ID as ``msg_id``."""
        log_df = log.since(0).withColumnRenamed("gmail_msg_id", "msg_id")
        return log_df.filter(self._may_concern) if log.live else log_df
