"""Report months and epoch-coded dates."""

from __future__ import annotations

import calendar
import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import EPOCH_DAY_COLUMNS, EPOCH_SECOND_COLUMNS

UTC = dt.timezone.utc


@dataclass(frozen=True)
class ReportMonth:
    """A month's first day, last day and the UTC instants bounding it."""

    start: dt.date
    end: dt.date

    @property
    def start_ts(self) -> dt.datetime:
        return dt.datetime(self.start.year, self.start.month, self.start.day, tzinfo=UTC)

    @property
    def end_ts(self) -> dt.datetime:
        """Midnight UTC at the start of the month's last day."""
        return dt.datetime(self.end.year, self.end.month, self.end.day, tzinfo=UTC)

    @property
    def day_after_start_ts(self) -> dt.datetime:
        return self.start_ts + dt.timedelta(days=1)

    def __str__(self) -> str:
        return self.start.isoformat()


_MONTH = re.compile(r"^(\d{4})-(\d{2})(?:-(\d{2}))?$")


def parse_report_month(text: str | dt.date) -> ReportMonth:
    """Accept ``YYYY-MM`` or ``YYYY-MM-DD`` on the first of a month; reject other days."""
    if isinstance(text, dt.date):
        text = text.isoformat()
    m = _MONTH.match(text.strip())
    if not m:
        raise ValueError(f"report month must be YYYY-MM or YYYY-MM-01, got {text!r}")
    year, month = int(m.group(1)), int(m.group(2))
    day = int(m.group(3) or 1)
    if not 1 <= month <= 12:
        raise ValueError(f"no month {month} in {text!r}")
    if day != 1:
        raise ValueError(f"report month must start on the 1st, got {text!r}")
    start = dt.date(year, month, 1)
    end = dt.date(year, month, calendar.monthrange(year, month)[1])
    return ReportMonth(start, end)


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a timestamp; unparsable values become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(c.try_cast("bigint"))


def epoch_days_to_date(c: Column | str) -> Column:
    """Epoch days to a date; unparsable values become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(c.try_cast("int"))


def decode_epoch_columns(
    df: DataFrame,
    second_columns=EPOCH_SECOND_COLUMNS,
    day_columns=EPOCH_DAY_COLUMNS,
) -> DataFrame:
    """Decode the epoch-coded columns present in ``df``; absent ones are skipped.

    0 decodes to 1970-01-01 and is kept: it is a placeholder that profiling reports.
    """
    present = set(df.columns)
    changes = {c: epoch_seconds_to_timestamp(c) for c in second_columns if c in present}
    changes.update({c: epoch_days_to_date(c) for c in day_columns if c in present})
    return df.withColumns(changes) if changes else df
