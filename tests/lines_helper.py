"""Building small line tables inside tests."""

from __future__ import annotations

import datetime as dt

from tallybayes.sources.lines import LINE_SCHEMA

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def line_table(spark, values, file_path="feeds/test/a.txt", first_id=1, landed=None):
    """A line table holding ``values`` in order, one line per value, ids from ``first_id``."""
    rows = []
    for i, v in enumerate(values):
        when = landed[i] if landed else BASE + dt.timedelta(minutes=i)
        rows.append((first_id + i, file_path, i + 1, v, None, when))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def classes(spark, labels):
    return spark.createDataFrame([(c,) for c in labels], "label string")
