"""Gated tables, recovered dates and CSV landing on hand-made rows."""

from __future__ import annotations
from datetime import datetime

import pytest
from churnlens.sources.sinks import publish, read_published


def test_unknown_published_table(spark):
    publish(spark.range(1), "one_row")
    with pytest.raises(ValueError):
        read_published(spark, "never_written")
