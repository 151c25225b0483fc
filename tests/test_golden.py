"""The hand-worked golden case through every model and check."""

import datetime as dt
from decimal import Decimal

import pytest

from meterline.plans import quality
from tests.fixtures import golden_sources


@pytest.fixture(scope="module")
def golden(spark):
    return golden_sources(spark)


def test_dropped_rows_add_up(golden):
    rows = {(r.taxi_type, r.reason): r.rows for r in quality.dropped_rows_by_reason(golden).collect()}
    assert rows[("yellow", "null_key")] == 1
    assert rows[("yellow", "duplicate_key")] == 1
    assert rows[("yellow", "outside_window")] == 1
    assert rows[("yellow", "loaded")] == 4
    assert rows[("green", "null_payment_type")] == 1
    assert sum(v for (t, _), v in rows.items() if t == "yellow") == 7
    assert sum(v for (t, _), v in rows.items() if t == "green") == 2
