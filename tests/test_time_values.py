"""TIME cells and instants at the edges of their ranges."""

import pytest

from tributary.operators.decode import _time2_micros


@pytest.mark.parametrize(
    "stored, digits, micros",
    [
        ("800000", 0, 0),
        ("7fffff", 0, -1_000_000),
        ("80000132", 2, 1_500_000),
        ("7ffffece", 2, -1_500_000),
        ("7ffffeffff", 4, -1_000_100),
        ("b46efb000000", 6, 838 * 3_600_000_000 + 59 * 60_000_000 + 59_000_000),
    ],
)
def test_time_of_day_and_its_fraction(stored, digits, micros):
    raw = bytes.fromhex(stored)
    assert _time2_micros(b"\0" + raw, 1, digits) == (micros, 1 + len(raw))
