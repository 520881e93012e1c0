from datetime import UTC, datetime

import pytest

from ebbline.functions import clock
from tests.support import NOW, at


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_ts = clock.timestamp_ntz_lit(at("2024-03-10 02:30:00.25"))
    result_df = spark.range(1).select(
        clock.format_timestamp(dst_gap_ts),
        clock.format_timestamp(clock.truncate_to_hour(dst_gap_ts)),
        clock.hours_between(
            clock.timestamp_ntz_lit(at("2024-03-10 01:00")),
            clock.timestamp_ntz_lit(at("2024-03-10 04:00")),
        ),
    )
    assert tuple(result_df.first()) == (
        "2024-03-10 02:30:00.250000",
        "2024-03-10 02:00:00.000000",
        3.0,
    )


def test_micros_between_is_exact_over_full_datetime_range(spark):
    micros = clock.micros_between(
        clock.timestamp_ntz_lit(datetime.min), clock.timestamp_ntz_lit(datetime.max)
    )
    assert spark.range(1).select(micros).first()[0] == 315_537_897_599_999_999


def test_subtract_days_clamps_to_datetime_min():
    assert clock.subtract_days(NOW, 2**31 - 1) == datetime.min


def test_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError):
        clock.timestamp_ntz_lit(datetime.now(UTC))
