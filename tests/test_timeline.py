"""Compare the time-sliced scan with a brute-force reference implementation."""

import operator
import random

import pytest
from pyspark.sql.functions import col

from clicktrail.operators.timeline import (
    SLICE_SECONDS_KEY,
    WindowFrame,
    Timeline,
    running_max,
    running_min,
    running_sum,
)

AGGREGATES = {
    "max": (running_max, lambda values: max(values, default=None)),
    "min": (running_min, lambda values: min(values, default=None)),
    "sum": (running_sum, sum),
}

# For each frame: the prefix length of the (time, number) sort key and the comparison operator.
WINDOW_BOUNDS = {
    WindowFrame.EARLIER_TIMES: (1, operator.lt),
    WindowFrame.THROUGH_THIS_TIME: (1, operator.le),
    WindowFrame.EARLIER_ROWS: (2, operator.lt),
    WindowFrame.THROUGH_THIS_ROW: (2, operator.le),
    WindowFrame.ALL_ROWS: (0, operator.le),
}


def brute_force_aggregate(rows, row, agg_fn, frame, backward):
    key_length, compare = WINDOW_BOUNDS[frame]

    def sort_key(record):
        return [-part if backward else part for part in record[1 : 1 + key_length]]

    partition = [other for other in rows if other[0] == row[0] and other[3] is not None]
    return agg_fn(
        [other[3] for other in partition if compare(sort_key(other), sort_key(row))]
    )


@pytest.mark.parametrize("slice_seconds", [1, 7, 10**9])
@pytest.mark.parametrize("backward", [False, True])
def test_all_frames_and_aggregates_match_brute_force(
    spark, configure, backward, slice_seconds
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "a", None]),
            rng.randint(-25, 25),
            n,
            rng.choice([None, n % 31]),
        )
        for n in range(200)
    ]
    configure(SLICE_SECONDS_KEY, slice_seconds)
    aggs = {
        f"{name}_{frame.name}": running_agg(col("value"), frame)
        for name, (running_agg, _) in AGGREGATES.items()
        for frame in WindowFrame
    }
    df = spark.createDataFrame(rows, "who string, time long, number long, value long")
    result = (
        Timeline(["who"], "time", ["number"], backward=backward)
        .scan(df, aggs)
        .collect()
    )

    assert sorted((row[:4] for row in result), key=lambda row: row[2]) == rows
    for row in result:
        expected = [
            brute_force_aggregate(rows, row, agg_fn, frame, backward)
            for _, agg_fn in AGGREGATES.values()
            for frame in WindowFrame
        ]
        assert list(row[4:]) == expected


def test_rejects_zero_slice_duration(spark, configure):
    configure(SLICE_SECONDS_KEY, 0)
    with pytest.raises(ValueError, match="at least 1"):
        Timeline([], "id", []).scan(spark.range(1), {})
