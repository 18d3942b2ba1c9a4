from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random

from rosterlake.operators.sequences import find_gaps, merge_sessions
from tests.support import frame, utc_datetime, collect_sorted_rows

SPAN_SCHEMA = "key int, started_at timestamp, ended_at timestamp, events bigint"


def test_finds_gaps_within_and_across_blocks(spark):
    numbers = [
        -3,
        -1,
        0,
        1,
        2**21 - 1,
        2**21,
        2**22 - 1,
        2**22 + 1,
        2**42 - 1,
        2**42,
        2**60,
    ]
    rows = [(1, number, str(number)) for number in numbers] + [(2, 5, "alone")]
    sequence_df = frame(spark, "key int, number bigint, note string", rows[::-1])
    assert collect_sorted_rows(find_gaps(sequence_df, ["key"], "number", "note")) == [
        (1, low, high, str(low), str(high))
        for low, high in pairwise(numbers)
        if high - low > 1
    ]


def test_batch_and_incremental_sessionization_match_for_out_of_order_events(spark):
    rng = Random(5)
    gaps = [
        timedelta(seconds=rng.choice([0, 7, 400, 600, 600.001, 4000]))
        for _ in range(300)
    ]
    timestamps = list(accumulate(gaps, initial=utc_datetime("1969-12-31 20:00")))
    expected = []
    for ts in timestamps:
        if expected and ts - expected[-1][2] <= timedelta(minutes=10):
            expected[-1] = (1, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((1, ts, ts, 1))

    def sessionize(spans_df):
        return merge_sessions(spans_df, ["key"], 10, ["events"])

    events = [(1, ts, ts, 1) for ts in rng.sample(timestamps, len(timestamps))]
    first_df = frame(spark, SPAN_SCHEMA, events[:150])
    second_df = frame(spark, SPAN_SCHEMA, events[150:])
    assert collect_sorted_rows(sessionize(first_df.union(second_df))) == expected
    assert (
        collect_sorted_rows(sessionize(sessionize(first_df).union(second_df)))
        == expected
    )
