"""Test the interval operators against a brute-force, day-by-day reference."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest

from rosterlake.operators.intervals import (
    make_contiguous,
    clip_periods,
    count_periods_by_day,
    resolve_overlaps_by_day,
    locate,
    merge_overlapping_periods,
)
from tests.support import day, frame, collect_sorted_rows

SCHEMA = "key int, start_date date, end_date date, rank int"
DAYS = [day("2024-01-01") + timedelta(days=n) for n in range(91)]
KEYS = range(40)


@pytest.fixture(scope="module")
def rows():
    """Generate adjacent, overlapping, duplicate, open-ended, zero-length and inverted periods."""
    rng = Random(3)

    def generate_period():
        start = rng.choice(DAYS[5:70:2])
        length = rng.choice([None, -2, 0, 1, 1, 2, 2, 4, 6, 15])
        end = None if length is None else start + timedelta(days=length)
        return rng.choice([1] * 19 + list(KEYS[1:])), start, end, rng.randrange(3)

    return [generate_period() for _ in range(300)]


@pytest.fixture(scope="module")
def periods(spark, rows):
    return frame(spark, SCHEMA, rows)


def expand_to_days(rows):
    return [
        (key, date, *rest)
        for key, start, end, *rest in rows
        for date in DAYS
        if start <= date and (end is None or date < end)
    ]


def test_make_contiguous_leaves_no_gaps_or_overlaps(periods, rows):
    contiguous = collect_sorted_rows(make_contiguous(periods, ["key"], ["rank"]))
    starts = sorted({row[:2] for row in rows})
    next_starts = {
        prev: curr[1] for prev, curr in pairwise(starts) if prev[0] == curr[0]
    }
    ends = {row[:2]: row[2] for row in contiguous}
    assert len(ends) == len(contiguous)
    assert next_starts.items() <= ends.items()
    assert all(start != end for (_, start), end in ends.items())


def test_start_date_ties_prefer_open_period_then_highest_rank(spark):
    start, end = DAYS[0], DAYS[30]
    tied_rows = [(1, start, end, 9), (1, start, None, 4), (1, start, None, 5)]
    assert collect_sorted_rows(
        make_contiguous(frame(spark, SCHEMA, tied_rows), ["key"], ["rank"])
    ) == [tied_rows[2]]


def test_merged_periods_preserve_coverage_without_overlap_or_adjacency(periods, rows):
    merged = collect_sorted_rows(merge_overlapping_periods(periods, ["key"]))
    assert expand_to_days(merged) == sorted(
        {(key, date) for key, date, _ in expand_to_days(rows)}
    )
    assert all(
        prev[2] < curr[1] for prev, curr in pairwise(merged) if prev[0] == curr[0]
    )


def test_daily_counts_match_number_of_covering_periods(periods, rows):
    first, last = DAYS[20], DAYS[50]
    expected = Counter(
        (date, rank) for _, date, rank in expand_to_days(rows) if first <= date <= last
    )
    counts = count_periods_by_day(
        clip_periods(periods, first, last), ["rank"], "periods"
    )
    assert collect_sorted_rows(counts) == sorted(
        (*group, count) for group, count in expected.items()
    )


def test_locate_classifies_dates_relative_to_periods_per_key(spark, periods, rows):
    days_by_key = {key: set() for key in KEYS}
    for key, date, _ in expand_to_days(rows):
        days_by_key[key].add(date)

    def classify_date(days, date):
        if not days or date in days:
            return "inside" if days else "none"
        return (
            "before" if date < min(days) else "after" if date > max(days) else "between"
        )

    points = [(key, date) for key in KEYS for date in DAYS]
    located = collect_sorted_rows(
        locate(frame(spark, "key int, day date", points), periods, ["key"], "day")
    )
    assert located == [
        (key, date, classify_date(days_by_key[key], date)) for key, date in points
    ]
    assert len({row[2] for row in located}) == 5


def test_each_day_is_assigned_only_to_highest_ranked_period(periods, rows):
    max_ranks = {(key, date): rank for key, date, rank in sorted(expand_to_days(rows))}
    months = [date for date in DAYS if date.day == 1]
    masks = resolve_overlaps_by_day(periods, ["key"], ["rank"], months)
    assigned_ranks = [
        ((key, month + timedelta(days=bit)), rank)
        for key, rank, month, mask in collect_sorted_rows(masks)
        for bit in range(32)
        if mask >> bit & 1
    ]
    assert sorted(assigned_ranks) == sorted(max_ranks.items())
