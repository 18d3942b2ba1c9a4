from collections import Counter

from rosterlake.operators.merge import (
    apply_diff,
    diff_rows,
    deduplicate_by_rank,
    upsert,
)
from tests.support import frame, collect_sorted_rows

SCHEMA = "key int, rank int, note string"


def test_deduplicate_by_rank_is_independent_of_row_order(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "b"),
        (1, None, "z"),
        (1, 4, "z"),
        (None, 1, "a"),
        (2, None, None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        deduplicated = deduplicate_by_rank(
            frame(spark, SCHEMA, ordered_rows), ["key"], ["rank"]
        )
        assert collect_sorted_rows(deduplicated) == [
            (None, 1, "a"),
            (1, 5, "b"),
            (2, None, None),
        ]


def test_upsert_inserts_updates_and_is_idempotent(spark):
    existing = frame(spark, SCHEMA, [(1, 1, "old"), (2, 1, "old"), (4, 9, "old")])
    incoming = frame(spark, SCHEMA, [(2, 2, "new"), (3, 2, "new"), (4, 2, "late")])
    merged = upsert(existing, incoming, ["key"], ["rank"])
    assert collect_sorted_rows(merged) == [
        (1, 1, "old"),
        (2, 2, "new"),
        (3, 2, "new"),
        (4, 9, "old"),
    ]
    assert collect_sorted_rows(
        upsert(merged, incoming, ["key"], ["rank"])
    ) == collect_sorted_rows(merged)


def test_diff_counts_duplicates_and_round_trips(spark):
    unchanged = (1, None, "a")
    reduced = (2, 1, None)
    deleted = (3, 1, "a")
    inserted = (None, None, None)
    existing = frame(
        spark, SCHEMA, [unchanged, unchanged, reduced, reduced, reduced, deleted]
    )
    new_rows = [unchanged, unchanged, reduced, *[inserted] * 20_001]
    changes = diff_rows(existing, frame(spark, SCHEMA, new_rows))
    assert collect_sorted_rows(changes) == [
        (*inserted, "insert", 20_001),
        (*reduced, "delete", 2),
        (*deleted, "delete", 1),
    ]
    assert Counter(collect_sorted_rows(apply_diff(existing, changes))) == Counter(
        new_rows
    )
