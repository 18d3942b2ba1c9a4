"""Generate a small extract of edge-case and malformed rows. All names, IDs and text are synthetic.

Values are sampled from short lists so that key collisions, ties and duplicates are common.
The data is skewed: one employee accounts for about a third of each dataset.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.support import day, utc_datetime

HOT_EMP_ID = 5_000_000_001
IDS = [*range(HOT_EMP_ID, HOT_EMP_ID + 24), 7, 999_999_999_999_999_999]
BAD_IDS = [None, "", " ", "E-7", "-7", "+7", "7 7", "7\n", "\t7", "7.0", "٧", "1" * 19]
TEXTS = [
    *[
        "Ann",
        "ann",
        "Ann ",
        " ",
        "",
        None,
        "Zoë",
        "𝒵ed",
        "ｚed",
        "null",
        "#1",
        "x" * 5000,
    ],
    *['"', 'a,"b"', '""a', "back\\slash\\", "two\nlines", "two\r\nlines", "tab\t"],
]
TITLES = [
    "Clerk",
    "Clerk",
    "Lead",
    "Lead",
    "clerk",
    "Clerk ",
    "",
    None,
    'Café, "acting"',
]
SALARIES = [None, -100, 0, 36_600, 36_600, 50_000, 73_200, 2**31 - 1]
PERIOD_DAYS = [
    *[
        "2012-02-29",
        "2016-02-28",
        "2019-12-31",
        "2020-01-01",
        "2020-02-29",
        "2021-09-01",
    ],
    *[
        "2022-09-01",
        "2023-09-01",
        "2023-09-02",
        "2023-10-01",
        "2023-12-31",
        "2024-01-01",
    ],
    *[
        "2024-02-29",
        "2024-03-05",
        "2024-03-06",
        "2024-07-01",
        "2024-07-02",
        "2024-08-31",
    ],
    *[
        "2024-09-01",
        "2024-09-15",
        "2024-09-30",
        "2024-10-01",
        "2024-10-02",
        "2025-01-01",
    ],
]
BAD_DATES = [
    *[
        None,
        "",
        "tbd",
        "2024-02-30",
        "2023-2-29",
        "2024-13-1",
        "05/03/2024",
        "24-3-5",
        "2024-3",
    ],
    *[
        " 2024-03-05",
        "2024-03-05 ",
        "2024-03-05\n",
        "2024-03-05T00:00",
        "0000-01-01",
        "2024-003-5",
    ],
]
WORDS = [
    "GRAX",
    "grax",
    "GRAXON",
    "XONAX",
    "ÉLB",
    "A.C",
    "Z+(",
    "two words",
    "🙂x",
    "",
    None,
]
PHRASES = [
    *[
        "",
        "hello",
        "see you",
        "fine",
        "fine",
        "ok",
        "abc",
        "gra x",
        "zz",
        "\t\n",
        "слово 語",
    ],
    *[
        "grax",
        "GraXonax",
        "ungraxed",
        "élb!",
        "a.c",
        "z+(",
        "Two Words",
        "🙂X",
        "sly grax",
    ],
]


def make_edge_case_datasets(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice

    def random_emp_id() -> int:
        return HOT_EMP_ID if rng.random() < 1 / 3 else pick(IDS)

    def maybe_replace(
        value: object, alternatives: list, probability: float = 0.1
    ) -> object:
        return pick(alternatives) if rng.random() < probability else value

    def random_raw_id() -> str:
        return maybe_replace(
            pick(["{}", "{}", " {} ", "0{}"]).format(random_emp_id()), BAD_IDS
        )

    def random_file_date() -> date:
        return day(pick(["2023-12-31", *PERIOD_DAYS[11:22]]))

    def random_unix_time() -> int:
        seconds = int(utc_datetime(pick(PERIOD_DAYS)).timestamp()) + pick(
            [0, 0, -1, 86_399]
        )
        boundaries = [-2_208_988_801, -2_208_988_800, 253_402_300_799, 253_402_300_800]
        return maybe_replace(
            seconds, [None, -1, seconds * 1000, 2**63 - 1, -(2**63), *boundaries]
        )

    def random_leave_date() -> str:
        start = day(
            pick(["2023-05-01", "2023-12-25", "2024-02-26", "2024-08-28", "2024-09-27"])
        )
        dt = start + timedelta(days=rng.randrange(12))
        date_str = pick([dt.isoformat(), f"{dt.year}-{dt.month}-{dt.day}"])
        return maybe_replace(
            date_str, [*BAD_DATES, "0001-01-01", "1582-10-12", "9999-12-31"]
        )

    def random_period() -> tuple:
        start_idx = rng.randrange(len(PERIOD_DAYS))
        start = maybe_replace(
            PERIOD_DAYS[start_idx], [None, "1899-12-31", "9999-12-31"], 0.05
        )
        end = maybe_replace(
            pick(PERIOD_DAYS[max(start_idx - 1, 0) : start_idx + 6]), [None], 0.2
        )
        status = maybe_replace(
            "INACTIVE" if end else "ACTIVE", ["ACTIVE", "active", "SUSPENDED"]
        )
        end = maybe_replace(end, ["9999-12-31"], 0.02)
        emp_id = maybe_replace(random_emp_id(), [None, IDS[-1] - 1], 0.05)
        return emp_id, pick(TITLES), day(start), day(end), pick(SALARIES), status

    def random_text() -> str:
        return maybe_replace(pick(PHRASES), ["long " * 4000 + "grax"], 0.01)

    def random_message() -> tuple:
        start = utc_datetime(
            pick(["2024-03-31", "2024-07-31", "2024-08-31", "2024-09-28", "2024-10-02"])
        )
        sent_at = start + timedelta(seconds=pick([-1, 0, 50_400, 86_399, 86_400]))
        body = random_text()
        flag = maybe_replace("sly" in body, [True], 0.2)
        return (
            maybe_replace(random_emp_id(), [404]),
            random_emp_id(),
            body,
            sent_at,
            flag,
        )

    def random_payload(now: int) -> str:
        emp_ids = [
            str(HOT_EMP_ID),
            str(HOT_EMP_ID + 1),
            str(HOT_EMP_ID + 2),
            random_raw_id(),
        ]
        sent_at = maybe_replace(
            now - pick([0, 420, 421, 30 * 86_400]),
            [random_unix_time(), "12", 1.5, 2**63, []],
        )
        fields = {
            "sender": maybe_replace(pick(emp_ids), [HOT_EMP_ID]),
            "receiver": pick(emp_ids),
        }
        fields |= {
            "message": maybe_replace(random_text(), [None], 0.03),
            "timestamp": sent_at,
            "flag": True,
        }
        payload = json.dumps(fields, ensure_ascii=pick([True, False]))
        malformed = [
            None,
            "",
            "ping",
            "null",
            "12",
            "{}",
            f"[{payload}]",
            payload[:-1],
            payload + " x",
        ]
        malformed += [
            payload * 2,
            payload.replace('"', "'"),
            payload.replace("sender", "Sender"),
        ]
        return maybe_replace(pick([payload, f" {payload}\n"]), malformed)

    def make_topic_records() -> list[tuple]:
        records, offsets = [], [0, 2**21 - 60, 2**42 - 60]
        now = utc_datetime("2024-05-31 22:00")
        for _ in range(500):
            gap_seconds = pick([0, 0, 1, 60, 60, 600, 600.001, 1800, 1800.001])
            now += timedelta(seconds=maybe_replace(gap_seconds, [5 * 86_400], 0.05))
            partition = rng.randrange(len(offsets))
            offsets[partition] += maybe_replace(1, [2, 5])
            body = maybe_replace(
                random_payload(int(now.timestamp())), [r[3] for r in records] or [None]
            )
            records.append((partition, offsets[partition], now, body))
        return [*records, (0, 2**50, now + timedelta(days=35), None)]

    def make_csv_lines() -> list[tuple]:
        numbers = [
            "7",
            "7",
            "7",
            "-7",
            "007",
            '"7"',
            "",
            '""',
            "n/a",
            "1.5",
            " 7",
            "2147483648",
        ]
        values_by_type = {
            "n": [*numbers, "9223372036854775808"],
            "t": ["a", " a ", "", '""', '"a,b"', '"a ""b"""', "é\\", "#"],
            "d": ["2024-3-5", "2024-03-05", '"2024-03-05"', "2024-02-30", ""],
        }
        feed_schemas = {
            "employee": ("name,age,emp_id", "tnt"),
            "timeframe": ("emp_id,designation,start_date,end_date,salary", "ttnnn"),
            "leave": ("emp_id,date,status", "ndt"),
            "quota": ("emp_id,leave_quota,year", "nnn"),
            "unknown": ("a,b", "tt"),
        }
        lines = []
        for feed, (header, type_codes) in feed_schemas.items():
            header_lines_by_file = {
                "plain.csv": [header],
                "upper 100%+é.csv": ["", "  ", header.upper()],
                "_sub/a:b*[1]~2": [header],
                "reversed.csv": [",".join(reversed(header.split(",")))],
                "padded.csv": [f"{header} "],
                "headless.csv": [],
            }
            for name, header_lines in header_lines_by_file.items():
                records = [
                    ",".join(pick(values_by_type[code]) for code in type_codes)
                    for _ in range(30)
                ]
                bad_lines = [
                    "",
                    "  ",
                    header,
                    f"{records[0]},x",
                    f"{records[0]},",
                    "7",
                    records[1],
                ]
                content = header_lines + [
                    maybe_replace(record, bad_lines, 0.2) for record in records
                ]
                lines += [
                    (f"{feed}/{name}", n, line)
                    for n, line in enumerate(content, start=1)
                ]
            lines += [(f"{feed}/header.csv", 1, header), (f"{feed}/blank.csv", 1, " ")]
        return rng.sample(lines, len(lines))

    def make_rows_with_duplicates(count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + rows[: count // 10]

    statuses = ["ACTIVE", "ACTIVE", "ACTIVE", "CANCELLED"]
    holidays = [
        "2023-12-29",
        "2024-01-01",
        "2024-01-02",
        "2024-03-02",
        "2024-09-03",
        "2024-10-03",
    ]
    datasets = {
        "employee_feed": make_rows_with_duplicates(
            200,
            lambda: (
                pick(TEXTS),
                pick([None, 0, 1, 30, 30, 99, 100]),
                random_raw_id(),
                random_file_date(),
            ),
        ),
        "timeframe_feed": make_rows_with_duplicates(
            120,
            lambda: (
                random_raw_id(),
                maybe_replace(pick(TITLES), TEXTS),
                random_unix_time(),
                pick([None, random_unix_time()]),
                pick(SALARIES),
                random_file_date(),
            ),
        ),
        "holiday_feed": make_rows_with_duplicates(
            20, lambda: (pick(TEXTS), day(pick([None, *holidays])), random_file_date())
        )
        + [
            ("", day("2024-03-05"), random_file_date()),
            (None, day("2024-03-06"), random_file_date()),
        ],
        "leave_feed": make_rows_with_duplicates(
            1500,
            lambda: (
                maybe_replace(random_emp_id(), [None, 404], 0.05),
                random_leave_date(),
                maybe_replace(
                    pick(statuses), [None, "", "active", "ACTIVE ", "PENDING"]
                ),
                random_file_date(),
            ),
        ),
        "quota_feed": make_rows_with_duplicates(
            90,
            lambda: (
                maybe_replace(random_emp_id(), [None, 404]),
                maybe_replace(pick([5, 10, 12, 15]), [None, -1, 0, 2**31 - 1], 0.3),
                maybe_replace(2024, [None, 24, 1999, 2000, 2023, 2100, 2101], 0.4),
                random_file_date(),
            ),
        ),
        "csv_lines": make_csv_lines(),
        "message_topic": make_topic_records(),
        "reserved_words": [(word,) for word in WORDS],
        "message_history": make_rows_with_duplicates(700, random_message),
        "employment_history": make_rows_with_duplicates(130, random_period),
        "strike_state": make_rows_with_duplicates(
            25,
            lambda: (
                maybe_replace(random_emp_id(), [None, 404]),
                pick([None, 40_000, 60_000]),
                pick([0, 0, 3, 9, 10, 11]),
                utc_datetime(pick(["2024-04-01 07:07", "2024-08-01 07:07"])),
            ),
        ),
        "alert_ledger": make_rows_with_duplicates(
            12, lambda: (random_emp_id(), 9, 10, 90.0, pick([2023, 2024]))
        ),
    }
    for name, rows in _make_boundary_rows().items():
        datasets[name] += rows
    return datasets


def _make_boundary_rows() -> dict[str, list[tuple]]:
    """Build threshold boundary cases that random sampling would rarely produce."""
    hire_date = day("2024-01-01")
    noon = utc_datetime("2024-06-20 12:00")
    # Employee 80 has used exactly 80% of their quota. Of the year's last 65 working days,
    # employee 80 has booked five (just under 8%) and employee 81 has booked six.
    leave_days = [(80, f"2024-4-{n}") for n in (1, 2, 3, 4)] + [(81, "2024-12-31")]
    leave_days += [
        (emp_id, f"2024-11-{n}") for emp_id in (80, 81) for n in (4, 5, 6, 7, 8)
    ]
    # They exchange flagged messages, with reply delays at and just past zero and ten minutes.
    messages = [(80, 81, 0), (80, 81, 599), (80, 80, 1)]
    messages += [
        (81, 80, delay) for delay in (0, 0.000001, 600, 600, 600.000001, 1199, 1200)
    ]

    def make_record(offset: int, sender: int, receiver: int, delay: float) -> tuple:
        fields = {
            "sender": sender,
            "receiver": receiver,
            "message": "grax",
            "timestamp": 0,
        }
        return 9, offset, noon + timedelta(seconds=delay), json.dumps(fields)

    return {
        "employment_history": [
            (n, "Clerk", hire_date, None, 36_600, "ACTIVE") for n in (80, 81)
        ],
        "quota_feed": [(80, 5, 2024, hire_date)],
        "leave_feed": [
            (emp_id, leave_date, "ACTIVE", hire_date)
            for emp_id, leave_date in leave_days
        ],
        "message_topic": [
            make_record(offset, *message) for offset, message in enumerate(messages)
        ],
    }
