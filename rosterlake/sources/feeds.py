"""Headers, schemas and validation rules for the five CSV feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import first_failed_rule
from rosterlake.functions.dates import is_plausible_epoch, parse_day
from rosterlake.functions.text import parse_id
from rosterlake.policy import ACTIVE, AGE_RANGE, CANCELLED, QUOTA_YEAR_RANGE


@dataclass(frozen=True)
class Feed:
    """A feed's CSV header, warehouse schema and row validation rules.

    Rules are keyed by rejection reason and evaluated in order. A feed is `dated` if the
    meaning of its rows depends on the delivery date.
    """

    name: str
    header: str
    schema: str
    rules: Callable[[], dict[str, Column]] = dict
    dated: bool = False

    @property
    def dataset(self) -> str:
        """The name of the extract dataset that archives this feed."""
        return f"{self.name}_feed"

    @property
    def columns(self) -> list[str]:
        """The warehouse column names, in file order."""
        return [field.split()[0] for field in self.schema.split(",")]

    def fault(self) -> Column:
        """Return the name of the first rule that a row fails, or null for a valid row."""
        return first_failed_rule(self.rules())

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass all validation rules."""
        for rule in self.rules().values():
            df = df.filter(rule)
        return df


EMPLOYEE = Feed(
    "employee",
    "name,age,emp_id",
    "emp_name string, age int, emp_id string",
    lambda: {
        "bad_id": parse_id("emp_id").isNotNull(),
        "no_name": F.col("emp_name") != "",
        "bad_age": F.col("age").between(*AGE_RANGE),
    },
    dated=True,
)

TIMEFRAME = Feed(
    "timeframe",
    "emp_id,designation,start_date,end_date,salary",
    "emp_id string, designation string, start_date bigint, end_date bigint, salary int",
    lambda: {
        "bad_id": parse_id("emp_id").isNotNull(),
        "bad_date": is_plausible_epoch("start_date")
        & (F.col("end_date").isNull() | is_plausible_epoch("end_date")),
    },
)

HOLIDAY = Feed(
    "holiday",
    "reason,date",
    "reason string, holiday_date date",
    lambda: {
        "bad_date": F.col("holiday_date").isNotNull(),
        "no_reason": F.col("reason") != "",
    },
)

LEAVE = Feed(
    "leave",
    "emp_id,date,status",
    "emp_id bigint, leave_date string, status string",
    lambda: {
        "bad_id": F.col("emp_id").isNotNull(),
        "bad_date": parse_day("leave_date").isNotNull(),
        "bad_status": F.col("status").isin(ACTIVE, CANCELLED),
    },
    dated=True,
)

QUOTA = Feed(
    "quota",
    "emp_id,leave_quota,year",
    "emp_id bigint, leave_quota int, quota_year int",
    lambda: {
        "bad_id": F.col("emp_id").isNotNull(),
        "bad_quota": F.col("leave_quota") >= 0,
        "bad_year": F.col("quota_year").between(*QUOTA_YEAR_RANGE),
    },
)

FEEDS = (EMPLOYEE, TIMEFRAME, HOLIDAY, LEAVE, QUOTA)
