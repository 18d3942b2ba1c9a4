"""Warehouse directory layout and definitions of the tables shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.dates import month_start, utc_day
from rosterlake.policy import STRIKE_LIMIT
from rosterlake.sources.drop_folder import QUARANTINE_SCHEMA, DropFolder
from rosterlake.sources.extract import SCHEMAS, dataset_path
from rosterlake.sources.feeds import Feed
from rosterlake.sources.files import FileStore
from rosterlake.sources.scratch import create_scratch_folder
from rosterlake.sources.table import Table

FLAGGED_SUFFIX = "-flagged"
SALARY_LADDER_SCHEMA = ", ".join(
    ["actual_salary bigint"]
    + [f"strike{n} double" for n in range(1, STRIKE_LIMIT + 1)]
    + ["current_salary double", "num_of_strikes int"]
)

_LEAVE_SCHEMA = "emp_id bigint, leave_date date, status string, ingest_date date"
_STAGED_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, sender string, receiver string, "
    "message string, sent_seconds bigint, flag boolean"
)


class Warehouse:
    """Access to the drop folders, tables and checkpoints stored under `root`.

    `multiline_csv` allows line breaks inside quoted fields of delivered files.
    """

    def __init__(self, spark: SparkSession, root: str, multiline_csv: bool = False):
        self.spark = spark
        self.root = root
        self.mails = f"{root}/mails"
        self._multiline_csv = multiline_csv

    @classmethod
    def temporary(cls, spark: SparkSession, multiline_csv: bool = True) -> "Warehouse":
        """Create an empty warehouse in shared scratch space to rebuild tables from an extract."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), multiline_csv)

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of the tables declared as properties of this class."""
        return [
            name for name, member in vars(cls).items() if isinstance(member, property)
        ]

    def adopt(
        self, data_dir: str, *names: str, missing_ok: bool = False
    ) -> "Warehouse":
        """Initialize the named tables from their datasets in an extract, without copying data."""
        for name in names:
            path = dataset_path(data_dir, name)
            if FileStore(self.spark, path).exists(path):
                getattr(self, name).adopt(path)
            elif not missing_ok:
                raise FileNotFoundError(path)
        return self

    def table_path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.root}/tables/{name}"

    def table(
        self, name: str, schema: str, partition_by: Column | None = None
    ) -> Table:
        """Return the named table."""
        return Table(self.spark, self.table_path(name), schema, partition_by)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df`, even if `df` is empty, and read it back."""
        table = self.table(name, df.schema.simpleString())
        table.replace(df)
        return table.read()

    def drop_folder(self, feed: Feed) -> DropFolder:
        """Return the drop folder where a feed's files are delivered."""
        return DropFolder(self.spark, f"{self.root}/drops", feed, self._multiline_csv)

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.root}/checkpoints/{job}"

    def start_offsets(self, job: str) -> Table:
        """Return the table of initial offsets for a job that tails a mirrored topic."""
        return self.table(
            f"{job}_start_offsets", "topic_partition bigint, start_offset bigint"
        )

    @property
    def employee_master(self) -> Table:
        """The current name and age of each employee."""
        schema = "emp_id bigint, emp_name string, age int, file_date date"
        return self.table("employee_master", schema)

    @property
    def employment_history(self) -> Table:
        """Employment periods, each with a single designation and salary."""
        return self.table("employment_history", SCHEMAS["employment_history"])

    @property
    def employment_history_changes(self) -> Table:
        """The deletes and inserts produced by the latest change-based merge."""
        schema = f"{SCHEMAS['employment_history']}, change_kind string, copies bigint"
        return self.table("employment_history_changes", schema)

    @property
    def holiday_calendar(self) -> Table:
        """The company holidays, one row per date."""
        return self.table(
            "holiday_calendar", "holiday_date date, reason string, leave_year int"
        )

    @property
    def leave_quota(self) -> Table:
        """The leave days granted per employee and year."""
        return self.table(
            "leave_quota", "emp_id bigint, quota_year int, leave_quota int"
        )

    @property
    def quota_grant_log(self) -> Table:
        """Append-only log of quota grants and corrections."""
        schema = (
            "emp_id bigint, quota_year int, file_date date, leave_quota int, entry_kind string, "
            "quota_in_force int"
        )
        return self.table("quota_grant_log", schema)

    @property
    def leave_log(self) -> Table:
        """All accepted leave applications and cancellations, partitioned by leave month."""
        return self.table("leave_log", _LEAVE_SCHEMA, month_start("leave_date"))

    @property
    def leave_status(self) -> Table:
        """Status per employee and day, derived from the log and partitioned by leave month."""
        return self.table("leave_status", _LEAVE_SCHEMA, month_start("leave_date"))

    @property
    def active_headcount_report(self) -> Table:
        """Active headcount per designation as of the latest daily run."""
        return self.table(
            "active_headcount_report", "designation string, no_of_active_emp bigint"
        )

    @property
    def daily_headcount(self) -> Table:
        """Headcount per designation for each backfilled day, partitioned by year."""
        schema = "report_day date, designation string, no_of_active_emp bigint"
        return self.table("daily_headcount", schema, F.year("report_day"))

    @property
    def upcoming_leave_report(self) -> Table:
        """Employees with many upcoming leave days as of the latest daily run."""
        return self.table(
            "upcoming_leave_report", "emp_id bigint, upcoming_leaves bigint"
        )

    @property
    def quota_overuse_report(self) -> Table:
        """Employees who had used most of their quota as of the latest monthly run."""
        schema = (
            "emp_id bigint, leave_count bigint, leave_quota int, used_percent double"
        )
        return self.table("quota_overuse_report", schema)

    @property
    def alert_ledger(self) -> Table:
        """All quota alerts raised. Those from an extract have null `alert_date` and `mailing`."""
        schema = f"{SCHEMAS['alert_ledger']}, alert_date date, mailing bigint"
        return self.table("alert_ledger", schema)

    @property
    def audit_quarantine(self) -> Table:
        """Invalid lines found by the latest CSV audit."""
        return self.table("audit_quarantine", QUARANTINE_SCHEMA)

    @property
    def staged_messages(self) -> Table:
        """Topic messages that have been through flagging but are not yet in the history."""
        return self.table("staged_messages", _STAGED_SCHEMA)

    @property
    def message_quarantine(self) -> Table:
        """Messages rejected from the history, with the reason in `fault`."""
        return self.table("message_quarantine", f"{_STAGED_SCHEMA}, fault string")

    @property
    def message_history(self) -> Table:
        """All messages, partitioned by month sent. Reflagged messages also have a `former_flag`.

        Each month's flagged messages get a separate partition, as the strike job reads only those.
        """
        schema = f"{SCHEMAS['message_history']}, former_flag boolean"
        suffix = F.when(F.col("flag"), FLAGGED_SUFFIX).otherwise("")
        partition = F.concat(month_start(utc_day("sent_at")), suffix)
        return self.table("message_history", schema, partition)

    @property
    def strike_state(self) -> Table:
        """Each tracked employee's strike count and their salary after each strike."""
        schema = f"sender bigint, {SALARY_LADDER_SCHEMA}, load_time timestamp"
        return self.table("strike_state", schema)

    @property
    def dismissed(self) -> Table:
        """Employees permanently dismissed by the daily runs for reaching the strike limit."""
        return self.table("dismissed", "emp_id bigint")
