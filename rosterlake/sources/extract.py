"""Readers for extracts: directories with one Parquet dataset per archived feed or table."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "employee_feed": "emp_name string, age int, emp_id string, file_date date",
    "timeframe_feed": (
        "emp_id string, designation string, start_date bigint, end_date bigint, salary int, "
        "file_date date"
    ),
    "holiday_feed": "reason string, holiday_date date, file_date date",
    "leave_feed": "emp_id bigint, leave_date string, status string, file_date date",
    "quota_feed": "emp_id bigint, leave_quota int, quota_year int, file_date date",
    "csv_lines": "file_path string, line_no bigint, line_text string",
    "message_topic": (
        "topic_partition bigint, topic_offset bigint, broker_time timestamp, payload string"
    ),
    "reserved_words": "word string",
    "message_history": (
        "sender bigint, receiver bigint, message string, sent_at timestamp, flag boolean"
    ),
    "employment_history": (
        "emp_id bigint, designation string, start_date date, end_date date, salary int, "
        "status string"
    ),
    "strike_state": "sender bigint, actual_salary bigint, num_of_strikes int, load_time timestamp",
    "alert_ledger": (
        "emp_id bigint, leave_count bigint, leave_quota int, used_percent double, alert_year int"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset in the extract at `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
