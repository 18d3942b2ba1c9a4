"""Predict one-year employee attrition risk from designation and length of service."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.models import regression
from rosterlake.operators.intervals import covers, drop_empty_periods
from rosterlake.operators.joins import Lookup
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.scratch import materialize
from rosterlake.sources.table import Table
from rosterlake.staff.history import filter_dated_periods
from rosterlake.warehouse import Warehouse

CENSUS_MONTH = 9

# Smoothing weight: above this many cases, a designation's exit rate outweighs the company prior.
_PRIOR_CASES = 30


def _census_day() -> Column:
    return F.make_date("year", F.lit(CENSUS_MONTH), F.lit(1))


def build_census_cases(history: DataFrame, last_year: int) -> DataFrame:
    """Return employees active on 1 September of each year, labeled by whether they left by the next.

    All columns except the `has_left` label use only information available on the census date.
    """
    periods = drop_empty_periods(filter_dated_periods(history)).filter(
        F.year("start_date") <= last_year + 1
    )
    years = F.sequence(
        F.year("start_date"), F.least(F.year("end_date"), F.lit(last_year + 1))
    )
    hire_dates = periods.groupBy("emp_id").agg(F.min("start_date").alias("hire_day"))
    next_census_year = F.lead("year").over(Window.partitionBy("emp_id").orderBy("year"))
    return (
        periods.withColumn("year", F.explode(years))
        .filter(covers(_census_day()))
        .groupBy("emp_id", "year")
        .agg(F.max("designation").alias("designation"))
        .withColumn("has_left", ~next_census_year.eqNullSafe(F.col("year") + 1))
        .filter(F.col("year") <= last_year)
        .join(hire_dates, "emp_id")
        .withColumn("service_years", F.datediff(_census_day(), "hire_day") / 365.25)
        .fillna({"designation": ""})
    )


def _exit_counts_table(warehouse: Warehouse) -> Table:
    schema = "designation string, cases bigint, exits bigint"
    return warehouse.table("attrition_designations", schema)


def _build_features(
    warehouse: Warehouse, cases: DataFrame
) -> tuple[DataFrame, regression.Features]:
    """Return the cases joined to the stored exit counts, along with the feature expressions."""
    counts = _exit_counts_table(warehouse).read()
    prior = regression.overall_rate(counts, "exits", "cases")
    features = {
        "designation": regression.log_odds(
            F.col("exits"), F.col("cases"), prior, _PRIOR_CASES
        ),
        "service": F.log1p("service_years"),
    }
    return Lookup(counts, ["designation"]).join(cases), features


def train_attrition(warehouse: Warehouse, cases: DataFrame) -> None:
    """Fit and store a logistic regression on designation exit rate and length of service."""
    counts = [F.count("*").alias("cases"), F.count_if("has_left").alias("exits")]
    _exit_counts_table(warehouse).replace(cases.groupBy("designation").agg(*counts))
    weights = regression.fit_logistic(*_build_features(warehouse, cases), "has_left")
    regression.store_weights(warehouse, "attrition", weights)


def score_attrition(warehouse: Warehouse, cases: DataFrame) -> DataFrame:
    """Add `risk`, the stored model's probability that the employee leaves within a year."""
    enriched, features = _build_features(warehouse, cases)
    risk = regression.probability(
        regression.load_weights(warehouse, "attrition"), features
    )
    return enriched.select(*cases.columns, risk.alias("risk"))


@query
def attrition_risk_model(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_RUN_DATE.year - 1
) -> DataFrame:
    """Train on earlier years, and return predicted risk and actual outcomes for `year`'s staff."""
    warehouse = Warehouse.temporary(spark)
    cases = materialize(
        build_census_cases(read_dataset(spark, data_dir, "employment_history"), year)
    )
    train_attrition(warehouse, cases.filter(F.col("year") < year))
    scored = score_attrition(warehouse, cases.filter(F.col("year") == year))
    return scored.select("emp_id", "has_left", "risk")
