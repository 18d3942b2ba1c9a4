"""Check that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from rosterlake.catalog import load_sql
from rosterlake.conduct.traffic import approx_rolling_senders
from rosterlake.conduct.wording import approx_frequent_words, frequent_tokens
from rosterlake.staff.headcount import approx_headcount_rollup
from rosterlake.staff.payroll import approx_salary_bands
from tests.support import collect_sorted_rows, run_sql

SALARIES_SQL = """
SELECT designation, list(salary ORDER BY salary)
FROM (SELECT emp_id, designation, max(salary) AS salary FROM ({}) WHERE salary > 0 GROUP BY ALL)
GROUP BY designation
"""


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, abs=max(0.05 * count, 2) if count else 0)


def test_distinct_employees_are_within_five_percent(spark, data_dir):
    exact = collect_sorted_rows(run_sql(data_dir, load_sql("exact_headcount_rollup")))
    expected = [(*group_keys, about(headcount)) for *group_keys, headcount in exact]
    assert collect_sorted_rows(approx_headcount_rollup(spark, data_dir)) == expected


def test_rolling_senders_are_within_five_percent_and_message_counts_are_exact(
    spark, data_dir
):
    exact = collect_sorted_rows(run_sql(data_dir, load_sql("exact_rolling_senders")))
    expected = [
        (day, messages, *map(about, senders)) for day, messages, *senders in exact
    ]
    assert collect_sorted_rows(approx_rolling_senders(spark, data_dir)) == expected


def test_salary_bands_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    salaries_by_designation = dict(
        collect_sorted_rows(
            run_sql(data_dir, SALARIES_SQL.format(load_sql("open_periods")))
        )
    )
    for designation, headcount, *bands in collect_sorted_rows(
        approx_salary_bands(spark, data_dir)
    ):
        salaries = salaries_by_designation.pop(designation)
        assert headcount == len(salaries)
        assert bands == sorted(bands)
        for quantile, band in zip((0.1, 0.5, 0.9), bands, strict=True):
            min_rank = bisect_left(salaries, band) + 1
            max_rank = bisect_right(salaries, band)
            tolerance = 0.01 * headcount + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * headcount <= max_rank + tolerance
    assert not salaries_by_designation


def test_frequent_words_include_common_tokens_and_exclude_rare_tokens(spark, data_dir):
    exact = run_sql(data_dir, load_sql("exact_token_counts")).to_pandas()
    exact["allowed"] = exact.groupby("flag").occurrences.transform("sum") / 1000
    estimates = (
        approx_frequent_words(spark, data_dir)
        .toDF("flag", "token", "estimate")
        .toPandas()
    )
    joined = exact.merge(
        estimates, how="outer", on=["flag", "token"], validate="one_to_one"
    )
    included = joined[joined.estimate.notna()]
    excluded = joined[joined.estimate.isna()]
    assert (excluded.occurrences < 2 * excluded.allowed).all()
    assert (included.occurrences >= included.allowed).all()
    assert ((included.estimate - included.occurrences).abs() <= included.allowed).all()


def test_finds_frequent_words_when_cardinality_exceeds_sketch_size(spark):
    text = F.expr(
        "CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 1100 = 1 THEN 'rare' END"
    )
    messages_df = spark.range(500_000).select(
        F.coalesce(text, F.col("id").cast("string")).alias("message"),
        F.lit(True).alias("flag"),
    )
    assert collect_sorted_rows(frequent_tokens(messages_df)) == [
        (True, "often", pytest.approx(1000, abs=500))
    ]
