"""Predict the typical salary for a job and hire date.

The model is a log-linear regression fitted by within-job least squares: each job has its own
intercept, and the growth rate per year of service is shared by all jobs. All sums are over
integers, so the result does not depend on aggregation order.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.dates import parse_short_date
from loadbay.operators.employees import usable_salary
from loadbay.operators.joins import skew_safe_join
from loadbay.storage import materialize

# Log salaries are quantized into steps of about one percent.
_STEPS_PER_UNIT = 100
# A salary over three times its job's median, or under a third of it, is treated as an entry error.
_PLAUSIBLE_STEPS = int(_STEPS_PER_UNIT * math.log(3))
# Two-digit hire years are parsed as 1950 to 2049.
_LATEST_HIRE_YEAR = 2049
# Clamping the exponent to this magnitude keeps exp() a finite, positive double.
_MAX_EXPONENT = 700


@dataclass(frozen=True)
class SalaryModel:
    """A log-linear salary model with per-job intercepts and a shared slope.

    ``jobs`` holds each job's mean log salary (``level``) and mean hire ``year``. Unseen jobs fall
    back to the global means.
    """

    jobs: DataFrame
    slope: float
    level: float
    year: float

    @classmethod
    def train(cls, employees: DataFrame) -> "SalaryModel":
        """Fit on ``job_id``, ``hire_date`` and ``salary``, using only rows with a usable salary."""
        job_sums = materialize(
            _regression_sums_by_job(_plausible_salary_histogram(employees))
        )
        global_stats = job_sums.selectExpr(
            "try_divide(sum(bigint(xy - x / n * y)), sum(bigint(xx - x / n * x))) AS slope",
            "sum(steps) / sum(heads) AS level",
            "sum(x) / sum(n) AS year",
        ).first()
        job_means = job_sums.selectExpr(
            "job", "steps / heads AS level", "x / n AS year"
        )
        return cls(
            job_means.dropna(subset="job"), *(value or 0.0 for value in global_stats)
        )

    def predict(self, employees: DataFrame) -> DataFrame:
        """Add ``predicted_salary``, which is always finite and positive."""
        joined = skew_safe_join(
            employees.withColumn("job", _normalized_job_id()),
            self.jobs,
            ["job"],
            "left",
        )
        centered_year = _relative_hire_year() - F.coalesce("year", F.lit(self.year))
        step = (
            F.coalesce("level", F.lit(self.level))
            + F.zeroifnull(centered_year) * self.slope
        )
        limit = F.lit(_MAX_EXPONENT)
        exponent = F.greatest(-limit, F.least(step / _STEPS_PER_UNIT, limit))
        return joined.select(
            *employees.columns, F.exp(exponent).alias("predicted_salary")
        )


def _plausible_salary_histogram(employees: DataFrame) -> DataFrame:
    """Count employees by ``job``, hire ``year`` and salary ``step``, excluding salary outliers."""
    step = F.rint(F.log(usable_salary()) * _STEPS_PER_UNIT).cast("bigint")
    binned = employees.select(
        _normalized_job_id().alias("job"),
        _relative_hire_year().alias("year"),
        step.alias("step"),
    )
    histogram = materialize(
        binned.dropna(subset="step").groupBy("job", "year", "step").count()
    )
    medians = histogram.groupBy("job").agg(
        F.percentile("step", 0.5, F.col("count")).alias("median")
    )
    return skew_safe_join(histogram, medians, ["job"]).filter(
        f"abs(step - median) <= {_PLAUSIBLE_STEPS}"
    )


def _regression_sums_by_job(histogram: DataFrame) -> DataFrame:
    """Compute the sufficient statistics for least squares per job.

    ``x`` is the hire year and ``y`` the salary step, summed over the ``n`` employees with both.
    """
    return histogram.groupBy("job").agg(
        F.expr("sum(count) AS heads"),
        F.expr("sum(count * step) AS steps"),
        F.expr("sum(IF(year IS NULL, NULL, count)) AS n"),
        F.expr("sum(count * year) AS x"),
        F.expr("sum(IF(year IS NULL, NULL, count * step)) AS y"),
        F.expr("sum(count * year * year) AS xx"),
        F.expr("sum(count * year * step) AS xy"),
    )


def _normalized_job_id() -> Column:
    return F.upper(F.trim("job_id"))


def _relative_hire_year() -> Column:
    """Return the hire year relative to ``_LATEST_HIRE_YEAR`` to keep the sums of squares small."""
    return (
        F.year(parse_short_date("hire_date", F.lit(_LATEST_HIRE_YEAR)))
        - _LATEST_HIRE_YEAR
    )
