"""Reports on the employee table, where each load appends a full snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.dates import parse_short_date, utc_date
from loadbay.functions.text import has_text, null_if_empty
from loadbay.operators.joins import skew_safe_join
from loadbay.operators.ordering import latest_per_key
from loadbay.storage import materialize

# Up to this year, a two-digit year is a leap year if and only if it is divisible by 4.
_END_OF_CENTURY = 2099


def get_current_employees(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each employee's latest row by ``updated_at``, so late-arriving stale data is ignored.

    ``aggregates`` are computed over all of the employee's rows. Every input column is shuffled,
    so pass only the required ones.
    """
    with_id = records.dropna(subset="employee_id")
    return latest_per_key(with_id, ["employee_id"], ["updated_at", "id"], *aggregates)


def select_current_columns(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``employee_id`` and the given columns from each employee's current row."""
    projected = records.select("id", "updated_at", "employee_id", *columns)
    return get_current_employees(projected).select("employee_id", *columns)


def usable_salary() -> Column:
    """Return the salary if finite and positive, otherwise null. Spark orders NaN above infinity."""
    return F.expr("IF(salary > 0 AND salary < double('Infinity'), salary, NULL)")


def find_quality_violations(records: DataFrame) -> DataFrame:
    """Return one row per current employee and violated data quality rule."""
    columns = ("first_name", "last_name", "email", "hire_date", "salary", "manager_id")
    row_rules = {
        "missing_name": ~(has_text("first_name") & has_text("last_name")),
        "bad_hire_date": F.isnull(
            parse_short_date("hire_date", F.lit(_END_OF_CENTURY))
        ),
        "bad_salary": F.isnull(usable_salary()),
        "own_manager": F.expr("manager_id = employee_id"),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in row_rules.items()))
    )
    employees = materialize(
        select_current_columns(records, *columns).select(
            "employee_id",
            "manager_id",
            null_if_empty(F.lower(F.trim("email"))).alias("email"),
            violations.alias("broken"),
        )
    )
    known_ids = employees.selectExpr("employee_id AS manager_id")
    orphaned = skew_safe_join(
        employees.dropna(subset="manager_id"), known_ids, ["manager_id"], "left_anti"
    )
    with_email = employees.dropna(subset="email")
    duplicate_emails = skew_safe_join(
        with_email, with_email.groupBy("email").count().filter("count > 1"), ["email"]
    )
    return (
        employees.selectExpr("employee_id", "explode(broken) AS rule_name")
        .unionByName(
            orphaned.selectExpr("employee_id", "'unknown_manager' AS rule_name")
        )
        .unionByName(
            duplicate_emails.selectExpr("employee_id", "'shared_email' AS rule_name")
        )
    )


def compute_hiring_rollup(records: DataFrame) -> DataFrame:
    """Roll up headcount and average salary at each ``grain``: job and hire year, job, and overall.

    Two-digit years are resolved by assuming the hire year is no later than the load year.
    """
    employees = select_current_columns(
        records, "date_created", "hire_date", "job_id", "salary", "is_active"
    )
    hire_date = parse_short_date("hire_date", F.year(utc_date("date_created")))
    job_year_totals = employees.groupBy(
        "job_id", F.year(hire_date).alias("hire_year")
    ).agg(
        F.count("*").alias("heads"),
        F.count_if(F.lower("is_active") == "true").alias("active"),
        F.sum(usable_salary()).alias("pay"),
        F.count(usable_salary()).alias("paid"),
    )
    metrics = [
        F.expr("coalesce(sum(heads), 0) AS headcount"),
        F.expr("coalesce(sum(active), 0) AS active_count"),
        F.expr("try_divide(sum(pay), sum(paid)) AS avg_salary"),
    ]
    grain = F.expr("IF(grouping(hire_year) = 1, 'job', 'job_year') AS grain")
    by_job = job_year_totals.groupingSets(
        [["job_id", "hire_year"], ["job_id"]], "job_id", "hire_year"
    )
    # Unlike a grouping set, a global aggregate returns a row even for empty input.
    overall = job_year_totals.agg(F.lit("all").alias("grain"), *metrics)
    return (
        by_job.agg(grain, *metrics)
        .unionByName(overall, allowMissingColumns=True)
        .select(
            "grain", "job_id", "hire_year", "headcount", "active_count", "avg_salary"
        )
    )
