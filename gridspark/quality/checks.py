"""Declarative column-level data quality checks: not null, accepted values and unique.

`run_checks` counts the failures of any number of checks in one scan per model. The `find_*`
functions return the failing rows or values for troubleshooting.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.sources.literals import create_literal_df

NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
UNIQUE = "unique"


@dataclass(frozen=True, eq=False)
class Check:
    """A check on one column. `accepted` is a list of values or a single-column DataFrame."""

    model: str
    kind: str
    column: str
    accepted: Collection[str] | DataFrame = ()

    def __post_init__(self):
        if self.kind not in (NOT_NULL, ACCEPTED_VALUES, UNIQUE):
            raise ValueError(f"unknown kind of check: {self.kind!r}")

    @property
    def name(self) -> str:
        """The check's name in run reports."""
        return f"{self.kind}_{self.model}_{self.column}"


@dataclass(frozen=True)
class CheckResult:
    """The result of running a check.

    `failures` counts null rows for a not-null check. For accepted-values and unique checks, it
    counts distinct invalid or duplicated values, ignoring nulls.
    """

    check: Check
    failures: int
    rows_checked: int

    @property
    def passed(self) -> bool:
        """Whether the check had no failures."""
        return self.failures == 0


def run_checks(
    checks: Sequence[Check], models: Mapping[str, DataFrame]
) -> list[CheckResult]:
    """Run the checks that apply to the given models in a single Spark query."""
    checks_by_id = dict(enumerate(check for check in checks if check.model in models))
    if not checks_by_id:
        return []
    counts_df = _with_failure_counts(_count_values(checks_by_id, models), checks_by_id)
    totals = (
        counts_df.groupBy("check").agg(F.sum("failures"), F.sum("n_records")).collect()
    )
    counts = {
        check_id: (failures, row_count) for check_id, failures, row_count in totals
    }
    return [
        CheckResult(check, *counts.get(check_id, (0, 0)))
        for check_id, check in checks_by_id.items()
    ]


def build_check_report(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Build a report with one row per result. Any failure sets both the warning and error flags."""
    return create_literal_df(
        spark,
        [(r.check.model, r.check.kind, r.check.column, r.failures) for r in results],
        "model string, check_kind string, column_name string, failures bigint",
    ).withColumns(
        dict.fromkeys(["should_warn", "should_error"], F.col("failures") != 0)
    )


def find_failing_values(
    checks: Sequence[Check], model: str, df: DataFrame
) -> DataFrame:
    """Return the values that fail a model's accepted-values or unique checks, with row counts."""
    checks_by_id = dict(
        enumerate(c for c in checks if c.model == model and c.kind != NOT_NULL)
    )
    counts_df = _with_failure_counts(
        _count_values(checks_by_id, {model: df}), checks_by_id
    )
    return counts_df.filter(F.col("failures") > 0).select(
        F.get(F.lit([check.column for check in checks_by_id.values()]), "check").alias(
            "column_name"
        ),
        "value_field",
        "n_records",
    )


def find_null_rows(checks: Sequence[Check], model: str, df: DataFrame) -> DataFrame:
    """Return the rows that fail a model's not-null checks, once per null column (`column_name`)."""
    columns = [
        check.column
        for check in checks
        if check.model == model and check.kind == NOT_NULL
    ]
    null_names = [F.when(F.col(column).isNull(), column) for column in columns]
    failing_df = df.filter(F.coalesce(*null_names).isNotNull())
    return failing_df.select(
        F.explode(F.array_compact(F.array(*null_names))).alias("column_name"), "*"
    )


def _count_values(
    checks: Mapping[int, Check], models: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per check and value. Not-null checks group all non-null values together."""
    count_dfs = []
    for model, df in models.items():
        values = {
            i: _checked_value(check)
            for i, check in checks.items()
            if check.model == model
        }
        if values:
            grouped_df = df.groupBy(
                *(value.alias(str(i)) for i, value in values.items())
            ).count()
            count_dfs.append(grouped_df.unpivot("count", None, "check", "value_field"))
    return (
        reduce(DataFrame.unionByName, count_dfs)
        .groupBy(F.col("check").cast("int").alias("check"), "value_field")
        .agg(F.sum("count").alias("n_records"))
    )


def _checked_value(check: Check) -> Column:
    column = F.col(check.column)
    return (
        F.when(column.isNotNull(), "")
        if check.kind == NOT_NULL
        else column.cast("string")
    )


def _with_failure_counts(
    counts_df: DataFrame, checks: Mapping[int, Check]
) -> DataFrame:
    value = F.col("value_field")
    record_count = F.col("n_records")
    cases = []
    for check_id, check in checks.items():
        if check.kind == NOT_NULL:
            failures = F.when(value.isNull(), record_count)
        elif check.kind == UNIQUE:
            failures = F.when(value.isNotNull() & (record_count > 1), 1)
        elif isinstance(check.accepted, DataFrame):
            accepted_col = f"listed_{check_id}"
            accepted_df = check.accepted.select(
                check.accepted[0].cast("string").alias(accepted_col)
            )
            counts_df = counts_df.join(
                accepted_df.distinct(), value == F.col(accepted_col), "left"
            )
            failures = F.when(value.isNotNull() & F.col(accepted_col).isNull(), 1)
        else:
            failures = F.when(value.isNotNull() & ~value.isin(list(check.accepted)), 1)
        cases.append(F.when(F.col("check") == check_id, failures))
    return counts_df.withColumn("failures", F.coalesce(*cases, F.lit(0)))
