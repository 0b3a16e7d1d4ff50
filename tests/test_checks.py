import pytest

from gridspark.models import silver
from gridspark.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    Check,
    find_failing_values,
    find_null_rows,
    run_checks,
)
from gridspark.quality.deliveries import release_valid_deliveries
from gridspark.storage.release import read_release
from tests.rows import bronze, catalog, create_dataframe, line, values


@pytest.fixture
def rows(spark):
    codes = ["NSW1", "WA1", "WA1", "nsw1", None, None, None]
    return create_dataframe(
        spark, [(code, n or None) for n, code in enumerate(codes)], "code string, n int"
    )


def test_not_null_counts_rows_and_other_checks_count_distinct_values(spark, rows):
    checks = [
        Check("model", NOT_NULL, "code"),
        Check("model", ACCEPTED_VALUES, "code", ["NSW1"]),
        Check(
            "model",
            ACCEPTED_VALUES,
            "code",
            create_dataframe(spark, [("WA1",)] * 2, "listed string"),
        ),
        Check("model", ACCEPTED_VALUES, "code", []),
        Check("model", UNIQUE, "code"),
        Check("model", UNIQUE, "n"),
        Check("another", UNIQUE, "absent"),
    ]
    results = run_checks(checks, {"model": rows})
    assert [result.failures for result in results] == [3, 2, 2, 3, 1, 0]
    assert {result.rows_checked for result in results} == {7}


def test_empty_model_passes(rows):
    (result,) = run_checks([Check("model", NOT_NULL, "code")], {"model": rows.limit(0)})
    assert result.passed and result.rows_checked == 0


def test_failing_values_are_reported_with_row_counts(rows):
    invalid_df = find_failing_values(
        [Check("model", ACCEPTED_VALUES, "code", ["NSW1"])], "model", rows
    )
    duplicates_df = find_failing_values([Check("model", UNIQUE, "code")], "model", rows)
    assert values(invalid_df) == [("code", "WA1", 2), ("code", "nsw1", 1)]
    assert values(duplicates_df) == [("code", "WA1", 2)]


def test_null_rows_are_reported_per_column(rows):
    checks = [Check("model", NOT_NULL, "code"), Check("model", NOT_NULL, "n")]
    assert values(find_null_rows(checks, "model", rows), "column_name") == [
        "code"
    ] * 3 + ["n"]


def test_unknown_check_type_raises():
    with pytest.raises(ValueError, match="positive"):
        Check("model", "positive", "n")


def test_release_falls_back_to_latest_valid_delivery_per_file(spark, folder):
    timestamp = "2024/01/30 08:00:00"
    lines = [
        line("NSW1", timestamp, 1.0, downloaded="2024-02-01T20:00:00"),
        line("NSW1", timestamp, 2.0, downloaded="2024-02-02T20:00:00"),
        line("NSW1", timestamp, 3.0, downloaded="2024-02-03T20:00:00"),
        line("NSW1", "soon", 4.0, downloaded="2024-02-03T20:00:00"),
        line("VIC1", timestamp, 5.0),
    ]
    release_valid_deliveries(
        bronze(spark, lines), catalog(spark, {"NSW1": None, "VIC1": None}), folder
    )
    released_tables = read_release(spark, folder)
    assert values(released_tables[silver.NAME], silver.PRICE) == [2.0, 5.0]
    assert values(released_tables["quarantine"], "rrp") == [3.0, 4.0]
