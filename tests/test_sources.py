"""CSV extracts: header binding, kept spaces, missing tokens, one folder for all four files."""

import tempfile

import pytest
from pyspark.errors import AnalysisException

from churnwise.sources.csv import csv_load_report, read_csv_sources, write_csv_table
from churnwise.sources.tables import SCHEMAS, SOURCE_NAMES

# Made-up rows, including a not-yet-billed contract (one space) and an NA value.
ROWS = {
    "contract": [("0001-AAAAA", "2020-01-01", "No", "One year", "Yes", "Mailed check ", 20.5, " "),
                 ("0002-BBBBB", "2019-1-1", "NA", "Two year", "No", None, 30.0, "1,234.50")],
    "internet": [("0001-AAAAA", "DSL", "Yes", "No", "No", "No", "Yes", None)],
    "personal": [("0001-AAAAA", "Female", 1, "Yes", "No"), ("0002-BBBBB", None, 0, "No", "No")],
    "phone": [("0002-BBBBB", "Yes")],
}


def _write(spark, folder, names):
    for n in names:
        write_csv_table(spark.createDataFrame(ROWS[n], SCHEMAS[n]), f"{folder}/{n}.csv")


def test_fallback_reads_all_four_from_one_folder(spark):
    base = tempfile.mkdtemp(prefix="churnwise-csv-")
    _write(spark, f"{base}/primary", SOURCE_NAMES[:3])
    _write(spark, f"{base}/fallback", SOURCE_NAMES)
    report = {r["source"]: (r["folder"], r["rows"]) for r in
              csv_load_report(spark, f"{base}/primary", f"{base}/fallback").collect()}
    assert report == {n: ("fallback", len(ROWS[n])) for n in SOURCE_NAMES}
    sources, label = read_csv_sources(spark, f"{base}/fallback", f"{base}/missing")
    assert label == "primary"
    c = {r["customerID"]: r for r in sources.contract.collect()}
    assert c["0001-AAAAA"]["TotalCharges"] == " "
    assert c["0001-AAAAA"]["PaymentMethod"] == "Mailed check "
    assert c["0002-BBBBB"]["EndDate"] is None
    assert c["0002-BBBBB"]["MonthlyCharges"] == 30.0
    assert dict(sources.personal.select("customerID", "SeniorCitizen").collect())["0001-AAAAA"] == 1


def test_no_folder_complete_is_an_error(spark):
    base = tempfile.mkdtemp(prefix="churnwise-csv-")
    _write(spark, f"{base}/primary", SOURCE_NAMES[:1])
    with pytest.raises(AnalysisException):
        read_csv_sources(spark, f"{base}/primary", f"{base}/none")
