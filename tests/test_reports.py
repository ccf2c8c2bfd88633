"""The one-dedupe report run writes the same results as the single jobs."""

from __future__ import annotations

from ledgerline.jobs import JOBS
from ledgerline.reports import REPORTS, write_all_reports

from .conftest import table_set

APPROXIMATE = {"order_value_quantiles"}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_report_run_matches_single_jobs(spark, data_root, tmp_path):
    folder = table_set(data_root, "odd")
    written = write_all_reports(spark, folder, str(tmp_path / "run"))
    assert set(written) == {"clean_orders", *REPORTS}
    for name, path in written.items():
        if name in JOBS and name not in APPROXIMATE:
            expected = JOBS[name](spark, folder)
            stored = spark.read.parquet(path).select(*expected.columns)
            assert _rows(stored) == _rows(expected), name
    quarantined = spark.read.parquet(written["quarantine_raw_orders"]).count()
    accepted = spark.read.parquet(written["accepted_orders"]).count()
    assert quarantined > 0 and accepted > 0


def test_report_run_on_empty_tables(spark, tmp_path):
    from .handmade import write_tables

    folder = write_tables(spark, str(tmp_path / "empty"), empty=True)
    written = write_all_reports(spark, folder, str(tmp_path / "run"))
    counts = {name: spark.read.parquet(path).count() for name, path in written.items()}
    # Only the column profile and the rollup's grand total have rows without data.
    assert {name for name, n in counts.items() if n} == {"column_null_profile",
                                                          "segment_priority_rollup"}
