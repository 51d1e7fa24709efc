"""Stored catalog, revisions and drift on small made-up exports with expected rows."""

import datetime as dt

import pytest

from strewnfield.plans import changes, run_reports
from strewnfield.plans import questions as q
from strewnfield.sources import landing
from strewnfield.streaming import landing_stream as ls

LINES = "line_id long, file_id long, byte_offset long, line string"
FILES = "file_id long, exported_at timestamp"


def day(n):
    return dt.datetime(2024, 1, n)


def lines_of(spark, *rows):
    return spark.createDataFrame([(line_id, file_id, 10 * line_id, line) for line_id, file_id, line in rows], LINES)


@pytest.fixture()
def exports(spark):
    lines = lines_of(
        spark,
        (1, 1, "Ash,1,Valid,L6,21,Fell,1990"), (2, 1, "Elm,2,Valid,H5,5,Fell,1990"), (3, 1, "Oak,3,Valid,L6,9,Found,1990"),
        (4, 2, "Ash,1,Valid,L6,21.0,Fell,1990"), (5, 2, "Elm,2,Valid,H5,5,Fell,1990"),
        (6, 3, "Ash,1,Valid,H5,21.0,Fell,1990"), (7, 3, "cut,1,Valid"),
    )
    # File 3 arrives last but was exported between the others.
    return lines, spark.createDataFrame([(1, day(1)), (2, day(9)), (3, day(5))], FILES)


def test_revisions_follow_export_order(exports):
    lines, files = exports
    found = changes.revision_history(landing.landing_records(lines), files).collect()
    assert {tuple(row) for row in found} == {
        (1, 6, day(5), "recclass", "L6", "H5"), (1, 6, day(5), "mass (g)", "21", "21.0"), (1, 4, day(9), "recclass", "H5", "L6"),
    }


def test_quartiles_are_masses_that_occur(exports):
    found = changes.mass_quantiles_by_class_year(landing.ingest_landings(exports[0])).collect()
    assert {tuple(row) for row in found} == {("L6", "1990", 3, 9.0, 21.0, 21.0), ("H5", "1990", 3, 5.0, 5.0, 21.0)}


def test_lines_wait_for_their_file(spark, exports, scratch_dir):
    lines, files = exports
    source, known = f"{scratch_dir}/lines", [1, 2]
    lines.write.parquet(source)

    def run():
        stream = spark.readStream.schema(LINES).parquet(source)
        ls.start_latest_landings(
            stream, lambda session: session.createDataFrame([tuple(f) for f in all_files if f.file_id in known], FILES),
            f"{scratch_dir}/catalog", f"{scratch_dir}/progress", available_now=True,
        ).awaitTermination()
        return {(row.id, row.file_id) for row in ls.read_catalog(spark, f"{scratch_dir}/catalog").collect()}

    all_files = files.collect()
    known = [1]
    assert run() == {(1, 1), (2, 1), (3, 1)}
    known = [1, 2, 3]
    lines_of(spark, (8, 3, "Yew,4,Valid,L6,1,Fell,1991")).write.mode("append").parquet(source)
    assert run() == {(1, 2), (2, 2), (3, 1), (4, 3)}


def test_every_report_is_attempted(spark, exports, scratch_dir, monkeypatch):
    def broken(records):
        raise ValueError("made to fail")

    monkeypatch.setattr(q, "class_counts_with_total", broken)
    with pytest.raises(run_reports.ReportRunError) as failed:
        run_reports.run_reports(landing.ingest_landings(exports[0]), scratch_dir, threshold_g=10)
    assert set(failed.value.failures) == {"report_class_counts_with_total", "report_class_share"}
    assert spark.read.text(f"{scratch_dir}/class_peaks").count() == 2
    assert spark.read.text(f"{scratch_dir}/count_valid_heavy").first().value.endswith("\t3")
