"""Report rendering, numbering, writing and reading back."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strewnfield.functions.text import float_text, percent_text
from strewnfield.plans import questions as q
from strewnfield.plans.run_reports import ReportRunError, run_reports
from strewnfield.sinks import reports as r
from strewnfield.sources import saved_reports
from tests.test_questions_fixture import HEADER, records_of

# Three landings whose rendered lines are known exactly; names and other fields are made up.
GOLDEN = [
    HEADER,
    "A,1,Valid,L6,472,Fell,0860,33.725,,",
    'B,2,Valid,"Iron, IID",107000,Fell,1399,50.18333,,',
    "C,3,Valid,Stone-uncl,103.3,Fell,1490,45.48333,,",
]


def lines_of(df):
    return [row.line for row in df.orderBy("line_no").collect()]


def test_golden_lines(spark):
    rec = records_of(spark, GOLDEN)
    assert lines_of(r.render_avg_mass_by_year(q.avg_mass_by_year(rec))) == [
        "0860\t472.0", "1399\t107000.0", "1490\t103.3",
    ]
    assert lines_of(r.render_count_by_year_class(q.count_by_year_class(rec))) == [
        "Year: 0860 | RecClass: L6 | Count: 1",
        'Year: 1399 | RecClass: "Iron, IID" | Count: 1',
        "Year: 1490 | RecClass: Stone-uncl | Count: 1",
    ]
    assert lines_of(r.render_avg_mass_by_fall_year(q.avg_mass_by_fall_year(rec))) == [
        "Situation: Fell | year:0860\t| Avg Mass: 472.0",
        "Situation: Fell | year:1399\t| Avg Mass: 107000.0",
        "Situation: Fell | year:1490\t| Avg Mass: 103.3",
    ]
    assert lines_of(r.render_avg_lat_by_year_class(q.avg_lat_by_year_class(rec))) == [
        "0860_L6\tAvg Latitude: 33.725, Count: 1",
        '1399_"Iron, IID"\tAvg Latitude: 50.18333, Count: 1',
        "1490_Stone-uncl\tAvg Latitude: 45.48333, Count: 1",
    ]


def test_count_and_total_report_order(spark):
    lines = [HEADER] + [
        f"n{i},{i},Valid,{cls},1,Fell,1900,1,1," for i, cls in
        enumerate(['"Iron, IAB-MG"', '"Iron, IAB-an"', "L6", "L6", "   ", "H5"])
    ]
    rec = records_of(spark, lines)
    assert lines_of(r.render_class_counts_with_total(q.class_counts_with_total(rec))) == [
        "\t1", '"Iron, IAB-MG"\t1', '"Iron, IAB-an"\t1', "H5\t1", "L6\t2", "Total:\t6",
    ]
    shares = lines_of(r.render_class_share(q.class_share(q.class_counts_with_total(rec)), ","))
    assert shares[-1] == "L6\t33,33%"
    valid = lines_of(r.render_count_valid_heavy(q.count_valid_heavy(rec)))
    assert valid == ["meteors with valid name and mass bigger than a kilo: \t0"]


def _java_float_text(x: float) -> str:
    f = np.float32(x)
    if f == 0:
        return "0.0"
    if 1e-3 <= abs(f) < 1e7:
        s = np.format_float_positional(f, unique=True, trim="0")
        return s + "0" if s.endswith(".") else s
    m, e = np.format_float_scientific(f, unique=True, trim="0", exp_digits=1).split("e")
    m = m + "0" if m.endswith(".") else m
    return f"{m}E{int(e)}"


def test_float_text_is_shortest_java_layout(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate(
        [rng.uniform(0, 1e8, 3000), 10 ** rng.uniform(-9, 12, 3000), -rng.uniform(0, 50, 500),
         [472.0, 11078.481, 5.0e7, 1.5e-4, 0.001, 1e7, 9999999.0, 2755911.25, 0.0]]
    )
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [row.t for row in df.select(float_text(F.col("v")).alias("t")).collect()]
    want = [_java_float_text(v) for v in values]
    assert got == want


def test_percent_text(spark):
    df = spark.createDataFrame([(0.125,), (100.0,), (0.004,), (44.444444,)], "p double")
    got = [row.t for row in df.select(percent_text(F.col("p"), ",").alias("t")).collect()]
    assert got == ["0,13%", "100,00%", "0,00%", "44,44%"]


def test_line_numbers_span_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(F.format_string("k%05d", "id").alias("k"))
    from strewnfield.operators.numbering import number_rows

    numbered = number_rows(df.repartition(5), [F.col("k")]).orderBy("line_no").collect()
    assert [row.line_no for row in numbered] == list(range(1, 5001))
    assert [row.k for row in numbered] == sorted(row.k for row in numbered)


def test_write_then_read_class_counts(spark, scratch_dir):
    rec = records_of(spark, [HEADER] + [f"n{i},{i},Valid,{c},1,Fell,1900,,," for i, c in
                                        enumerate(['"Iron, IVA"', "L6", "L6", "H4"])])
    counts = q.class_counts_with_total(rec)
    path = os.path.join(scratch_dir, "counts")
    r.write_report(r.render_class_counts_with_total(counts), path, "errorifexists", 2)
    back = saved_reports.class_count_lines(saved_reports.read_report_folder(spark, path, "class_counts"))
    assert sorted((row.recclass, row.n) for row in back.collect()) == [("H4", 1), ("Iron, IVA", 1), ("L6", 2)]
    with pytest.raises(Exception):
        r.write_report(r.render_class_counts_with_total(counts), path, "errorifexists")


def test_run_reports_writes_twelve_and_refuses_existing(spark, scratch_dir):
    rec = records_of(spark, [HEADER] + GOLDEN[1:])
    out = os.path.join(scratch_dir, "reports")
    summary = {row.report: row.n_lines for row in run_reports(rec, out).collect()}
    assert len(summary) == 12
    assert summary["report_count_valid_heavy"] == 1
    assert summary["report_count_by_year"] == 3
    assert len(os.listdir(out)) == 12
    with pytest.raises(ReportRunError) as failed:
        run_reports(rec, out)
    assert set(failed.value.failures) == {
        "report_avg_mass_by_year", "report_count_heavy_by_type_class", "report_peak_year_by_class",
    }
