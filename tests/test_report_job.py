"""Reports started with arguments on made-up files, with written-out results."""

import os

from strewnfield.__main__ import main
from strewnfield.plans.report_job import write_report_of_folder


def _write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.writelines(line + "\n" for line in lines)


def _lines(spark, path):
    return [row.value for row in spark.read.text(path).collect()]


def test_one_report_of_a_folder(spark, scratch_dir, capsys):
    exports, out = f"{scratch_dir}/exports", f"{scratch_dir}/out"
    _write(f"{exports}/a.csv", "name,id,nametype,recclass,mass (g)", "Ash,1,Valid,L6,400,Fell,1990", "Elm,2,Valid,H5,1500,Fell,1991")
    _write(f"{exports}/b/c.csv", "Oak,3,Valid,L6,heavy,Fell,1991")
    assert main(["report", "report_class_share", exports, f"{out}/shares", "--decimal-mark", ","]) == 0
    assert _lines(spark, f"{out}/shares") == ["H5\t33,33%", "L6\t66,67%"]
    for threshold, n in (("300", 2), ("1000", 1)):  # replaces its folder
        assert main(["report", "report_count_valid_heavy", exports, f"{out}/heavy", "--threshold-g", threshold]) == 0
        assert _lines(spark, f"{out}/heavy")[0].endswith(f"\t{n}")
    assert main(["report", "report_avg_mass_by_year", exports, f"{out}/strict", "--strict"]) == 1
    assert "heavy" in capsys.readouterr().err and not os.path.exists(f"{out}/strict")
    assert main(["report", "report_avg_mass_by_year", exports, f"{out}/means"]) == 0
    assert _lines(spark, f"{out}/means") == ["1990\t400.0", "1991\t1500.0"]
    assert [row.name for row in spark.read.parquet(f"{out}/means-rejected").collect()] == ["Oak"]
    assert main(["report", "report_avg_mass_by_year", exports, f"{out}/means"]) == 1  # refuses it
    assert main(["report", "report_count_by_class", exports, f"{out}/classes", "--files", "3"]) == 1


def test_returned_lines_are_those_written(spark, scratch_dir):
    exports, out = f"{scratch_dir}/exports", f"{scratch_dir}/out"
    _write(f"{exports}/a.csv", "Ash,1,Valid,L6,1400,Fell,1990", "Elm,2,Valid,H5,1500,Fell,1991")
    lines = write_report_of_folder(spark, "report_count_valid_heavy", exports, out)
    _write(f"{exports}/a.csv", "Oak,3,Valid,L6,10,Fell,1990", "Fir,4,Valid,H5,1500,Fell,1991")  # a later delivery
    assert [row.line for row in lines.collect()] == _lines(spark, out)


def test_second_stage_of_saved_folders(spark, scratch_dir):
    saved, out = f"{scratch_dir}/saved", f"{scratch_dir}/out"
    _write(f"{saved}/run_id=1/report=class_counts/part-0", "banner", "L6\t3", '"Iron, IAB"\t1', "Total:\t8", "Total:\t4")
    _write(f"{saved}/run_id=1/report=class_counts/part-1", "H5\t4", "Total:\t2")
    _write(f"{saved}/run_id=2/report=class_counts/part-0", "L6\t3")
    _write(f"{saved}/run_id=2/report=class_year_means/part-0", "L6_1990\t21.0", "L6_1991\t21.0", "L6_\t99.0", "a\rb_c_1951\t5.0E7")
    assert main(["second-stage", saved, out]) == 0
    assert _lines(spark, f"{out}/class_shares/run_id=1") == ['"Iron, IAB"\t12.50%', "H5\t50.00%", "L6\t37.50%"]
    assert not os.path.exists(f"{out}/class_shares/run_id=2")
    peaks = spark.read.option("lineSep", "\n").text(f"{out}/class_peaks/run_id=2")
    assert [row.value for row in peaks.collect()] == ["L6\t1990\t21.0", "a\rb_c\t1951\t5.0E7"]
    assert main(["second-stage", saved, out]) == 1  # the peaks are there
