"""Jobs with settings of their own, on made-up lines."""

import pytest

from strewnfield import jobs


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    lines = ["Ash,1,Valid,L6,400,Fell,1990", "Elm,2,Valid,L6,1500,Fell,1991", "Oak,3,Valid,L6,heavy,Fell,1991"]
    rows = [(i, 1, 10 * i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file_id long, byte_offset long, line string").write.parquet(f"{folder}/landing_lines.parquet")
    return folder


def test_threshold_and_replaced_folder(spark, table_dir, scratch_dir):
    for threshold, n in ((300, 2), (1000, 1)):
        jobs.write_report(jobs.report_count_valid_heavy, spark, table_dir, f"{scratch_dir}/heavy", threshold_g=threshold)
        assert spark.read.text(f"{scratch_dir}/heavy").first().value.endswith(f"\t{n}")


def test_means_refuse_a_folder_and_list_rejected_masses(spark, table_dir, scratch_dir):
    arguments = (jobs.report_avg_mass_by_year, spark, table_dir, f"{scratch_dir}/means")
    jobs.write_report(*arguments, num_files=2, rejected=f"{scratch_dir}/rejected")
    assert [(row.raw_mass, row.reason) for row in spark.read.parquet(f"{scratch_dir}/rejected").collect()] == [("heavy", "unparsable")]
    with pytest.raises(Exception, match="already exists"):
        jobs.write_report(*arguments)
