"""Look-back over ranges, history, map and CSV export on small made-up exports."""

import datetime as dt
import random

import pytest

from strewnfield.operators.previous import with_previous
from strewnfield.plans import history, saved_reports, world_map
from strewnfield.sources import landing

LINES = "line_id long, file_id long, byte_offset long, line string"


@pytest.fixture()
def exports(spark):
    """Three exports; the one of March was delivered last."""
    lines = [
        (1, 1, 'Ash,1, Valid,L6,21,Fell,1990,1,2.50,"(1, 2.5)"'), (2, 1, "Elm,2,Valid,H5,5,Fell,1990"), (3, 2, "Ash,1,Valid,H5,abc,Fell,1990,4,,"),
        (4, 2, "cut,1,Valid"), (5, 3, 'Ash,1,,L6,1E1,Fell,1990,"",'), (6, 3, '"The ""Oak"", old",3,Valid, ,7,Found,1991,,,,,more'),
    ]
    files = [(1, dt.datetime(2024, 1, 31, 23, 59)), (2, dt.datetime(2024, 5, 1)), (3, dt.datetime(2024, 3, 9))]
    lines = spark.createDataFrame([(i, f, 10 * i, line) for i, f, line in lines], LINES)
    return landing.landing_records(lines), spark.createDataFrame(files, "file_id long, exported_at timestamp")


def test_a_group_that_spans_many_ranges_is_one_sequence(spark):
    draw = random.Random(1)
    rows = [(1 if i % 3 else None, i, f"v{i}") for i in range(900)] + [(2, 5, None), (2, 7, "last"), (3, 1, "alone")]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "key long, at long, value string").repartition(5)
    found = with_previous(table, ["key"], ["at"], "value").collect()
    wanted, last = set(), {}
    for key, at, value in sorted(rows, key=lambda row: (row[0] or 0, row[1])):
        wanted.add((key, at, value, last.get(key)))
        last[key] = value
    assert {tuple(row) for row in found} == wanted and len(found) == len(rows)
    assert with_previous(table.limit(0), ["key"], ["at"], "value").count() == 0


def test_classes_move_month_by_month(exports):
    found = {(row.month.month, row.recclass, row.n) for row in history.class_counts_by_month_end(*exports).collect()}
    assert found == {
        (1, "L6", 1), (1, "H5", 1), (2, "L6", 1), (2, "H5", 1), (3, "L6", 1), (3, "H5", 1), (3, None, 1),
        (4, "L6", 1), (4, "H5", 1), (4, None, 1), (5, "H5", 2), (5, None, 1),
    }


def test_map_cells_at_edges(spark, scratch_dir):
    places = [(1, 5.0, 90.0, 180.0), (2, 5.0, 89.0, -180.0), (3, None, -90.0, -0.5), (4, 9.0, 0.0, 0.0), (5, 9.0, 95.0, 1.0), (6, 1.0, None, 1.0), (7, 0.0, 0.0, 90.0)]
    layers = world_map.map_layers(spark.createDataFrame(places, "id long, mass_g double, reclat double, reclong double"), 1)
    wanted = {(0, 0, 0, 3, 1), (0, 0, 1, 1, 7), (1, 1, 0, 2, 1), (1, 0, 1, 1, None), (1, 1, 3, 1, 7)}
    assert {tuple(row) for row in layers.collect()} == wanted
    world_map.write_layers(layers, f"{scratch_dir}/map")
    assert spark.read.parquet(f"{scratch_dir}/map/zoom=0").count() == 2


def test_saved_counts_meet_all_current_classes(spark):
    saved = [(1, "L6 \t4"), (1, "L6\t1"), (1, "H5\t2"), (1, "\t1"), (2, "Total:\t0"), (3, "CM2\t8")]
    lines = spark.createDataFrame([(i, run, "class_counts", "part", i, line) for i, (run, line) in enumerate(saved)],
                                  "line_id long, run_id long, report string, file_name string, line_no int, line string")
    current = spark.createDataFrame([("L6", False, 5), ("H5", False, 3), (None, False, 1), (None, True, 9)], "recclass string, is_total boolean, n long")
    found = {tuple(row) for row in saved_reports.saved_count_changes(lines, current).collect()}
    assert found == {(1, "H5", 2, 3), (3, "CM2", 8, None), (3, "L6", None, 5), (3, "H5", None, 3), (3, None, None, 1)}
