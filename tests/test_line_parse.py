"""Lines as exports may hold them, with the records expected of each; all rows are made up."""

from strewnfield.plans import questions
from strewnfield.sources import landing


def parsed(spark, *lines):
    rows = spark.createDataFrame([(i, 1, 0, line) for i, line in enumerate(lines)], "line_id long, file_id long, byte_offset long, line string")
    return {row.line_id: (row.name, row.id, row.nametype, row.n_fields) for row in landing.ingest_landings(rows).collect()}


def test_commas_inside_quotes_never_split(spark):
    found = parsed(spark, 'ab "x, y" c,2,Valid', '"abc"def,5', '""x,,', "\r", '"a ""b"", c",7', '"",,""', "", 'name,id,nametype,recclass,"mass (g)",fall')
    assert found == {
        0: ('ab "x, y" c', 2, "Valid", 3),
        1: ('"abc"def', 5, None, 2),
        2: ('""x', None, None, 1),
        3: ("\r", None, None, 1),
        4: ('a "b", c', 7, None, 2),
    }


def test_very_long_lines_pass(spark):
    found = parsed(spark, "," * 100_000, "," * 100_000 + "x", '"' + "y" * 200_000 + '",1', '"' * 100_001)
    assert {i: row[3] for i, row in found.items()} == {1: 100_001, 2: 2, 3: 1}


def test_a_count_parses_no_numbers(spark):
    lines = spark.createDataFrame([(1, 1, 0, "a,1,Valid,L6,5,Fell,1999")], "line_id long, file_id long, byte_offset long, line string")
    plan = questions.count_by_year(landing.ingest_landings(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert "try_cast" not in plan.lower() and " as double" not in plan.lower()
