"""Admission rules of every question on hand-made edge and dirty rows."""

import pytest

from strewnfield.plans import questions as q
from strewnfield.sources import landing

HEADER = "name,id,nametype,recclass,mass (g),fall,year,reclat,reclong,GeoLocation"
# Made-up landings that sit on the admission boundaries of the questions.
EDGE = [
    HEADER,
    'Alpha,1,Valid,L5,20,Fell,1880,50.5,6.0,"(50.5, 6.0)"',
    'Bravo,2,Valid,L5,1000,Found,1880,-10.5,20.0,"(-10.5, 20.0)"',
    'Charlie,3,Valid,L5,510,Fell,1951,0.0,0.0,"(0.0, 0.0)"',
    'Delta,4,Valid,"Iron, IAB-MG",50000000,Found,1575,-27.5,-60.5,"(-27.5, -60.5)"',
    "Echo,5,Relict,H4,2000,Found,1951,,,",
    'Foxtrot,6,Valid,H4,,Fell,0860,33.5,130.5,"(33.5, 130.5)"',
    'Golf,7,Valid,H4,3000,Found,,12.0,8.0,"(12.0, 8.0)"',
    "Hotel,8,Valid,H4,5000,Found,,,,",
    'India,9,Valid, L5 ,40,Fell,1951,4.0,4.0,"(4.0, 4.0)"',
    'Juliet,10,Valid,,1000.5,Found,1951,8.0,8.0,"(8.0, 8.0)"',
]
# Made-up dirty lines: junk masses, a short line, a header in mid-file.
DIRTY = [
    'Kilo,11,Valid,L6,abc,Fell,1900,1.0,1.0,"(1.0, 1.0)"',
    "Lima,12,Valid,L6,10,Fell,1900,,2.0,",
    "Mike,13,Valid",
    HEADER,
    'nameless,14,Valid,L6,30,Fell,1900,3.0,3.0,"(3.0, 3.0)"',
    'November,15,Valid,L_6,50,Fell,1900,5.0,5.0,"(5.0, 5.0)"',
    'Oscar,16,Valid,L6,NaN,Fell,1900,8.0,8.0,"(8.0, 8.0)"',
]


def records_of(spark, lines):
    rows = [(i + 1, 1, 0, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, file_id bigint, byte_offset bigint, line string")
    return landing.ingest_landings(df)


def rows(df, digits=4):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


EDGE_EXPECTED = {
    "count_by_year": [("0860", 1), ("1575", 1), ("1880", 2), ("1951", 4)],
    "count_by_class": [(None, 1), ("H4", 4), ("Iron, IAB-MG", 1), ("L5", 4)],
    "avg_mass_by_year": [(None, 3000.0), ("1575", 5e7), ("1880", 510.0), ("1951", 887.625)],
    "count_valid_heavy": [(4,)],
    "count_by_year_class": [
        (None, "H4", 1), ("0860", "H4", 1), ("1575", "Iron, IAB-MG", 1), ("1880", "L5", 2),
        ("1951", None, 1), ("1951", " L5 ", 1), ("1951", "H4", 1), ("1951", "L5", 1),
    ],
    "avg_mass_by_fall_year": [
        ("Fell", "1880", 20.0), ("Fell", "1951", 275.0), ("Found", None, 3000.0),
        ("Found", "1575", 5e7), ("Found", "1880", 1000.0), ("Found", "1951", 1500.25),
    ],
    "avg_lat_by_year_class": [
        (None, "H4", 12.0, 1), ("0860", "H4", 33.5, 1), ("1575", "Iron, IAB-MG", -27.5, 1),
        ("1880", "L5", 20.0, 2), ("1951", None, 8.0, 1), ("1951", " L5 ", 4.0, 1), ("1951", "L5", 0.0, 1),
    ],
    "count_heavy_by_type_class": [
        ("Relict", "H4", 1), ("Valid", None, 1), ("Valid", "H4", 2), ("Valid", "Iron, IAB-MG", 1),
    ],
    "class_counts_with_total": [("H4", False, 4), ("Iron, IAB-MG", False, 1), ("L5", False, 4), (None, True, 9)],
    "class_share": [("H4", 44.4444), ("Iron, IAB-MG", 11.1111), ("L5", 44.4444)],
    "avg_mass_by_class_year": [
        (None, "1951", 1000.5), (" L5 ", "1951", 40.0), ("H4", None, 3000.0), ("H4", "1951", 2000.0),
        ("Iron, IAB-MG", "1575", 5e7), ("L5", "1880", 510.0), ("L5", "1951", 510.0),
    ],
    "peak_year_by_class": [
        (None, "1951", 1000.5), (" L5 ", "1951", 40.0), ("H4", "1951", 2000.0),
        ("Iron, IAB-MG", "1575", 5e7), ("L5", "1880", 510.0),
    ],
}

DIRTY_EXPECTED = {
    "count_by_year": [("1900", 5)],
    "count_by_class": [("L6", 4), ("L_6", 1)],
    "avg_mass_by_year": [("1900", 30.0)],
    "count_valid_heavy": [(0,)],
    "count_by_year_class": [("1900", "L6", 4), ("1900", "L_6", 1)],
    "avg_mass_by_fall_year": [("Fell", "1900", 30.0)],
    "avg_lat_by_year_class": [("1900", "L6", 4.0, 3), ("1900", "L_6", 5.0, 1)],
    "count_heavy_by_type_class": [],
    "class_counts_with_total": [("L6", False, 4), ("L_6", False, 1), (None, True, 5)],
    "class_share": [("L6", 80.0), ("L_6", 20.0)],
    "avg_mass_by_class_year": [("L6", "1900", 20.0), ("L_6", "1900", 50.0)],
    "peak_year_by_class": [("L6", "1900", 20.0), ("L_6", "1900", 50.0)],
}


def run(name, records):
    if name == "class_share":
        return q.class_share(q.class_counts_with_total(records))
    if name == "peak_year_by_class":
        return q.peak_year_by_class(q.avg_mass_by_class_year(records))
    return getattr(q, name)(records)


@pytest.mark.parametrize("name", sorted(EDGE_EXPECTED))
def test_edge_rows(spark, name):
    got = rows(run(name, records_of(spark, EDGE)))
    assert got == sorted(EDGE_EXPECTED[name], key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("name", sorted(DIRTY_EXPECTED))
def test_dirty_rows(spark, name):
    got = rows(run(name, records_of(spark, DIRTY)))
    assert got == sorted(DIRTY_EXPECTED[name], key=lambda t: tuple((v is None, str(v)) for v in t))


def test_rejected_masses_reasons(spark):
    lines = [(i + 1, 1, 0, t) for i, t in enumerate(DIRTY + EDGE)]
    df = spark.createDataFrame(lines, "line_id bigint, file_id bigint, byte_offset bigint, line string")
    got = {(r.name, r.raw_mass, r.reason) for r in q.rejected_masses(landing.landing_records(df)).collect()}
    assert got == {
        ("Kilo", "abc", "unparsable"),
        ("Oscar", "NaN", "unparsable"),
        ("Mike", None, "missing"),
        ("Foxtrot", None, "missing"),
    }


def test_ingest_fields_and_width(spark):
    lines = [
        'a,"b ""q"" c",,',
        ",,,",
        "",
        '"",x,""',
        "p,1,Valid,L6,1.23E3,Fell,1994.0,91.5,,",
        "x,2,Valid,L6,  45 ,Fell,2001,1,2,3,4,5",
        "y,99999999999999999999,Valid,L6,Infinity,Fell,2001,-0.0,+1.5e2,",
    ]
    got = {r.name: r for r in records_of(spark, lines).collect()}
    assert set(got) == {"a", None, "p", "x", "y"}
    assert got["a"].id is None and got["a"].n_fields == 2
    assert got[None].nametype is None and got[None].n_fields == 2
    assert got["p"].mass_g == 1230.0 and got["p"].year == "1994.0" and got["p"].reclat == 91.5
    assert got["p"].n_fields == 8
    assert got["x"].mass_g == 45.0 and got["x"].n_fields == 12 and got["x"].geolocation == "3"
    assert got["y"].id is None and got["y"].mass_g is None and got["y"].reclong == 150.0
