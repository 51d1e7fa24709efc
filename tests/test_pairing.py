"""Groups of made-up landings against a comparison of all pairs."""

import math
import random

import pytest

from strewnfield.operators import nearby
from strewnfield.plans.pairing import paired_landings

SCHEMA = "id long, recclass string, reclat double, reclong double"


def _km(a, b):
    """Great-circle distance by the haversine formula."""
    (lat1, long1), (lat2, long2) = ([math.radians(v) for v in row[2:4]] for row in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((long2 - long1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _expected(rows, max_km):
    usable = [r for r in rows if r[1] and r[1].strip() and r[2] is not None and r[3] is not None and abs(r[2]) <= 90 and abs(r[3]) <= 180 and r[2:4] != (0, 0)]
    group = {r[0]: r[0] for r in usable}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(usable):
        for b in usable[:i]:
            if a[1].strip() == b[1].strip() and _km(a, b) <= max_km + 1e-6:
                low, high = sorted((root(a[0]), root(b[0])))
                group[high] = low
    members = {}
    for r in usable:
        members.setdefault(root(r[0]), []).append(r)
    return {(r[0], g, r[1].strip(), len(found)) for g, found in members.items() if len(found) > 1 for r in found}


@pytest.mark.parametrize(("max_km", "spread"), [(5, 0.5), (300, 60), (0, 0.0001), (25_000, 90)])
def test_groups_equal_those_of_all_pairs(spark, max_km, spread):
    draw = random.Random(max_km)
    rows = []
    for i in range(600):
        lat, long = draw.choice([(89.9, 0), (-89.9, 100), (10, 179.95), (0, 0), (45, 7)])
        lat, long = lat + draw.uniform(-spread, spread), (long + draw.uniform(-spread, spread) + 540) % 360 - 180
        rows.append((i, draw.choice(["L6", " L6\t", "H5", "h5"]), round(lat, 4), round(long, 4)))
    rows += [(1000, "L6", None, 5.0), (1001, "", 45.0, 7.0), (1002, "L6", 0.0, 0.0), (1003, "L6", 0.0, 0.0), (1004, "H5", 45.0, 180.0), (1005, "H5", 45.0, -180.0)]
    assert set(map(tuple, paired_landings(spark.createDataFrame(rows, SCHEMA), max_km).collect())) == _expected(rows, max_km)


def test_two_crowded_places_just_too_far_apart(spark):
    # All pairs would be 9 million; the gap between the places decides.
    draw = random.Random(1)
    west = [(i, "L6", 10 + draw.uniform(0, 0.02), 20 - abs(draw.gauss(0, 0.005))) for i in range(3000)]
    gap = math.degrees(5.01 / 6371 / math.cos(math.radians(10.02)))
    east = [(i + 3000, "L6", 10 + draw.uniform(0, 0.02), 20 + gap + abs(draw.gauss(0, 0.005))) for i in range(3000)]
    found = paired_landings(spark.createDataFrame(west + east, SCHEMA)).groupBy("group_id", "n_members").count().collect()
    assert {tuple(row) for row in found} == {(0, 3000, 3000), (3000, 3000, 3000)}


def test_no_landings(spark):
    assert paired_landings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_points_of_settled_cells_are_not_read_again(spark, monkeypatch):
    plans = []

    def boxes(points, edge):
        plans.append(points._jdf.queryExecution().optimizedPlan().toString())
        return _boxes(points, edge)

    _boxes = nearby._boxes
    monkeypatch.setattr(nearby, "_boxes", boxes)
    rows = [(i, "L6", x, 0.1, 0.1) for i, x in enumerate([0.0, 0.5, 1.2, 1.6, 90.2, 90.3])]
    cells, links = nearby.nearby_cells(spark.createDataFrame(rows, "id long, kind string, x double, y double, z double"), 1.0)
    assert {tuple(row) for row in links.distinct().collect()} == {(0, 2)}
    assert {row.id: row.top for row in cells.collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}
    assert len(plans) > 1 and not any("Join" in plan for plan in plans)
