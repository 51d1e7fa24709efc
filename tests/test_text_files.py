"""Offsets and numbers of lines in made-up files that are read in many splits."""

import os
import random

import pytest
from pyspark.sql import functions as F

from strewnfield.sources import landing


@pytest.fixture()
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "1000")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def _write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "wb") as file:
        file.write(data)


def test_one_large_export_uses_many_tasks(spark, scratch_dir, small_splits):
    rows = [f"Névé {i},{i},Valid,L6,{i}.5,Fell,1990,1.0,2.0" for i in range(2000)]
    _write(f"{scratch_dir}/file_id=12", "a.csv", "\n".join(["name,id,nametype,recclass,mass (g)", *rows]).encode())
    lines = landing.read_export_folder(spark, scratch_dir)
    assert lines.rdd.getNumPartitions() > 20
    records = landing.ingest_landings(lines)
    assert records.count() == records.select("line_id").distinct().count() == 2000
    assert records.agg(F.sum("mass_g")).first()[0] == sum(i + 0.5 for i in range(2000))
