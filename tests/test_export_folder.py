"""A folder of made-up CSV files, taken in as it grows."""

import os

from strewnfield.sources import landing
from strewnfield.streaming.landing_stream import ingest_export_folder


def test_added_files_are_taken_in_once(spark, scratch_dir):
    folder = f"{scratch_dir}/files"
    os.makedirs(f"{folder}/file_id=7")

    def add(name, text):
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)

    def run():
        found = ingest_export_folder(spark, folder, f"{scratch_dir}/records", f"{scratch_dir}/progress").collect()
        return sorted((row.byte_offset, row.name, row.n_fields) for row in found)

    add("file_id=7/a.csv", "name,id,nametype,recclass,mass (g)\nÉlan,1\n\nOak\r,2\nOak\r,2\n")
    add("empty.csv", "")
    first = [(35, "Élan", 2), (44, "Oak\r", 2), (51, "Oak\r", 2)]
    assert run() == first
    add("b.csv", "Yew,3")
    assert run() == sorted([*first, (0, "Yew", 2)]) == run()
    lines = landing.read_export_folder(spark, folder).collect()
    assert len({row.line_id for row in lines}) == len(lines) == 6
    assert {row.file_id for row in lines if row.line.startswith("Oak")} == {7}
