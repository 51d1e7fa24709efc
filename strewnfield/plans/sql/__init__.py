"""Reference SQL (DuckDB dialect) stating what several jobs return.

``landings.sql`` parses ``landing_lines`` into the typed records with the
same rules as the Spark ingest; each ``<job>.sql`` is a statement over the
views ``landings``, ``landing_lines``, ``export_files`` and ``report_lines``.
The test suite runs these in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "landings")


def statement(name: str) -> str:
    """Full statement for job ``name`` with the ``landings`` parse in front."""
    body = sql_text(name).strip().rstrip(";")
    prefix = "WITH landings AS (\n" + sql_text("landings").strip().rstrip(";") + "\n)"
    if body[:4].upper() == "WITH":
        return prefix + ",\n" + body[4:].lstrip()
    return prefix + "\n" + body
