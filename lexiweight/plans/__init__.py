"""Jobs and queries over a table folder or a folder of text files.

Several queries ship a DuckDB statement beside their code
(``<query>.sql``): an independent statement of what the query returns,
used by the tests to check the Spark plan.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("lexiweight.plans", "lexiweight.streaming")


def expected_sql(name: str) -> str:
    """The DuckDB statement shipped for query ``name``."""
    for package in SQL_PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text()
    raise KeyError(name)


def expected_sql_names() -> list[str]:
    names = []
    for package in SQL_PACKAGES:
        names += [p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
