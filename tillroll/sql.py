"""Reference SQL kept beside the operators.

Some operators ship a plain SQL statement (DuckDB dialect) that states the
same result over the star schema tables registered under their own names.
The test suite runs both and compares them row for row.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("tillroll.operators", "tillroll.plans", "tillroll.streaming")


def reference_sql(name: str) -> str | None:
    """Text of ``<name>.sql`` from the package, or None when there is none."""
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    return None


def reference_sql_names() -> list[str]:
    """Names of every operator that ships reference SQL."""
    names: list[str] = []
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                names.append(f.name[: -len(".sql")])
    return sorted(names)
