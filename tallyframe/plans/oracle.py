"""Access to the expected-result SQL kept beside each report.

Each ``.sql`` file states, in plain DuckDB SQL over the raw tables, what one
report returns. The test-suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """The text of ``name.sql`` inside ``package`` (e.g. ``tallyframe.plans.sales``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available_sql(package: str) -> dict[str, str]:
    """All expected-result SQL files of a package, by report name."""
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
