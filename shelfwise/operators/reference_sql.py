"""Independent SQL statements of what some reports return.

Each ``<report>.sql`` file beside the modules that compute them states the report's
result in plain DuckDB SQL over the extract tables (registered as views under
their own names). Tests run them against the same files and compare results
with the Spark reports. ``$as_of``, ``$period_start`` and the other
placeholders are filled from :class:`~shelfwise.params.Params`.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from shelfwise.params import Params

HERE = Path(__file__).parent
FOLDERS = (HERE, HERE.parent / "streaming", HERE.parent / "sources")


def placeholders(p: Params) -> dict[str, str]:
    month_start = p.month_start
    return {
        "as_of": p.as_of.isoformat(),
        "years": str(p.years),
        "period_start": p.period_start.isoformat(),
        "month_start_minus_1y": month_start.replace(year=month_start.year - 1).isoformat(),
        "month_start_minus_2y": month_start.replace(year=month_start.year - 2).isoformat(),
        "as_of_minus_6m": p.months_back(6).isoformat(),
        "as_of_minus_3m": p.months_back(3).isoformat(),
        "as_of_instant": p.instant.strftime("%Y-%m-%d %H:%M:%S"),
    }


def available() -> list[str]:
    return sorted(f.stem for folder in FOLDERS for f in folder.glob("*.sql"))


def reference_sql(name: str, p: Params | None = None) -> str:
    path = next(folder / f"{name}.sql" for folder in FOLDERS if (folder / f"{name}.sql").exists())
    text = path.read_text()
    return Template(text).substitute(placeholders(p or Params()))
