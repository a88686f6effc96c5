"""Reference SQL texts kept beside the operators.

Each `<name>.sql` file states in plain DuckDB-compatible SQL what the Spark
operator of the same name returns, over the raw tables registered as views
under their own names. The tests run both and compare the rows. Parameters
are written `${name}` and filled from the operator's own defaults.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_HERE = Path(__file__).parent


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str, **params: object) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return Template(text).substitute({k: "" if v is None else str(v) for k, v in params.items()})
