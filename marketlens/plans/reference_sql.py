"""Reference SQL (DuckDB) by report name, for the reports whose result SQL states exactly."""

from __future__ import annotations

from marketlens.operators import sql_reference as R


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL over the raw tables registered as views by name."""
    out = {}
    for const in dir(R):
        if const.endswith("_SQL") and not const.startswith("_"):
            out[const[: -len("_SQL")].lower()] = getattr(R, const)
    return out
