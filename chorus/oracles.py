"""Index of the DuckDB SQL kept beside each operator module as an independent statement of its result.

Each statement runs over the stored tables registered as DuckDB views
under their own names and states the rows a Spark report must return.
"""

from __future__ import annotations

from chorus.operators import activity_sql, ecology_sql, environment_sql, network_sql, species_sql

_MODULES = (species_sql, activity_sql, environment_sql, network_sql, ecology_sql)


def oracle_queries() -> dict[str, str]:
    """Report name -> DuckDB SQL, from every ``*_SQL`` constant."""
    out: dict[str, str] = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                out[name[: -len("_SQL")].lower()] = value
    return out
