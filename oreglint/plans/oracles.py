"""DuckDB statements that state what the jobs return.

They read the landed tables as views named after the tables and serve as an
independent check of the Spark jobs; each lives beside its job's module.
"""

from __future__ import annotations

from oreglint.plans import (features_sql, incremental_sql, pipelines_sql, prices_sql, signals_sql,
                            texts_sql, universe_sql)

_MODULES = (texts_sql, prices_sql, signals_sql, universe_sql, incremental_sql, pipelines_sql,
            features_sql)


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    out: dict[str, str] = {}
    for module in _MODULES:
        out.update(module.STATEMENTS)
    return out
