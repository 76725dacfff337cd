"""Reference SQL for DuckDB, kept beside the operators it states.

The statements live in ``tarifa.operators.reference_sql`` as top-level
constants named for the result they compute; they read the raw tables as
views named ``policies``, ``claims``, ``scenarios``, ``coefficients`` and
``quotes``. Tests compare the Spark results with them.
"""

from __future__ import annotations

from tarifa.operators.reference_sql import reference_queries


def oracle_queries() -> dict[str, str]:
    """{result name: SQL text} for every reference statement."""
    return reference_queries()
