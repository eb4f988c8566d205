"""Pollutant codes and names, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monitoring parameter codes of the three pollutants and the names the jobs use.
POLLUTANT_CODES = {"44201": "ozone", "88101": "pm25", "42602": "no2"}
POLLUTANT_NAMES = {name: code for code, name in POLLUTANT_CODES.items()}

# Years covered by the monitoring series, inclusive.
FIRST_YEAR = 1990
LAST_YEAR = 2015


def pollutant_from_code(code: Column) -> Column:
    """Pollutant name for a parameter code, null for an unknown code."""
    expr = F.lit(None).cast("string")
    for c, name in POLLUTANT_CODES.items():
        expr = F.when(code == F.lit(c), F.lit(name)).otherwise(expr)
    return expr


def code_from_pollutant(name: Column) -> Column:
    """Parameter code for a pollutant name, null for an unknown name."""
    expr = F.lit(None).cast("string")
    for c, n in POLLUTANT_CODES.items():
        expr = F.when(name == F.lit(n), F.lit(c)).otherwise(expr)
    return expr


def check_request(pollutant: str, year: int) -> str:
    """Validate a pollutant-year request and return the file's parameter code.

    Raises ``ValueError`` for a pollutant other than the three known ones or a
    year outside the monitoring series.
    """
    if pollutant not in POLLUTANT_NAMES:
        raise ValueError(f"unknown pollutant {pollutant!r}; expected one of {sorted(POLLUTANT_NAMES)}")
    if not isinstance(year, int) or not FIRST_YEAR <= year <= LAST_YEAR:
        raise ValueError(f"year {year!r} is outside {FIRST_YEAR}-{LAST_YEAR}")
    return POLLUTANT_NAMES[pollutant]
