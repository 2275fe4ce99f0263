"""Pieces shared by the reference SQL of the plans (DuckDB dialect)."""

from basketlab.functions.text import WHITESPACE

# trim() argument holding every white-space character the jobs strip.
WS = "'" + WHITESPACE + "'"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


BAND = ("CASE WHEN days_since_prior_order <= 7 THEN 'YGAFIM' "
        "WHEN days_since_prior_order BETWEEN 10 AND 19 THEN 'BCB' "
        "WHEN days_since_prior_order >= 20 THEN 'SO' END")
