"""Column expressions shared by the operators: parsing, calendar, scope, rounding."""

from stationflow.functions.calendar import days_in_month, days_in_year, season
from stationflow.functions.parsing import country_code, parse_date_text, parse_int_text
from stationflow.functions.rounding import round_half_away
from stationflow.functions.scope import in_scope, prefix_match

__all__ = [
    "country_code",
    "days_in_month",
    "days_in_year",
    "in_scope",
    "parse_date_text",
    "parse_int_text",
    "prefix_match",
    "round_half_away",
    "season",
]
