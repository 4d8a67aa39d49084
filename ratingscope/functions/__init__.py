"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from ratingscope.functions.predicates import DEFAULT_TRUST, TrustRule, is_number, trust_rule, usable_stars
from ratingscope.functions.text import (
    always_quoted,
    csv_field,
    float32_text,
    iso_day,
    year_of,
)

__all__ = [
    "DEFAULT_TRUST", "TrustRule", "always_quoted", "csv_field", "float32_text", "iso_day", "is_number",
    "trust_rule", "usable_stars", "year_of",
]
