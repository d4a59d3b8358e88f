"""Column expressions used across the library.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from basketry.functions.columns import (
    category_of,
    customer_id_text,
    is_missing_number,
    is_positive_number,
    normalize_country,
    strip_unicode_space,
    whole_days_between,
)

__all__ = [
    "category_of",
    "customer_id_text",
    "is_missing_number",
    "is_positive_number",
    "normalize_country",
    "strip_unicode_space",
    "whole_days_between",
]
