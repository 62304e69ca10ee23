"""Column -> Column helpers: parsing, normalisation and market formulas.

Every helper returns a Catalyst expression, so it runs inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""
from wattlake.functions.parsing import (
    normalize_zone,
    number_status,
    parse_number,
    parse_utc_timestamp,
    trim_space,
)

__all__ = [
    
    "normalize_zone", "number_status", "parse_number",
    "parse_utc_timestamp", "trim_space",
]
