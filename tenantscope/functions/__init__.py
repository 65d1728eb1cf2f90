"""Column expressions shared by the operators; all run inside the JVM."""

from tenantscope.functions.text import (
    build_target, capitalize_first, contains_any, first_nonempty, is_nonempty, lower_or,
)
from tenantscope.functions.time import cutoff_text, lookback_cutoff, utc_date, utc_instant
from tenantscope.functions.variant import (
    as_array, as_text, bind, count_elements, is_falsy, is_object, parse_json_text, vtext,
)

__all__ = [
    "as_array", "as_text", "bind", "build_target", "capitalize_first", "contains_any", "count_elements", "cutoff_text",
    "first_nonempty", "is_falsy", "is_nonempty", "is_object", "lookback_cutoff",
    "lower_or", "parse_json_text", "utc_date", "utc_instant", "vtext",
]
