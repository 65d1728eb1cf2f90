"""String expressions with the truthiness rules scan payloads are read with."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_nonempty(col: Column) -> Column:
    """True when ``col`` is neither NULL nor the empty string."""
    return F.coalesce(col != F.lit(""), F.lit(False))


def first_nonempty(*cols: Column) -> Column:
    """``a ?? b ?? c``: the first operand that is neither NULL nor ``""``.

    The last operand is returned as it is, so ``NULL ?? ""`` is ``""``.
    """
    result = cols[-1]
    for col in reversed(cols[:-1]):
        result = F.when(is_nonempty(col), col).otherwise(result)
    return result


def lower_or(col: Column, default: str = "unknown") -> Column:
    """Lower-case ``col``; only NULL takes ``default`` (``""`` stays ``""``)."""
    return F.coalesce(F.lower(col), F.lit(default))


def capitalize_first(col: Column) -> Column:
    """First character upper case, the rest lower case (``KQLDatabase`` -> ``Kqldatabase``).

    Unlike ``initcap`` this does not work per word.
    """
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def build_target(server: Column, database: Column, endpoint: Column) -> Column:
    """``Server: s | Database: d | Endpoint: e``; empty parts are left out, NULL if none."""
    parts = [
        F.when(is_nonempty(server), F.concat(F.lit("Server: "), server)),
        F.when(is_nonempty(database), F.concat(F.lit("Database: "), database)),
        F.when(is_nonempty(endpoint), F.concat(F.lit("Endpoint: "), endpoint)),
    ]
    return F.nullif(F.concat_ws(" | ", *parts), F.lit(""))


def contains_any(col: Column, keywords: Iterable[str]) -> Column:
    """Case-insensitive substring test against any of ``keywords``; NULL never matches."""
    lowered = F.lower(col)
    test = F.lit(False)
    for keyword in keywords:
        test = test | lowered.contains(keyword.lower())
    return F.coalesce(test, F.lit(False))
