"""Expressions over parsed JSON held as VARIANT values.

Scan files are parsed once with ``try_parse_json``; every later step reads
fields by path. VARIANT keeps the difference between a missing key (SQL NULL)
and an explicit JSON ``null`` (a variant null), which several rules depend on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting while a plan is built that depends on it."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def repeated_keys_allowed(spark: SparkSession):
    """JSON may repeat a key; the last value counts. Spark fixes this when the columns of a plan are resolved."""
    return setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_text(col: Column) -> Column:
    """Parse JSON text; invalid text gives SQL NULL instead of an error."""
    return F.try_parse_json(col)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def is_object(value: Column) -> Column:
    """True when the variant holds a JSON object; false for NULL and other kinds.

    Casting to an empty struct succeeds only for objects and copies nothing.
    """
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def as_array(value: Column, path: str = "$") -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL when missing or not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def count_elements(array: Column) -> Column:
    """Number of elements, 0 for NULL (independent of the session's size-of-NULL setting)."""
    return F.when(array.isNotNull(), F.size(array)).otherwise(F.lit(0))


def vtext(value: Column, path: str) -> Column:
    """The value at ``path`` as text (numbers become their digits); NULL when missing."""
    return F.try_variant_get(value, path, "string")


def as_text(value: Column) -> Column:
    """A whole variant value as text."""
    return F.try_variant_get(value, "$", "string")


def is_falsy(value: Column) -> Column:
    """Whether a present JSON value is false in the payload's truthiness rules.

    ``null``, ``false``, ``0``, ``""``, ``[]`` and ``{}`` are falsy. A missing
    value (SQL NULL) is reported as NULL so callers can tell it apart.
    """
    text = F.to_json(value)
    numeric_zero = (~text.startswith('"')) & (F.try_variant_get(value, "$", "double") == F.lit(0.0))
    return F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.is_variant_null(value)
        | text.isin('""', "[]", "{}", "false")
        | F.coalesce(numeric_zero, F.lit(False))
    )
