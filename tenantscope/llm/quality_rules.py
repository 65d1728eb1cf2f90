"""Quality rules over whole texts, applied cheapest rejection first.

``text_counts`` measures each text once. ``cascade`` applies rules that build on
those counts or on the text: it times every rule and counts its rejections on a
bounded sample, orders the rules by rejections per second, and leaves the costly
ones to texts that all earlier rules kept. The order never changes which texts are
kept, only the work.

Null texts count as texts without words. Repeated rows are judged each; an empty
table gives no rows. Only the text column is read.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm.staging import Stages
from tenantscope.sources.tables import read_parquet_table

SAMPLE_ROWS = 2_000
WINDOW = 8
_SPACE = r"\x20\x09-\x0D"
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Number of words inside windows of ``size`` words that occur twice or more in the text."""
    def covered(hashes: Column) -> Column:
        zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        placed = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

        def repeats(ordered: Column) -> Column:
            same = lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"]) | (x["hash"] == F.get(ordered, i + 1)["hash"])
            return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["at"]))

        return F.aggregate(_bind(placed, repeats), zero, lambda done, at: F.struct(
            (done["total"] + at + size - F.greatest(at, done["end"])).alias("total"), (at + size).alias("end")),
            lambda done: done["total"])

    def of_words(words: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                             lambda i: F.xxhash64(F.slice(words, i, size)))
        return F.when(F.size(words) <= size, 0).otherwise(_bind(hashes, lambda found: F.when(
            F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))))

    return _bind(words, of_words)


def text_counts(texts: DataFrame, text_column: str = "text", prefix: str = "") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, named with ``prefix``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), 0)
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{_SPACE}]"))
    counts = _bind(words, lambda found: F.struct(
        F.size(found).cast("bigint").alias("n_words"), repeated_words(found).cast("bigint").alias("n_repeat_words")))
    chars = F.length(text).cast("bigint")
    return texts.withColumn(f"{prefix}counts", counts).withColumns({
        f"{prefix}n_words": F.col(f"{prefix}counts.n_words"),
        f"{prefix}word_chars": F.length(F.translate(text, _SPACES, "")).cast("bigint"),
        f"{prefix}n_symbols": chars - F.length(F.translate(text, _SYMBOLS, "")),
        f"{prefix}n_dup_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        f"{prefix}n_repeat_words": F.col(f"{prefix}counts.n_repeat_words"),
    }).drop(f"{prefix}counts")


# Reasons to reject a text beyond the two basic ones, over its counts and the text.
RULES: dict[str, Column | str] = {
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 5 * size(split(text, '\n', -1))",
    "few_letters": "2 * length(regexp_replace(text, '\\\\P{L}+', '')) < word_chars",
}


def rule_order(sample: DataFrame, rules: dict[str, Column | str]) -> list[str]:
    """Rule names by rejections per second on the sample, most first."""
    gains = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(_column(rule))).first()[0]
        gains[name] = (rejected + 0.5) / (time.perf_counter() - began)
    return sorted(gains, key=gains.get, reverse=True)


def _column(rule: Column | str) -> Column:
    return F.coalesce(F.expr(rule) if isinstance(rule, str) else rule, F.lit(False))


def cascade(rules: dict[str, Column | str], order: Sequence[str]) -> Column:
    """The first rule, in this order, that rejects the text; null if none does."""
    first, *rest = order
    column = F.when(_column(rules[first]), first)
    for name in rest:
        column = column.when(_column(rules[name]), name)
    return column


def judged_texts(spark: SparkSession, texts: DataFrame, text_column: str = "text",
                 rules: dict[str, Column | str] = RULES) -> DataFrame:
    """``texts`` as (row, text) with their counts, base_failed and the first rule that rejected them.

    ``row`` is a struct of all columns of ``texts``, so that none can clash with the counts.
    """
    packed = texts.select(F.struct(*texts.columns).alias("row"), F.coalesce(text_column, F.lit("")).alias("text"))
    counted = text_counts(packed)
    sample = Stages(spark, "quality_rules").keep("sample", counted.drop("row").limit(SAMPLE_ROWS))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "rejected_by", F.when(~F.col("base_failed"), cascade(rules, rule_order(sample, rules))))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judged_texts(spark, read_parquet_table(spark, source_dir, "documents"))
    return judged.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"))
