"""Secret scans with a ledger of what has been scanned.

Every version of a text is known by the SHA-256 of its content (its blob). The
ledger is a folder of Parquet files that says which rule versions each blob was
scanned with and what was found. A scan reads only blobs and rule versions that the
ledger lacks, however many paths carry a blob, appends its findings, and joins all
findings back to every path.

Spans count code points, with exclusive ends. A rule's matches are its leftmost,
non-overlapping ones. Null texts count as empty, and empty texts have no findings.
Repeated rows and paths get the findings of their text each. Only the named columns
are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm.staging import Stages
from tenantscope.sources.tables import read_parquet_table

REPLACEMENT = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``value`` group is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

_FOUND = "array<struct<kind: string, version: int, start: int, end: int>>"
_LEDGER = f"blob binary, scanned array<string>, found {_FOUND}"


def rule_spans(text: Column, rule: Rule) -> Column:
    """The rule's findings in ``text``: running lengths of the pieces between its matches give their places."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("piece"), F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.value).alias("value"))
    none = F.array().cast(_FOUND)

    def step(done: Column, part: Column) -> Column:
        start = done["place"] + F.length(part["piece"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                        start.alias("start"), end.alias("end"))
        kept = F.length(part["value"]) >= max(rule.least, 1)
        return F.struct(end.alias("place"),
                        F.when(kept, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("place"), none.alias("found")), step, lambda done: done["found"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """The ledger's rows, or None before the first scan."""
    try:
        return spark.read.schema(_LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_unseen(spark: SparkSession, texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan the blobs of ``texts`` (blob, text) for the rule versions that the ledger lacks, and append the findings."""
    every = F.array(*[F.lit(rule.key) for rule in rules])
    blobs = texts.groupBy("blob").agg(F.first("text").alias("text"))
    known = read_ledger(spark, ledger)
    if known is None:
        blobs = blobs.withColumn("scanned", every)
    else:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").select(
            "blob", "text", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))).alias("scanned"),
        ).where(F.size("scanned") > 0)
    found = F.concat(*[F.when(F.array_contains("scanned", rule.key), rule_spans(F.col("text"), rule)).otherwise(
        F.array().cast(_FOUND)) for rule in rules])
    blobs.select("blob", "scanned", found.alias("found")).write.mode("append").parquet(ledger)


def find_secrets(spark: SparkSession, versions: DataFrame, ledger: str, path_columns: Sequence[str] = ("doc_id",),
                 text_column: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per row of ``versions``: its path columns and ``found``, by start and then in the order of the rules."""
    blob = F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256))
    texts = versions.select(*[F.col(name).alias(f"path_{k}") for k, name in enumerate(path_columns)],
                            blob.alias("blob"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    scan_unseen(spark, texts.select("blob", "text"), ledger, rules)

    current = F.array(*[F.lit(rule.key) for rule in rules])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    wanted = lambda x: F.array_contains(current, F.concat_ws("@", x["kind"], x["version"]))
    findings = read_ledger(spark, ledger).where(F.size("found") > 0).select(
        "blob", F.filter("found", wanted).alias("found")).groupBy("blob").agg(
        # Two scans of a blob at once may both have reported a finding.
        F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
    placed = F.transform("found", lambda x: F.struct(
        x["start"].alias("start"), F.array_position(kinds, x["kind"]).alias("rank"), x["end"].alias("end"),
        x["kind"].alias("kind")))
    # A table of its own, so that adaptive execution can split the paths of a blob with many copies.
    findings = Stages(spark, "secret_findings").keep("findings", findings.select(
        "blob", F.sort_array(placed).alias("found")))
    return texts.drop("text").join(findings, "blob", "left").select(
        *[F.col(f"path_{k}").alias(name) for k, name in enumerate(path_columns)],
        F.coalesce("found", F.array().cast(findings.schema["found"].dataType)).alias("found"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact_secrets(spark: SparkSession, texts: DataFrame, ledger: str, id_column: str = "doc_id",
                   text_column: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The same rows and columns with a marker in place of every secret; ids must be unique."""
    free = "_" * (1 + max(map(len, texts.columns)))  # no other column begins so
    owner, spans = f"{free}id", f"{free}spans"
    found = find_secrets(spark, texts, ledger, (id_column,), text_column, rules).where(F.size("found") > 0)
    found = found.select(F.col(id_column).alias(owner), F.col("found").alias(spans))
    text = F.col(text_column)

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["place"] + 1, F.greatest(span["start"] - done["place"], F.lit(0)))
        marker = F.when(span["start"] >= done["place"], REPLACEMENT).otherwise("")
        return F.struct(F.greatest(done["place"], span["end"]).alias("place"),
                        F.concat(done["text"], before, marker).alias("text"))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("place"), F.lit("").alias("text")), step,
                        lambda done: F.concat(done["text"], F.substring(text, done["place"] + 1, F.length(text))))
    joined = texts.join(found, texts[id_column] == found[owner], "left")
    return joined.withColumn(text_column, F.when(F.col(spans).isNull(), text).otherwise(clean)).select(*texts.columns)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger."""
    ledger = f"{Stages(spark, 'secret_ledger').folder}/ledger"
    found = find_secrets(spark, read_parquet_table(spark, source_dir, "documents"), ledger)
    kinds = [rule.kind for rule in BASE_RULES]
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, kinds),
        F.sha2(span_text(F.filter("found", lambda x: x["kind"].isin(kinds))), 256).alias("base_sha256"),
        span_text(F.col("found")).alias("spans"))
