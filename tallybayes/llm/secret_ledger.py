"""Secret scanning of many versions of many files, each text once per rule version.

A version's text is addressed by its content (SHA-256). The ledger is a folder of Parquet
tables, one per scan, with a row for each text that was scanned: the rules it was scanned by
and what they found. A scan reads only texts for which the ledger lacks a rule at its present
version, and writes its rows all at once, so a stopped scan leaves nothing half done.
Findings are then joined to every path that ever held the text.

Everything is built from Spark's own functions. Spark's regular expressions return matches
without their places; these follow from the lengths of the matches and of the gaps between.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybayes.sources.storage import exists, materialize, write_stage


@dataclass(frozen=True)
class Rule:
    """A match counts if its `group` has at least `least` characters. Raise `version` with any
    change, and texts are scanned again by this rule alone."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:(?!PRIVATE KEY-----)[A-Z]++ )*+PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++"),
    Rule("host_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

LEDGER = (
    "blob string, scanned array<string>, "
    "findings array<struct<start: bigint, rank: int, kind: string, rule: string, end: bigint>>"
)


def blob(text: str) -> Column:
    """The content address of a text; a null text is an empty one."""
    return F.sha2(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"), 256)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All rows that finished scans have written."""
    if not exists(spark, folder):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(f"{folder}/scan-{'?' * 12}")


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of (blob, due, text), each text scanned by the rules named in `due`."""
    lengths = lambda found: F.transform(found, lambda m: F.char_length(m).cast("long"))
    matches = []
    for rank, rule in enumerate(rules):
        pattern = F.lit(rule.pattern)
        found = F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.name).alias("rule"),
            F.arrays_zip(
                lengths(F.split("text", rule.pattern)).alias("gap"),
                lengths(F.regexp_extract_all("text", pattern, F.lit(0))).alias("size"),
                lengths(F.regexp_extract_all("text", pattern, F.lit(rule.group))).alias("value"),
            ).alias("parts"),
            F.lit(rule.least).alias("least"),
        )
        # one plain search first: most texts hold no secret
        matches.append(F.when(F.array_contains("due", rule.name) & F.col("text").rlike(rule.pattern), found))
    found = texts.select("blob", "due", F.filter(F.array(*matches), lambda m: m.isNotNull()).alias("m"))
    found = materialize(found.dropDuplicates(["blob"]), "secret-matches")
    parts = (
        found.select("blob", F.explode("m").alias("m"))
        .select("blob", "m.*")
        .select("blob", "rank", "kind", "rule", "least", F.posexplode("parts").alias("i", "p"))
    )
    so_far = Window.partitionBy("blob", "rank").orderBy("i")
    end = F.sum(F.col("p.gap") + F.coalesce("p.size", F.lit(0))).over(so_far)
    spans = (
        parts.withColumn("end", end)
        .where(F.col("p.value") >= F.col("least"))
        .groupBy("blob")
        .agg(
            F.array_sort(
                F.collect_list(F.struct((F.col("end") - F.col("p.size")).alias("start"), "rank", "kind", "rule", "end"))
            ).alias("findings")
        )
    )
    none = F.array().cast(spans.schema["findings"].dataType)
    return found.join(spans, "blob", "left").select(
        "blob", F.col("due").alias("scanned"), F.coalesce("findings", none).alias("findings")
    )


def scan_versions(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Bring the ledger in `folder` up to date with the texts of `versions` (path, text)."""
    names = F.array(*[F.lit(r.name) for r in rules])
    nothing = F.array().cast("array<string>")
    done = read_ledger(versions.sparkSession, folder).groupBy("blob")
    done = done.agg(F.flatten(F.collect_list("scanned")).alias("done"))
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text"), blob("text").alias("blob"))
    due = (
        texts.groupBy("blob")
        .agg(F.min("path").alias("carrier"))
        .join(done, "blob", "left")
        .withColumn("due", F.array_except(names, F.coalesce("done", nothing)))
        .where(F.size("due") > 0)
        .select(F.col("blob").alias("due_blob"), "carrier", "due")
    )
    due = materialize(due, "texts-to-scan")
    carried = (F.col("blob") == F.col("due_blob")) & F.col("path").eqNullSafe(F.col("carrier"))
    texts = texts.join(due, carried).select("blob", "due", "text")
    write_stage(_scan(texts, rules), f"{folder}/scan-{uuid.uuid4().hex[:12]}")


def findings(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, blob, findings) for each row of `versions`, by the present version of `rules`.

    Findings are structs with kind, start and end (code points, end exclusive), by start, then
    in the order of the rules.
    """
    names = [r.name for r in rules]
    known = read_ledger(versions.sparkSession, folder).groupBy("blob").agg(
        F.flatten(F.collect_list("findings")).alias("every")
    )
    # scans that overlap in time may both have recorded a text
    present = F.array_sort(F.array_distinct(F.filter("every", lambda f: f["rule"].isin(names))))
    # saved, so that Spark can split the join where one text has very many paths
    known = materialize(known.select("blob", present.alias("findings")), "present-findings")
    return versions.select("path", blob("text").alias("blob")).join(known, "blob").select(
        "path", "blob", "findings"
    )
