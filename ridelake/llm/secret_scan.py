"""Secret scan of every historical version of a text, through a ledger of scanned contents.

Each version is addressed by the hash of its content. Only contents that the ledger lacks for the
current version of the rules are scanned, once each however many paths or versions hold them, and
the ledger's findings are joined back to every path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.workspace import scratch_path

#: Kind, pattern, the group whose length counts, and its least length. A match that is too short is dropped.
RULES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Goes up with every change of RULES, so that all contents are scanned again.
RULES_VERSION = 1
SPAN = "struct<start: bigint, rule: int, end: bigint, kind: string>"
REDACTED = "[SECRET]"


def find_secrets(contents: DataFrame) -> DataFrame:
    """(blob, secrets) for each row of (blob, text) with distinct blobs; most have no secret.

    Spans count code points, with the end exclusive. They are sorted by start, then by rule.
    """

    def matches(number: int, kind: str, pattern: str, group: int, least: int) -> Column:
        # What lies between the matches has one part more than there are matches.
        skipped = F.transform(F.split("text", F.lit(pattern), -1), F.length)
        length, counted = (F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(g)), F.length) for g in (0, group))
        return F.when(
            F.col("text").rlike(pattern),
            F.struct(F.lit(number).alias("rule"), F.lit(kind).alias("kind"), F.lit(least).alias("least"),
                     F.arrays_zip(skipped.alias("skipped"), length.alias("length"), counted.alias("counted")).alias("matches")),
        )

    found = F.filter(F.array(*[matches(i, *rule) for i, rule in enumerate(RULES)]), lambda f: f.isNotNull())
    by_rule = contents.select("blob", F.explode_outer(found).alias("found"))
    each = by_rule.select("blob", "found.rule", "found.kind", "found.least", F.posexplode_outer("found.matches").alias("at", "match"))
    so_far = Window.partitionBy("blob", "rule").orderBy("at")
    end = F.sum(F.col("match.skipped") + F.coalesce("match.length", F.lit(0))).over(so_far)
    span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "rule", "end", "kind")
    return each.withColumn("end", end).groupBy("blob").agg(
        F.array_sort(F.collect_list(F.when(F.col("match.counted") >= F.col("least"), span))).alias("secrets")
    )


def scan_versions(versions: DataFrame, ledger: str, rules_version: int = RULES_VERSION) -> DataFrame:
    """All rows of ``versions`` with ``secrets``, the spans found in their ``text`` in order.

    ``ledger`` is a folder that keeps one row per content and version of the rules; it is created
    if absent, and contents that it has are not scanned again. A null text is treated as empty.
    Repeated rows stay; a column named secrets is replaced.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    blob = F.sha2(text, 256)
    schema = f"blob string, rules int, secrets array<{SPAN}>"
    spark.sql(f"select '' blob, 0 rules, cast(array() as array<{SPAN}>) secrets where false").write.mode("ignore").parquet(ledger)
    known = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == rules_version)
    unseen = (
        versions.select(blob.alias("blob"), text.alias("text")).join(known.select("blob"), "blob", "left_anti")
        .groupBy("blob").agg(F.first("text").alias("text"))
    )
    find_secrets(unseen).select("blob", F.lit(rules_version).alias("rules"), "secrets").write.mode("append").parquet(ledger)

    findings = spark.read.schema(schema).parquet(ledger).where((F.col("rules") == rules_version) & (F.size("secrets") > 0))
    own = [c for c in versions.columns if c.lower() != "secrets"]
    row = versions.select(F.struct(*own).alias("row"), blob.alias("blob"))
    return row.join(findings.select("blob", "secrets"), "blob", "left").select(
        "row.*", F.coalesce("secrets", F.array().cast(f"array<{SPAN}>")).alias("secrets")
    )


def redact(text: Column | str, secrets: Column | str) -> Column:
    """The text with REDACTED in place of each span; spans that overlap or touch give one."""
    text = F.col(text) if isinstance(text, str) else text

    def add(done: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - done["upto"], F.lit(0)).cast("int")
        kept = F.substring(text, (done["upto"] + 1).cast("int"), gap)
        mark = F.when((gap > 0) | (done["upto"] == 0), F.lit(REDACTED)).otherwise("")
        return F.struct(F.concat(done["text"], kept, mark).alias("text"), F.greatest(done["upto"], span["end"]).alias("upto"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto"))
    rest = F.aggregate(secrets, start, add, lambda done: F.concat(done["text"], F.substring(text, (done["upto"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(secrets) > 0, rest).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans, and a hash of them for comparison."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = scan_versions(documents, scratch_path(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in RULES]
    return found.select("doc_id", *counts, F.sha2(_listed("secrets"), 256).alias("base_sha256"), _listed("secrets").alias("spans"))
