"""Prepares a corpus for language-model training: from documents to packed token sequences.

Each stage takes (spark, docs, tables_dir), works on all that the stage before it kept, and returns
the documents it keeps, with the columns they came with. The last one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import find_leaks
from ridelake.llm.language import UNDETERMINED, fit_language_model, identify_language
from ridelake.llm.near_duplicates import near_duplicate_groups
from ridelake.llm.packing import END_OF_DOCUMENT, cut_pieces, pack, token_ids
from ridelake.llm.secret_scan import redact, scan_versions
from ridelake.workspace import materialize, scratch_path

#: Rows that a Python worker gets at once. Texts may be long, and each executor has several workers.
BATCH_ROWS = 250


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def keep_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents with letters, as the others are in no language."""
    _in_small_batches(spark)
    model = fit_language_model(docs)
    if not model.languages:  # without labels no language can be told, but letters can
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identify_language("text", model)["lang"] != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id.

    Rows that share an id but not the text are documents of their own. Rows without an id all stay.
    """
    _in_small_batches(spark)
    rows = _number_texts(docs.where("doc_id is not null"))
    groups = near_duplicate_groups(rows.select(F.col("text_id").alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("text_id")).distinct()
    identified = rows.join(kept, "text_id", "left_semi").dropDuplicates(["text_id"])
    return identified.select(docs.columns).unionByName(docs.where("doc_id is null"))


def _number_texts(docs: DataFrame) -> DataFrame:
    """Adds ``text_id``: the doc_id, or a number above 2**62 for each further text of the same doc_id."""
    content = F.xxhash64("text")
    ids = docs.groupBy("doc_id").agg(F.min(content).alias("first"), F.max(content).alias("last"))
    shared = materialize(ids.where("first != last").select("doc_id", F.col("first").alias("first_text")))
    own = F.col("doc_id").cast("long")
    if shared.isEmpty():
        return docs.withColumn("text_id", own)
    further = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    numbered = docs.join(shared, "doc_id", "left").withColumn("text_id", F.when(F.col("first_text") != content, further).otherwise(own))
    return materialize(numbered.drop("first_text"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that contain no benchmark item."""
    _in_small_batches(spark)
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.where(F.size(find_leaks("text", items)) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps all documents, with their secrets blanked out."""
    scanned = scan_versions(docs, scratch_path(spark, "secret-ledger"))
    clean = scanned.withColumn("text", redact("text", "secrets"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    _in_small_batches(spark)
    tokenised = docs.select("doc_id", token_ids("text", END_OF_DOCUMENT).alias("ids"))
    return pack(cut_pieces(tokenised))


STAGES = [
    ("language", keep_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each to the written result of the one before."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
