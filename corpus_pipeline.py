"""From raw documents to training token ids, in stages that each write a table for the next.

Every stage takes ``(spark, docs, folder)``; all but the last return the columns of
``documents``.  ``folder`` holds the tables that a stage needs besides (``benchmark``).

Stages judge rows, not ids: a document without an id is treated like any other, and rows may
share an id or repeat as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, contamination, language, personal_data, simhash
from quarry.llm.queries import vocabulary
from quarry.llm.storage import stored
from quarry.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of unlabelled documents, and drop those in which none can be told: texts without any letter.

    Where no document has a label there is nothing to compare with, and labels stay null.
    """
    profiles = language.language_profiles(docs)
    told = docs.select(F.struct("*").alias("doc"), language.find_language(F.col("text"), profiles).lang_pred.alias("found"))
    named = F.when(F.col("found") != language.UNKNOWN, F.col("found"))
    kept = told.where(named.isNotNull() if profiles else F.col("doc.text").rlike(r"\p{L}"))
    return kept.select("doc.*", named.alias("named")).withColumn("lang", F.coalesce("lang", "named")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate class: one with the least id, or with none if the whole class has none."""
    # Numbers are written with the rows, as computing them again could give others.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    classes = simhash.near_duplicate_classes(rows.select("row", "doc.text"), "row").select(F.col("id").alias("row"), "component")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = classes.join(rows.select("row", "doc.doc_id"), "row").groupBy("component").agg(first.alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items over at least a twentieth of their words."""
    # Equal structs may hold nulls, so rows without an id are found again too.
    rows = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("row"))
    found = contamination.contamination(rows.select("row", "doc.text"), read_table(spark, folder, "benchmark"), "row")
    hit = found.where(contamination.is_contaminated(F.col("n_hit"), F.col("n_words")))
    return rows.join(hit.select(F.col("id").alias("row")), "row", "left_anti").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level BPE ids of every text; ids that don't decode to their text are an error."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    # Ids pass through pandas as text: as numbers, large ones are rounded where another row has none.
    rows = docs.withColumn("row", F.struct(F.col("doc_id").cast("string").alias("doc_id"), digest.alias("digest")))
    decoded = byte_bpe.encode(rows, ranks, "row", decoded=True)
    n_bytes = F.when(F.sha2("decoded", 256) == F.col("id.digest"), F.octet_length("decoded")).otherwise(
        F.raise_error(F.concat(F.lit("token ids don't decode to the text of document "), F.coalesce("id.doc_id", F.lit("without id")))))
    return decoded.select(F.col("id.doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "ids", F.size("ids").alias("n_tokens"), n_bytes.alias("n_bytes"))


STAGES = [
    ("language", identified),
    ("near duplicates", without_near_duplicates),
    ("benchmark contamination", decontaminated),
    ("personal data", without_personal_data),
    ("token ids", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
