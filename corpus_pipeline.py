"""Clean a document table for language-model training and pack it into sequences.

Each stage takes the session, the documents that its predecessor kept and the folder of input
tables. All but the last return the columns of the documents. ``run`` stores every stage's result
as Parquet in the shared checkpoint folder and hands the stored rows to the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import language, lines, pii, queries, simhash
from shoplake.llm.common import id_remainder
from shoplake.sources.tables import read_table
from shoplake.sources.workspace import run_dir


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows with new texts as rows of ``docs``: carried columns unpacked, lengths counted anew."""
    along = ["carried.*"] if _others(docs) else []
    return changed.select("doc_id", "text", F.char_length("text").cast("long").alias("n_chars"), *along).select(docs.columns)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] | None = None, least_score: float = 0.5
) -> DataFrame:
    """Keep documents told to be in one of ``languages`` (any that is labelled, by default) with ``least_score`` or more.

    Languages are learned from the documents' own labels. Without any label, all documents stay.
    """
    samples = language.labelled_sample(docs.where(id_remainder(F.col("doc_id"), 4) != 2), rows_per_language=400)
    if not samples:
        return docs
    told = language.language_of(spark, samples)(F.coalesce("text", F.lit("")))
    return docs.withColumn("_told", told).where(F.col("_told.lang_pred").isin(*(languages or samples)) & (F.col("_told.score") >= least_score)).drop("_told")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that ten or more documents share out of every document."""
    return _like(lines.drop_shared_lines(docs, min_documents=10, min_length=1, carry=_others(docs)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id, if any has one.

    Ids may be missing or shared by different texts, so a digest of the text tells documents apart.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), digest.alias("digest"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    kept = groups.select(F.col("component_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row")).dropDuplicates(["key"])
    return rows.join(kept, "key", "left_semi").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    found = pii.find_personal_data(docs, carry=_others(docs))
    return _like(found.withColumn("text", pii.redact(F.col("text"), F.col("spans"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the pieces into sequences of at most 1024 tokens."""
    return queries.pack_texts(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
