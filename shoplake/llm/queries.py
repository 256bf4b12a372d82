"""The corpus operators applied to a folder of tables.

Every function takes a session and a folder holding ``documents`` or ``embeddings`` (and
``labels``) as Parquet, and returns its operator's full result with texts and ids reduced to
counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import bytepairs, language, lines, neighbours, packing, pii, quality, sentencepieces, simhash, topk, toxicity, vectors
from shoplake.llm.common import id_remainder
from shoplake.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the base kinds' spans."""
    found = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    spans = F.col("spans")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(of(*pii.BASE_KINDS)), 256).alias("base_sha256"), joined(spans).alias("spans"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents' own labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    found = language.identify_language(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once lines that ten or more documents share are dropped."""
    left = lines.drop_shared_lines(read_table(spark, sf_dir, "documents"), min_documents=10, min_length=1)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash of four-word shingles, at most four bits apart."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 1024 tokens."""
    return pack_texts(read_table(spark, sf_dir, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Token pieces of ``docs`` with their checksums, packed into sequences of at most 1024 tokens."""
    pieces = packing.token_pieces(docs, _tokenizer("byte_bpe_50k.tiktoken"), length=1024)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces, length=1024)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-pair ids of every document, and the text that they decode to, as digests."""
    ranks = packing.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = bytepairs.encode_texts(read_table(spark, sf_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bytepairs.decode_ids(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def piece_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, begin and end included, and their decoded text, as digests."""
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = sentencepieces.encode_pieces(read_table(spark, sf_dir, "documents"), model)
    decoded = sentencepieces.decode_pieces(spark, F.col("ids"), model)
    count = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return encoded.select("doc_id", count, F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five rows with the highest integer inner product for every fiftieth embedding."""
    table = read_table(spark, sf_dir, "embeddings").where(vectors.usable(F.col("embedding")))
    whole = table.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk.top_inner_products(whole, whole.where(F.col("vec_id") % 50 == 0), k=5)


def _labelled(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").select("doc_id", F.col(column).alias("label"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of the ids."""
    docs, held_out = read_table(spark, sf_dir, "documents"), id_remainder(F.col("doc_id"), 5) == 0
    known = _labelled(spark, sf_dir, "quality").where(~held_out)
    scored = quality.score_quality(docs, docs, known, metadata=["n_chars"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs, held_out = read_table(spark, sf_dir, "documents"), id_remainder(F.col("doc_id"), 3) == 1
    known = _labelled(spark, sf_dir, "toxic").where(~held_out)
    scored = toxicity.score_toxicity(docs, docs, known)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of one label, linked from cosine 0.93 on."""
    return neighbours.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"), least=0.93)
