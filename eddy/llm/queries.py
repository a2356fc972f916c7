"""The operators applied to the tables of a folder, with the settings used in production.

Every function takes ``(spark, folder)`` and returns one row per document, vector
or finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import (decontaminate, language_id, language_model, license_scan, merkle, minhash_dedup, packing, quality,
                      repeated_passages, secret_scan, token_files, tokens, vector_dedup, whitening)
from eddy.llm.tables import documents, id_remainder
from eddy.session import new_run_folder
from eddy.tables import table

GOOD_FROM = 0.3  # quality score from which a document counts as good


def license_wording(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licence templates in every document."""
    return license_scan.licenses(documents(spark, folder)).drop("templates")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and all positions."""
    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.secrets(documents(spark, folder)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that state one."""
    docs = documents(spark, folder)
    model = language_id.fit_languages(docs, id_remainder("doc_id", 4) != 2)
    return language_id.languages(docs, model).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, folder), tokens.tokenizer_file("byte_bpe_50k.json"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized into wavelet matrix files and read back from them."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, tokens.tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark.read.parquet(path))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    model = quality.fit_quality(docs, table(spark, folder, "labels"), id_remainder("doc_id", 5) != 0)
    return quality.quality_scores(docs, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal vectors with the same label."""
    return vector_dedup.similar_vectors(table(spark, folder, "embeddings"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by 85 hundredths."""
    return minhash_dedup.near_duplicates(documents(spark, folder), percent=85)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their places."""
    return decontaminate.benchmark_leaks(documents(spark, folder), table(spark, folder, "benchmark"))


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 35 words that occur elsewhere too."""
    return repeated_passages.without_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector along the four main components of all distinct vectors, each at variance one."""
    return whitening.whitened_vectors(table(spark, folder, "embeddings"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model of four fifths of them."""
    docs = documents(spark, folder).select("doc_id", (id_remainder("doc_id", 5) == 1).alias("held_out"), "text")
    return language_model.log_probabilities(docs, language_model.fit_language_model(docs, ~F.col("held_out")))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of the documents by language, and whether each row's proof still leads to its root.

    A third of the rows is read back with the capitals A-Z of the text in lower case, as a damaged copy
    would be; their proofs fail if that changes the text.
    """
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    damaged = F.when(id_remainder("doc_id", 3) == 0, F.translate("text", capitals, small)).otherwise(F.col("text"))

    def leaf(text):
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    leaves = documents(spark, folder).select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), leaf(damaged).alias("read"))
    return merkle.with_proofs(leaves, "lang", "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        merkle.folded(F.col("read"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
