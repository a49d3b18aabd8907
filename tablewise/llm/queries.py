"""Jobs over the corpus tables, each a function of the session and the folder
that holds the tables.  They apply an operator to a whole table and return its
result in a compact, comparable form."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.joins import join_few
from tablewise.functions.storage import stored
from tablewise.llm import bpe, decontaminate, jaccard, licenses, lines, personal, quality, repeats, shards, toxicity, vectors
from tablewise.plans.common import read_table

#: Probability from which a document counts as toxic.
TOXIC = 0.3


def _digest(values: Column, separator: str) -> Column:
    """SHA-256 of an array's elements, joined."""
    return F.sha2(F.array_join(values, separator), 256)


def word_vocabulary(folder: str | None = None) -> str:
    """The content of the lower-casing word vocabulary in ``folder``, by
    default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = decontaminate.mark_benchmark_passages(docs, read_table(spark, tables, "benchmark"))
    n_hit = decontaminate.hit_words("hits")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        _digest("items", ",").alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of
    the text decoded from them."""
    vocabulary = word_vocabulary()
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, vocabulary).drop("text")
    return bpe.decode(coded, vocabulary).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), _digest("ids", " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 16 shards of equal size in bytes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return shards.deal_by_bytes(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 50 words and
    more that an earlier document holds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return repeats.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text figures of every document, and whether it is worth keeping."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    rules = quality.writing_rules()
    order = quality.order_rules(quality.with_text_figures(quality.sampled(docs)), rules)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rules = {"base": F.col("base_failed"), **rules}
    judged = quality.reject_by_cascade(quality.with_text_figures(docs).withColumn("base_failed", failed), rules, ["base", *order])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         F.col("rejected_by").isNull().alias("kept"))


def is_held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of all documents, whose labels no model may see."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is toxic, learned from labels outside the
    held-out quarter."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").where(~is_held_out())
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def license_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names or puts itself under."""
    found = licenses.find_licenses(read_table(spark, tables, "documents").select("doc_id", "text"))
    starts, named = F.col("phrases.start"), F.col("phrases.label")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    covered = F.coalesce(F.array_max("notices.covered"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"), F.array_max(starts).cast("bigint").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, F.col("notices.label"))).alias("labels"),
        F.least(F.greatest(covered, F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)), F.lit(1.0)).alias("score"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that an earlier one, or an earlier
    place in the same, already holds in the same or nearly the same words."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    found = personal.find_personal_data(read_table(spark, tables, "documents").select("doc_id", "text"))
    forms = personal.KINDS[:-1]
    return found.select("doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in forms],
                        F.sha2(personal.span_list(*forms), 256).alias("base_sha256"),
                        personal.span_list(*personal.KINDS).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest id."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return jaccard.near_duplicates(docs).withColumnRenamed("component", "component_id")


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as sixteen bytes, with what the code loses of it and of
    all embeddings with its label."""
    whole = read_table(spark, tables, "embeddings").where(vectors.is_whole(F.col("embedding")))
    books = vectors.fit_codebooks(whole)
    numbers = ",".join(str(x) for book in books for x in book.ravel())
    label = {"labelled": F.col("label").isNotNull(), "label": F.coalesce("label", F.lit(0))}
    coded = stored(vectors.encode(whole, books).select("vec_id", "label", "code", "error").withColumns(label))
    losses = coded.groupBy("labelled", "label").agg(F.sum("error").alias("label_error"))
    return join_few(coded, losses, ["labelled", "label"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))
