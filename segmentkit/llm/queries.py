"""The operators applied to a folder of corpus tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm import decontaminate, language_model, mixing, pii, quality, repeats, secrets, simhash, token_counts, token_records, topk
from segmentkit.llm.common import read_table, stored
from segmentkit.llm.spans import find_spans


def _hash_third(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones.

    Documents whose id has remainder 1 are held out of training and marked, so that accuracy can
    be measured on them.
    """
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    sample = quality.training_sample(documents, labels.where(_hash_third() != 1), "quality")
    scores = quality.score_quality(documents, quality.train_quality(sample))
    return scores.select("doc_id", F.coalesce(_hash_third() == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit, benchmark texts concerned, longest match."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"),
                                        read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "longest_item", "longest_start")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, and when it comes first."""
    planned = stored(mixing.plan_mix(read_table(spark, folder, "documents").select("doc_id", "text", "source")), "mix-plan")
    return mixing.words_taken(planned).select("doc_id", "_mix.size", "_mix.source_size", "_mix.target",
                                              F.col("words").alias("taken"), "first_position")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    links = simhash.link_near_duplicates(read_table(spark, folder, "documents"), shingle=4, radius=4)
    return links.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    vectors = topk.whole_vectors(read_table(spark, folder, "embeddings"))
    return topk.nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known format, their digest, and all spans."""
    documents = read_table(spark, folder, "documents")
    found = secrets.scan_secrets(documents, secrets.train_ratios(secrets.training_strings(documents)))
    known = found.withColumn("known", F.filter("secrets", lambda s: s["kind"] != "random"))
    return known.select(
        "doc_id", *[_count("known", kind) for kind, *_ in secrets.FORMATS],
        F.sha2(secrets.span_list(F.col("known")), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by strict format, their digest, and all spans."""
    documents = read_table(spark, folder, "documents")
    found = pii.find_personal_data(documents, pii.train_judge(documents))
    return found.select(
        "doc_id", *[_count("strict", kind) for kind in pii.STRICT],
        F.sha2(pii.span_list(F.col("strict")), 256).alias("base_sha256"),
        pii.span_list(F.concat("strict", "added")).alias("spans"))


def _count(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them.

    Documents whose id has remainder 2 are held out of training and marked.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.train_language_model(documents.where(~held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def token_totals(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, before and after its e-mail addresses are masked.

    ``vocabulary`` is the path of a byte-pair rank file; by default the general one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    ranks = token_counts.Vocabulary.read(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), ranks)
    masks = F.transform(find_spans(F.col("text"), pii.STRICT["email"]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit("[email]").alias("text")))
    edited = token_counts.apply_edits(counted.withColumn("edits", masks), ranks)
    return edited.select("doc_id", F.col("old_tokens").alias("n_tokens"),
                         F.get("segment_tokens", F.lit(1)).cast("long").alias("n_tokens_masked"),
                         "encoded_chars")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that documents of smaller id have."""
    kept = repeats.remove_repeats(repeats.find_repeats(read_table(spark, folder, "documents")))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document starts in the token files, with its number of ids and their checksum.

    ``tokenizer`` is the path of a word tokenizer's settings; by default the one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    index = token_records.write_token_records(
        read_table(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_records.read_token_records(index).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
