"""Corpus jobs over a folder of tables, with the settings used in production.

Each function takes a session and the folder that holds ``documents`` and the
other tables, reads whole tables, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm import (
    collocations, contamination, language, licenses, near_duplicates, neighbours, packing, pii, quality, secrets, sharding, toxicity, whitening,
)
from textmill.llm.text import fold
from textmill.sources.tables import read_table


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.filter(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language.identify(model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffled place of every document in 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _texts(spark, tables_dir).select(
        "doc_id", (F.octet_length(text).cast("bigint") + 1).alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"], shards=16, seed=20)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = _texts(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels")
    model = quality.train(docs, labels.filter(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality.quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far benchmark passages of 13 words cover every document, and whose they are."""
    found = contamination.find_passages(_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        contamination.hit_words("found").alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated("found").alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document and its worst sentence, learned from two thirds of the labels."""
    docs = _texts(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.filter(fold("doc_id", 3) != 1))
    found = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), toxicity.toxicity(model).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
        "found.sentence_score", "found.start", "found.end",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_texts(spark, tables_dir), vocabulary, capacity=4096, end_id=1)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: what fixed patterns find, and further mentions of it.

    The counts and ``base_sha256`` cover the patterns' spans; ``spans`` lists all.
    """
    docs = _texts(spark, tables_dir)
    found = docs.select("doc_id", pii.personal_data(pii.train(docs)).alias("found"))
    return found.select(
        "doc_id",
        *[_count_kind("found.base", number).alias(f"n_{kind}") for number, kind in enumerate(pii.KINDS)],
        F.sha2(pii.render_spans(F.col("found.base")), 256).alias("base_sha256"),
        pii.render_spans(F.concat("found.base", "found.added")).alias("spans"),
        F.size("found.added").alias("n_added"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, and how many of them look live.

    The counts and ``base_sha256`` cover the fixed patterns; ``spans`` adds
    opaque tokens that are no copied examples, and ``span_counts`` has the
    numbers of sources and documents with each span's credential.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    found = secrets.find_secrets(docs)
    return found.select(
        "doc_id",
        *[_count_kind("base_spans", number).alias(f"n_{kind}") for number, kind in enumerate(secrets.BASE_KINDS)],
        F.sha2(secrets.render_spans(F.col("base_spans")), 256).alias("base_sha256"),
        secrets.render_spans(F.col("spans")).alias("spans"),
        F.size("live_spans").alias("n_live"),
        secrets.render_counts(F.col("spans")).alias("span_counts"),
    )


def _count_kind(spans: str, kind: int) -> Column:
    return F.size(F.filter(F.col(spans), lambda s: s["kind"] == kind)).cast("bigint")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, searched among all."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0, k=10)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document among those that share four fifths of their 5-word shingles."""
    return near_duplicates.near_duplicate_classes(_texts(spark, tables_dir))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names.

    ``n_base``, the first and last word and ``base_labels`` cover the fixed
    phrases; ``labels`` has all licences, and ``score`` tells how sure the surest is.
    """
    found = licenses.find_licenses(_texts(spark, tables_dir))
    fixed = F.filter("licenses", lambda d: d["fixed"])
    label = lambda detections: F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")
    starts = F.transform(fixed, lambda d: d["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(fixed).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        label(fixed).alias("base_labels"),
        label(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda d: d["confidence"])), F.lit(0.0)).alias("score"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every usable embedding."""
    points = whitening.grid_points(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    model = whitening.fit(points, components=4)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    placed = points.select("vec_id", whitening.whiten(model, F.col("point")).alias("found"))
    single = placed.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return single.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest word combinations of every language."""
    docs = read_table(spark, tables_dir, "documents").select("text", "lang")
    return collocations.strongest_phrases(docs, per_language=2000)
