"""The corpus jobs over a folder of Parquet tables, one function per job."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm import (
    article,
    cap_filters,
    clustering,
    decontamination,
    domain_score,
    language,
    licenses,
    line_runs,
    mixing,
    near_duplicates,
    nearest,
    ranked_search,
    surrogates,
)
from armature.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    return article.extracted(pages, article.learn_weights(pages)).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of all sources."""
    return mixing.mixed(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows to every twentieth embedding."""
    rows = nearest.usable(table(spark, folder, "embeddings"))
    return nearest.neighbours(rows.where("vec_id % 20 = 0"), rows)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model trained on four documents in five."""
    documents = table(spark, folder, "documents").withColumn("held_out", language.held_out())
    model = language.train(documents.where("doc_id is not null and not held_out"))
    return language.identified(documents, model).select(
        "doc_id", "held_out", F.col("language.name").alias("lang_pred"), "language.score", "language.accepted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents")).select("doc_id", "group_id")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with how much of it."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "item_id", "coverage", "tiles")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return line_runs.without_repeats(table(spark, folder, "documents")).select("doc_id", "deleted_lines", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much nearer each document is to those labelled good than to the whole corpus."""
    documents, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
            .where("quality = 1 and toxic = 0"))
    return domain_score.scored(documents, domain_score.fit(documents, good)).select("doc_id", "loss.*")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licenses.licences(table(spark, folder, "documents"))


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced; the secret key comes from the environment variable ARMATURE_SURROGATE_KEY."""
    key = os.environ.get("ARMATURE_SURROGATE_KEY", "")
    return surrogates.pseudonymised(table(spark, folder, "documents"), key).select("doc_id", "replaced", "text")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings with their inertia and the hash of their centroid."""
    vectors = clustering.integer_vectors(table(spark, folder, "embeddings"))
    rows, centroids = clustering.clustered(vectors, clustering.hashed_start(vectors))
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = spark.createDataFrame(
        [(at, inertia[at], sum(inertia.values()), sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for at, centroid in enumerate(centroids) if at in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding how many others are near to it, and the group they form."""
    return cap_filters.near_duplicate_vectors(table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
