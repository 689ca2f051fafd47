"""Named zone-search queries: profiles to vectors, the store, search and context."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzone import config
from tripzone.operators import marts, profiles, venues
from tripzone.operators import vectors as VEC
from tripzone.plans.trip_queries import staged_trips
from tripzone.plans.zone_queries import zone_profiles, zone_venue_counts
from tripzone.session import new_work_dir, read_table, table_path
from tripzone.sources.sinks import latest_version, replace_table, write_version

log = logging.getLogger(__name__)


def embedded_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone profiles with an embedding of their document."""
    return VEC.embed_text(zone_profiles(spark, tables_dir), "document", dim=config.EMBEDDING_DIM)


def embed_zone_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One embedding per zone profile, from the shared text encoder."""
    return embedded_profiles(spark, tables_dir).select("id", "embedding")


def embedded_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null questions (empty ones included) with their embedding."""
    q = read_table(spark, tables_dir, "zone_questions").where(F.col("question").isNotNull())
    return VEC.embed_text(q, "question", dim=config.EMBEDDING_DIM)


def embed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-null question embedded with the zone-profile encoder, text as stored."""
    return embedded_questions(spark, tables_dir).select("query_id", "embedding")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_store").select(*VEC.STORE_COLUMNS)


def publish_profiles(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of embedded profiles into the store, written as a new version beside the earlier ones.

    The batch is stored first, as the upsert reads it twice.
    """
    spark = store.sparkSession
    batch = replace_table(batch.select(*VEC.STORE_COLUMNS), new_work_dir(spark, "profile-batch"))
    version = _dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    path = write_version(VEC.upsert_vectors(store, batch), table_path(spark, "vector_store"), version)
    log.info("wrote %d profiles to the vector store", batch.count())
    return spark.read.parquet(path)


def profiles_of(mart: DataFrame, zone_stats: DataFrame) -> DataFrame:
    """Embedded profiles from a stored zone venue mart and per-zone trip statistics."""
    return VEC.embed_text(profiles.zone_profiles(venues.zone_facts(mart, zone_stats)), "document", dim=config.EMBEDDING_DIM)


def upsert_profile_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert freshly built profiles into the store, written as a new store version."""
    return publish_profiles(_stored(spark, tables_dir), embedded_profiles(spark, tables_dir))


def build_zone_vector_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole build: marts, facts, profiles, embeddings and the upserted store version.

    The zone venue mart is stored as a table first; the new store version is
    written next to the earlier ones and the number of profiles is reported.
    """
    mart = zone_venue_counts(spark, tables_dir)
    return publish_profiles(_stored(spark, tables_dir), profiles_of(mart, marts.zone_trip_stats(staged_trips(spark, tables_dir))))


def current_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest committed store version, building one when none exists."""
    path = latest_version(spark, table_path(spark, "vector_store"))
    if path is None:
        return build_zone_vector_store(spark, tables_dir)
    return spark.read.parquet(path)


def searched_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries of a freshly built store version, with embeddings of their documents.

    Entries kept from earlier builds may carry another encoder's vectors, which
    can't be compared with questions.  The store itself stays as it is.
    """
    store = VEC.embed_text(upsert_profile_vectors(spark, tables_dir).drop("embedding"), "document", dim=config.EMBEDDING_DIM)
    return replace_table(store, new_work_dir(spark, "searched-profiles"))


def search_hits(spark: SparkSession, tables_dir: str, store: DataFrame, k: int = config.SEARCH_K) -> DataFrame:
    """Hits of every question against the store."""
    return VEC.search_store(embedded_questions(spark, tables_dir).select("query_id", "embedding"), store, k)


def search_zone_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight nearest store profiles per question, with distance and rank."""
    return search_hits(spark, tables_dir, searched_store(spark, tables_dir))


def zone_retrieval_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: ranked hit documents as context, and a grounded prompt."""
    hits = search_hits(spark, tables_dir, searched_store(spark, tables_dir))
    return VEC.retrieval_context(hits, read_table(spark, tables_dir, "zone_questions"))


def profile_store_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How an upsert of fresh profiles changes each store id: added, replaced or kept."""
    return VEC.store_diff(_stored(spark, tables_dir), zone_profiles(spark, tables_dir))


def evaluate_zone_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For questions that name a borough, how many of the hits lie there, beside what chance would give."""
    store = searched_store(spark, tables_dir)
    boroughs = read_table(spark, tables_dir, "zone_shapes").select("borough").distinct()
    found = replace_table(VEC.borough_precision(read_table(spark, tables_dir, "zone_questions"), search_hits(spark, tables_dir, store), store, boroughs),
                          new_work_dir(spark, "search-evaluation"))
    mean = found.agg(F.avg("precision").alias("precision"), F.avg("chance").alias("chance")).first()
    log.info("mean precision %s, mean chance %s", mean["precision"], mean["chance"])
    return found
