"""Queries that run the corpus operators with standard settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.llm.decontamination import find_contamination
from motefield.llm.frames import to_utf8
from motefield.llm.language import fit_language_filters, identify_languages
from motefield.llm.mixing import MixConfig, cyclic_weights, plan_mix
from motefield.llm.neighbours import PermutationIndex, select_valid_vectors
from motefield.llm.repeats import remove_repeats
from motefield.llm.sharding import HashRing, assign_shards
from motefield.llm.simhash import near_duplicate_groups
from motefield.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from motefield.llm.url_rules import Rule
from motefield.llm.urls import filter_urls
from motefield.sources.dataset import read_repartitioned, table_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
STANDARD_MIX = MixConfig(cyclic_weights([1, 2, 3]), share=1.0, max_epochs=3)
STANDARD_RING = HashRing(shards=8)

_NUM_NEIGHBOURS = 20
_QUERY_ID_MODULUS = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its Parquet schema, repartitioning it if it has too few files to use all cores."""
    return read_repartitioned(
        spark,
        data_dir,
        name,
        spark.read.parquet(table_path(data_dir, name)).schema.toDDL(),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(to_utf8("doc_id")) % num_folds == fold


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, 4)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity classifier on the labels table, holding out a quarter of the documents for evaluation."""
    return fit_toxicity(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout()),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and with which items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for the removal of all repeated passages of at least 200 bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = PermutationIndex.build(embeddings)
    queries = select_valid_vectors(
        embeddings.filter(F.col("vec_id") % _QUERY_ID_MODULUS == 0)
    )
    return index.search(
        queries, _NUM_NEIGHBOURS, index.reach_for_recall(queries, _NUM_NEIGHBOURS)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its similarity to rule-matched URLs."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one."""
    text_bytes = to_utf8("text")
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded = assign_shards(doc_stats.withColumn("law", F.lit("rows")), STANDARD_RING)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and the per-language threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity_model(spark, docs, data_dir)
    predicted = (
        (F.col("score") >= model.default_threshold).cast("int").alias("predicted")
    )
    held_out = _is_toxicity_holdout().alias("held_out")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix whose source weights cycle through 1, 2, 3."""
    mix_plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", "source"
        ),
        STANDARD_MIX,
    )
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
