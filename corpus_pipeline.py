"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared directory and read
back, so losing an executor recomputes at most part of one stage.

All stages treat null text as empty and a null source as a separate source, pass extra columns through, and return
empty output for empty input. Run ``python corpus_pipeline.py DATA OUT`` to write the shards.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from motefield.llm.decontamination import decontaminate
from motefield.llm.frames import stored
from motefield.llm.mixing import mix_sources
from motefield.llm.queries import (
    STANDARD_MIX,
    STANDARD_RING,
    read_corpus_table,
    toxicity_model,
)
from motefield.llm.sharding import assign_shards, write_shards
from motefield.llm.simhash import drop_near_duplicates
from motefield.llm.toxicity import drop_toxic
from motefield.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold (the global threshold for a null language)."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster, and deduplicate repeated rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and strip benchmark passages from those that are mostly clean."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), length=length_col
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source approximates its target share of the word count."""
    return mix_sources(docs, STANDARD_MIX)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, overwriting any existing columns with those names."""
    return assign_shards(docs, STANDARD_RING)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("out", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data), options.out)


if __name__ == "__main__":
    main()
