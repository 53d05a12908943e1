"""CLI for the corpus operators. Each command reads Parquet and writes its full output to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from motefield.cli.common import (
    add_command,
    add_settings_options,
    settings_from_options,
    create_command_parser,
    run_command,
)
from motefield.llm import (
    chat,
    decontamination,
    language,
    mixing,
    repeats,
    sharding,
    simhash,
    toxicity,
    urls,
)
from motefield.llm.neighbours import IndexShape, PermutationIndex, select_valid_vectors
from motefield.llm.saved import load_model, save_model

_DOCS_HELP = "documents with doc_id and text"
_OUTPUT_HELP = "new folder for the result"
_NEW_MODEL_HELP = "new folder for the model"


def drop_near_duplicates(spark: SparkSession, options: Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    docs = spark.read.parquet(options.docs)
    config = settings_from_options(simhash.SimHashConfig, options)
    simhash.drop_near_duplicates(docs, config).write.parquet(options.out)


def decontaminate(spark: SparkSession, options: Namespace) -> None:
    """Drop heavily contaminated documents and remove benchmark text from the rest."""
    docs = spark.read.parquet(options.docs)
    benchmark = spark.read.parquet(options.benchmark)
    rule = settings_from_options(decontamination.ContaminationRule, options)
    decontamination.decontaminate(docs, benchmark, rule).write.parquet(options.out)


def remove_repeats(spark: SparkSession, options: Namespace) -> None:
    """Write each document's repeated spans and the bytes that remain after removing them."""
    docs = spark.read.parquet(options.docs)
    config = settings_from_options(repeats.RepeatSearchConfig, options)
    repeats.remove_repeats(docs, config).write.parquet(options.out)


def build_index(spark: SparkSession, options: Namespace) -> None:
    """Index vectors for nearest-neighbour search."""
    index = PermutationIndex.build(
        spark.read.parquet(options.vectors), settings_from_options(IndexShape, options)
    )
    save_model(spark, index, options.index)


def search_index(spark: SparkSession, options: Namespace) -> None:
    """Find the indexed vectors that have the largest inner product with each query."""
    index = load_model(spark, PermutationIndex, options.index)
    queries = spark.read.parquet(options.queries)
    valid_queries = select_valid_vectors(queries)
    search_width = index.reach_for_recall(
        valid_queries, options.neighbours, options.recall
    )
    index.search(valid_queries, options.neighbours, search_width).write.parquet(
        options.out
    )


def filter_urls(spark: SparkSession, options: Namespace) -> None:
    """Classify each page's URL by rule, falling back to its similarity to rule-matched URLs."""
    urls.filter_urls(
        spark.read.parquet(options.pages), spark.read.parquet(options.rules)
    ).write.parquet(options.out)


def train_languages(spark: SparkSession, options: Namespace) -> None:
    """Train a language identification model on labelled documents."""
    save_model(
        spark,
        language.fit_language_filters(spark.read.parquet(options.docs)),
        options.model,
    )


def identify_languages(spark: SparkSession, options: Namespace) -> None:
    """Add each document's predicted language."""
    filters = load_model(spark, language.LanguageFilters, options.model)
    language.identify_languages(
        spark.read.parquet(options.docs), filters
    ).write.parquet(options.out)


def train_toxicity(spark: SparkSession, options: Namespace) -> None:
    """Train the toxicity classifier and calibrate its threshold for each language."""
    docs = spark.read.parquet(options.docs)
    labels = spark.read.parquet(options.labels)
    save_model(spark, toxicity.fit_toxicity(docs, labels), options.model)


def drop_toxic(spark: SparkSession, options: Namespace) -> None:
    """Drop documents flagged by the toxicity classifier."""
    model = load_model(spark, toxicity.ToxicityModel, options.model)
    toxicity.drop_toxic(spark.read.parquet(options.docs), model).write.parquet(
        options.out
    )


def format_chats(spark: SparkSession, options: Namespace) -> None:
    """Convert conversations to token IDs with loss masks."""
    turns = spark.read.parquet(options.turns)
    chat.format_conversations(turns, tokenizer_path=options.tokenizer).write.parquet(
        options.out
    )


def mix(spark: SparkSession, options: Namespace) -> None:
    """Upsample or downsample documents so that each listed source has its target share of words."""
    config = mixing.MixConfig(
        mixing.named_weights(dict(options.weights)), options.share, options.max_epochs
    )
    mixing.mix_sources(spark.read.parquet(options.docs), config).write.parquet(
        options.out
    )


def shard(spark: SparkSession, options: Namespace) -> None:
    """Write documents to balanced shards."""
    ring = sharding.HashRing(options.shards, slack=options.slack)
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(options.docs), ring), options.out
    )


def source_weight(text: str) -> tuple[str, float]:
    """Parse ``SOURCE=WEIGHT`` into a ``(source, weight)`` pair."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all corpus commands."""
    parser, commands = create_command_parser(
        "motefield.llm", "Prepare text corpora for training language models."
    )
    add_settings_options(
        add_command(commands, drop_near_duplicates, docs=_DOCS_HELP, out=_OUTPUT_HELP),
        simhash.SimHashConfig,
    )
    command = add_command(
        commands,
        decontaminate,
        docs=_DOCS_HELP,
        benchmark="test items with item_id and text",
        out=_OUTPUT_HELP,
    )
    add_settings_options(command, decontamination.ContaminationRule)
    add_settings_options(
        add_command(commands, remove_repeats, docs=_DOCS_HELP, out=_OUTPUT_HELP),
        repeats.RepeatSearchConfig,
    )

    vectors_help = "rows with vec_id and embedding"
    add_settings_options(
        add_command(
            commands,
            build_index,
            vectors=vectors_help,
            index="new folder for the index",
        ),
        IndexShape,
    )
    command = add_command(
        commands,
        search_index,
        index="what build-index wrote",
        queries=vectors_help,
        out=_OUTPUT_HELP,
    )
    command.add_argument(
        "--neighbours", type=int, default=20, help="per query (default: %(default)s)"
    )
    command.add_argument(
        "--recall",
        type=float,
        default=0.97,
        help="the recall to aim at (default: %(default)s)",
    )

    add_command(
        commands,
        filter_urls,
        pages="rows with a url",
        rules="rows of verdict, host and path",
        out=_OUTPUT_HELP,
    )
    lang_docs_help = "documents with doc_id, text and lang"
    add_command(commands, train_languages, docs=lang_docs_help, model=_NEW_MODEL_HELP)
    add_command(
        commands,
        identify_languages,
        docs=_DOCS_HELP,
        model="what train-languages wrote",
        out=_OUTPUT_HELP,
    )
    add_command(
        commands,
        train_toxicity,
        docs=lang_docs_help,
        labels="rows of doc_id and toxic",
        model=_NEW_MODEL_HELP,
    )
    add_command(
        commands,
        drop_toxic,
        docs=lang_docs_help,
        model="what train-toxicity wrote",
        out=_OUTPUT_HELP,
    )
    command = add_command(
        commands,
        format_chats,
        turns="rows of conv_id, turn, role and text",
        out=_OUTPUT_HELP,
    )
    command.add_argument(
        "--tokenizer",
        metavar="PATH",
        help="a .tiktoken or .json file; else one in TOKENIZER_DIR",
    )

    command = add_command(
        commands, mix, docs="documents with doc_id, text and source", out=_OUTPUT_HELP
    )
    command.add_argument(
        "--weights",
        type=source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    command.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="words of the mix per word of the corpus",
    )
    command.add_argument(
        "--max-epochs",
        type=int,
        default=3,
        help="most copies of a document (default: %(default)s)",
    )
    command = add_command(commands, shard, docs=_DOCS_HELP, out=_OUTPUT_HELP)
    command.add_argument("--shards", type=int, required=True)
    command.add_argument(
        "--slack",
        type=float,
        default=0.0,
        help="share by which a shard may exceed an even part",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a Spark session if none is given."""
    return run_command(build_parser(), argv, spark)
