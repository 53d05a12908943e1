"""Schema drift detection for the feed. Reports new keys and changed types that a declared schema would hide."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.sources.feed import HTTP_OK, STRICT_JSON_OPTIONS, array_elements
from motefield.workspace import materialize

# Spark strips the quotes from JSON strings. Prefixing every key and string with this marker distinguishes "1" from 1.
_STRING_MARKER = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
}

# The first pass fully flattens a typical reading. Later passes expand more levels at a time for deeper nesting.
_INITIAL_DEPTH = 3
_EXTRA_DEPTH = 24


def detect_schema_drift(polls: DataFrame) -> DataFrame:
    """Report each path and JSON type in the readings, with its occurrence count, poll count and first-seen time.

    Values are flattened level by level until none is nested, so there is no depth limit.
    """
    nested_df = (
        polls.filter(F.col("http_status") == HTTP_OK)
        .withColumn(
            "body", F.regexp_replace("body", _JSON_STRING, f'"{_STRING_MARKER}$1')
        )
        .select(
            "poll_id",
            "polled_at",
            F.explode_outer(array_elements(F.col("body"))).alias("text"),
        )
        .filter(F.col("text").startswith("{"))
        .withColumns({"path": F.lit(""), "occurrences": F.lit(1)})
    )
    pass_results = []
    while not pass_results or not nested_df.isEmpty():
        nodes_df = nested_df.withColumn("json_type", F.lit(None).cast("string"))
        for _ in range(_EXTRA_DEPTH if pass_results else _INITIAL_DEPTH):
            nodes_df = _expand_one_level(nodes_df)
        counts_df = nodes_df.groupBy(
            "poll_id", "polled_at", "path", "json_type", "text"
        ).agg(F.sum("occurrences").alias("occurrences"))
        pass_results.append(materialize(counts_df, "drift"))
        nested_df = pass_results[-1].filter(F.col("text").isNotNull())
    return (
        reduce(DataFrame.union, pass_results)
        .filter(F.col("json_type").isNotNull())
        .groupBy(F.substr("path", F.lit(2)).alias("path"), "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_distinct("poll_id").alias("polls"),
            F.min("polled_at").alias("first_polled_at"),
        )
    )


def _expand_one_level(nodes_df: DataFrame) -> DataFrame:
    """Keep every JSON node and add a row per child of each unexpanded object or array (non-null ``text``)."""
    text = F.col("text")
    as_object = F.from_json(
        F.when(text.startswith("{"), text), "map<string, string>", STRICT_JSON_OPTIONS
    )
    as_array = F.from_json(
        F.when(text.startswith("["), text), "array<string>", STRICT_JSON_OPTIONS
    )
    parent_placeholder = F.array(F.lit(None).cast("string"))
    parent_and_children = F.concat(
        parent_placeholder, F.coalesce(F.map_values("object"), as_array, F.array())
    )

    is_child = F.col("place") > 0
    first_char = F.substring("member", 1, 1)
    key = F.substr(F.get("keys", F.col("place") - 1), F.lit(len(_STRING_MARKER) + 1))
    path_segment = F.when(
        is_child, F.coalesce(F.concat(F.lit("."), key), F.lit("[]"))
    ).otherwise("")
    json_type = F.when(~is_child, F.col("json_type")).when(first_char.isNull(), "null")
    for char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(first_char == char, type_name)
    return (
        nodes_df.withColumn("object", as_object)
        .withColumns({"keys": F.map_keys("object"), "members": parent_and_children})
        .select("*", F.posexplode_outer("members").alias("place", "member"))
        .select(
            "poll_id",
            "polled_at",
            "occurrences",
            F.concat("path", path_segment).alias("path"),
            json_type.otherwise("number").alias("json_type"),
            F.when(first_char.isin("{", "["), F.col("member")).alias("text"),
        )
    )
