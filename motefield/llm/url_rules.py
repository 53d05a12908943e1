"""Longest-match lookup of allow and block rules for URLs.

A short list of rules is compiled into the query plan. A table of any size, such as a published block list, is matched
with equi-joins on host suffixes and path prefixes, using only the prefix lengths found in that suffix's rules. This
avoids joining a URL to every rule for its host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.llm.frames import stored, materialize_with_metrics
from motefield.operators.skew import skew_aware_join

VERDICTS = ("allow", "block")

_ADDRESS_COLUMNS = ["host", "path"]


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.org/es/``."""
        return self.host + self.path


def lower_ascii(text: str | Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_longest_match(df: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Add ``fit``: the ``rule`` and ``verdict`` of the longest match on ``host`` and ``path``, or null if none.

    In a list, the first of several equally long rules wins. A table has the columns of :class:`Rule` and is unordered,
    so ties go to block over allow, then to the longer host. In a table, a null host or an invalid verdict raises
    ``ValueError``, a null path defaults to ``/``, and duplicate rows are ignored.
    """
    if isinstance(rules, DataFrame):
        return skew_aware_join(
            df,
            _match_rule_table(df.select(*_ADDRESS_COLUMNS).distinct(), rules),
            _ADDRESS_COLUMNS,
            salt_by="path",
        )
    return df.withColumn("fit", _match_rule_list(rules))


def _match_rule_list(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = (
        F.when(
            dotted_host.endswith(f".{rule.host.encode().lower().decode()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _match_rule_table(addresses: DataFrame, rule_table: DataFrame) -> DataFrame:
    rules, max_labels = _deduplicate_rules(rule_table)
    prefix_lengths = stored(
        rules.groupBy("suffix").agg(F.collect_set(F.length("prefix")).alias("lengths")),
        "rule-lengths",
    )

    labels = F.col("labels")
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    suffixes = F.transform(
        depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
    )
    with_host_labels = stored(addresses, "addresses").withColumn(
        "labels", _host_labels("host")
    )
    host_suffixes = with_host_labels.select(
        *_ADDRESS_COLUMNS, F.explode(suffixes).alias("suffix")
    )

    valid_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = F.transform(valid_lengths, lambda length: F.left("path", length))
    suffix_matches = skew_aware_join(
        host_suffixes, prefix_lengths, ["suffix"], "inner", salt_by="path"
    )
    candidates = stored(
        suffix_matches.select(
            *_ADDRESS_COLUMNS, "suffix", F.explode(prefixes).alias("prefix")
        ),
        "rule-candidates",
    )

    rule_name = F.concat("suffix", "prefix")
    precedence = F.struct(F.length(rule_name), "verdict", F.length("suffix"))
    return (
        skew_aware_join(
            candidates, rules, ["suffix", "prefix"], "inner", salt_by="path"
        )
        .groupBy(*_ADDRESS_COLUMNS)
        .agg(
            F.max_by(F.struct(rule_name.alias("rule"), "verdict"), precedence).alias(
                "fit"
            )
        )
    )


def _deduplicate_rules(rule_table: DataFrame) -> tuple[DataFrame, int]:
    """Return one ``verdict`` per host ``suffix`` and path ``prefix``, and the maximum label count of any suffix."""
    is_valid = F.coalesce(
        F.col("host").isNotNull() & F.col("verdict").isin(*VERDICTS), F.lit(False)
    )
    grouped = rule_table.groupBy(
        lower_ascii("host").alias("suffix"),
        F.coalesce("path", F.lit("/")).alias("prefix"),
    )
    rules, metrics = materialize_with_metrics(
        grouped.agg(
            F.max("verdict").alias("verdict"), F.count_if(~is_valid).alias("unsound")
        ),
        "url-rules",
        unsound=F.sum("unsound"),
        labels=F.max(F.size(_host_labels("suffix"))),
    )
    if metrics["unsound"]:
        raise ValueError(
            f"{metrics['unsound']} rules lack a host or neither allow nor block"
        )
    return rules.drop("unsound"), metrics["labels"] or 1


def _host_labels(host_column: str) -> Column:
    return F.split(host_column, r"\.")
