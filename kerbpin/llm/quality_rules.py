"""Heuristic quality rules, evaluated with built-in Spark functions and stored as a failure bitmask.

``build_ledger`` scans each text once and records its metrics and one bit per failed rule. Filtering
is a separate step: a versioned ``Policy`` is a pair of bitmasks, so applying a new policy or running
a rule ablation only scans the ledger and never rereads the texts.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import evaluate_once, total
from kerbpin.llm.columns import WORD_PATTERN, text_or_empty, bind_once, split_words

WINDOW_WORDS = 5

# Failure condition per rule. A rule's position is its bit in stored ledgers, so only append new rules.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
}


def build_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


BASE_RULES = build_rule_mask(["too_few_words", "repeated_passages"])


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` of the ``warnings`` rules."""

    version: int
    fatal: int
    warnings: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        within_tolerance = (
            F.bit_count(failures.bitwiseAND(self.warnings)) <= self.tolerated
        )
        return (failures.bitwiseAND(self.fatal) == 0) & within_tolerance


BASE_POLICY = Policy(version=1, fatal=BASE_RULES)
PROSE_POLICY = Policy(
    version=2,
    fatal=BASE_RULES | build_rule_mask(["many_symbols", "mostly_capitals"]),
    warnings=build_rule_mask(
        ["repeated_lines", "short_words", "long_words", "few_letters"]
    ),
    tolerated=1,
)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics over the full ``text``, and the ``failures`` bitmask per row of ``docs``.

    * ``n_words``, and code point counts within words: ``word_chars``, ``n_letters`` and ``n_capitals``
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    * ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line
    * ``n_repeat_words``: words covered by a repeated word 5-gram, including its first occurrence

    Null or blank text has all metrics 0 and fails ``too_few_words``. Rows are processed independently,
    without a shuffle, so null ids and duplicate rows are preserved.
    """
    tokenized = docs.select(
        "doc_id",
        text_or_empty("text").alias("text"),
        evaluate_once(split_words("text")).alias("words"),
    )
    tokenized = tokenized.withColumn(
        "lines",
        evaluate_once(
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
        ),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_window_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_letters": _count_characters(r"\p{L}"),
        "n_capitals": _count_characters(r"\p{Lu}"),
    }
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    failures = sum(
        F.expr(condition).cast("long") * build_rule_mask([rule])
        for rule, condition in RULES.items()
    )
    return tokenized.select("doc_id", F.inline(F.array(metrics_struct))).withColumn(
        "failures", failures
    )


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add ``base_failed``, ``kept`` (whether the row passes ``policy``) and ``policy_version`` to the ledger."""
    failures = F.col("failures")
    return ledger.withColumns(
        {
            "base_failed": failures.bitwiseAND(BASE_RULES) != 0,
            "kept": policy.keeps(failures),
            "policy_version": F.lit(policy.version),
        }
    )


def ablate(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """For each ``rule``, count the failing documents and the documents and words regained by disabling it.

    The ledger is pre-aggregated to one row per distinct bitmask. An empty ledger returns no rows.
    """
    totals_by_mask = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(build_rule_mask([rule])).cast("long").alias("bit"),
        )
        for rule in RULES
    )
    failures = F.col("failures")
    is_regained = ~policy.keeps(failures) & policy.keeps(
        failures.bitwiseAND(F.bitwise_not("bit"))
    )
    return (
        totals_by_mask.select("*", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            total("docs", failures.bitwiseAND(F.col("bit")) != 0).alias("docs_failing"),
            total("docs", is_regained).alias("docs_regained"),
            total("words", is_regained).alias("words_regained"),
        )
    )


def _count_characters(char_class: str) -> Column:
    return F.length("text") - F.length(F.regexp_replace("text", f"{char_class}+", ""))


def _count_repeated_window_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent; most texts have none and skip it."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    ngrams_expr = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )

    def count_repeated_words(ngrams: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                ngrams,
                lambda ngram, index: F.struct(ngram.alias("text"), index.alias("at")),
            )
        )
        n_covered = bind_once(
            bind_once(ordered, _find_repeat_starts), _count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    return F.when(
        F.size(words) > WINDOW_WORDS, bind_once(ngrams_expr, count_repeated_words)
    ).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    def has_adjacent_duplicate(ngram: Column, index: Column) -> Column:
        return ngram["text"].isin(
            F.get(ordered, index - 1)["text"], F.get(ordered, index + 1)["text"]
        )

    return F.sort_array(F.filter(ordered, has_adjacent_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps only once."""
    word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, n_words: acc + n_words)
