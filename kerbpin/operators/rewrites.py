"""Learn rewrite rules that map unknown street keys to official ones.

A rule consists of a ``kind``, an ``old_text`` and a ``new_text``:

=========  =============================================  ==========================
word       replace or delete a word                       'ELM SREET' to 'ELM ST'
character  replace or delete an invalid character         'ÉLM ST' to 'ELM ST'
cut        drop a word and everything after it            'ELM ST AT OAK' to 'ELM ST'
=========  =============================================  ==========================

Rules are intended only for streets that match no address, so they cannot break an existing match.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import total
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import cascade
from kerbpin.operators.joins import Lookup
from kerbpin.operators.selection import first_per_group, rank_by_count
from kerbpin.operators.silver import STREET_KEYS

RULE_KEYS = ["kind", "old_text", "new_text"]

_PATTERN_KEYS = ["kind", "old_text"]
_CONTEXT_KEYS = ["boro_norm", "template"]
# Marks the position to rewrite in a template. Street keys are uppercase, so they never contain it.
_PLACEHOLDER = "x"
# Characters that official names do not use, and their candidate replacements.
_INVALID_CHARACTER_PATTERN = "[^A-Z0-9 ]"
_REPLACEMENT_CHARACTERS = ("", " ", *string.ascii_uppercase)


def learn_repairs(
    unknown: DataFrame, official: DataFrame, min_support: int = 2
) -> DataFrame:
    """Return one row per unknown street and learned rule that maps it to an official name, ``repaired``.

    A rule's support (``streets``) is the number of distinct official names it produces. A rule is
    learned if its support is at least ``min_support`` and the highest for its kind and old text.
    This separates systematic spelling variants from one-off typos.
    """
    unknown = unknown.select(*STREET_KEYS)
    templates = checkpoint_frame(
        _word_templates(unknown).filter(
            ~F.col("old_text").rlike(_INVALID_CHARACTER_PATTERN)
        )
    )
    official_templates = _word_templates(official)
    exclude_official_words = Lookup.of_keys(official_templates, ["old_text"]).missing
    candidates = (
        Lookup(_word_replacements(templates, official_templates), _PATTERN_KEYS)
        .inner(templates)
        .unionByName(
            exclude_official_words(
                templates.union(_truncated_templates(templates))
            ).withColumn("new_text", F.lit(""))
        )
        .unionByName(_character_replacements(unknown))
    )
    rewritten = F.replace("template", F.lit(_PLACEHOLDER), "new_text")
    repaired = F.trim(F.regexp_replace(rewritten, "  +", " ")).alias("repaired")
    keep_official_streets = Lookup(
        official.toDF("boro_norm", "repaired"), ["boro_norm", "repaired"]
    ).inner
    repairs = checkpoint_frame(
        keep_official_streets(candidates.select(*STREET_KEYS, *RULE_KEYS, repaired))
    )

    support = repairs.groupBy(*RULE_KEYS).agg(
        F.count_distinct("repaired").alias("streets")
    )
    rules = first_per_group(support, _PATTERN_KEYS, -F.col("streets"), "new_text")
    learned_repairs = Lookup(
        rules.filter(F.col("streets") >= min_support), RULE_KEYS
    ).inner(repairs)
    return first_per_group(learned_repairs, [*STREET_KEYS, *RULE_KEYS], "repaired")


def rank_rules(
    repairs: DataFrame, ticket_counts: DataFrame, matcher: cascade.AddressMatcher
) -> DataFrame:
    """Rank the rules in ``repairs`` by recovered tickets, with an example of each and its rank in ``place``.

    ``ticket_counts`` holds ``ticket_rows`` per ticket key. In the result, ``ticket_rows`` counts the rows
    a rule maps to an official street, and ``recovered_rows`` those that also match an exact or nearby house.
    """
    rewritten = (
        Lookup(repairs, STREET_KEYS)
        .inner(ticket_counts)
        .withColumnRenamed("st_name_norm", "written")
    )
    matched = matcher.match_rows(
        rewritten.withColumn("st_name_norm", F.col("repaired"))
    )
    rule_metrics = matched.groupBy(*RULE_KEYS, "streets").agg(
        total("ticket_rows").alias("ticket_rows"),
        total("ticket_rows", where=cascade.is_matched()).alias("recovered_rows"),
        F.min("written").alias("example_street"),
        F.min_by("repaired", F.struct("written", "repaired")).alias("example_repair"),
    )
    return rank_by_count(checkpoint_frame(rule_metrics), "recovered_rows")


def _word_templates(streets: DataFrame) -> DataFrame:
    """Explode streets into words (``old_text``), each with a ``template`` that has a placeholder for the word."""
    words = F.split("st_name_norm", " ")
    exploded = streets.select(
        "*", words.alias("words"), F.posexplode(words).alias("index", "old_text")
    )
    words_before = F.slice("words", 1, F.col("index"))
    words_after = F.slice("words", F.col("index") + 2, F.size("words"))
    template = F.concat_ws(" ", words_before, F.lit(_PLACEHOLDER), words_after)
    return exploded.select(
        *STREET_KEYS,
        F.lit("word").alias("kind"),
        "old_text",
        template.alias("template"),
    )


def _truncated_templates(word_templates: DataFrame) -> DataFrame:
    """Return the templates of interior words, truncated at the placeholder."""
    interior_words = word_templates.filter(
        F.col("template").contains(f" {_PLACEHOLDER} ")
    )
    return interior_words.withColumns(
        {
            "kind": F.lit("cut"),
            "template": F.substring_index("template", _PLACEHOLDER, 1),
        }
    )


def _character_replacements(streets: DataFrame) -> DataFrame:
    """Return one row per street, invalid character and candidate replacement."""
    invalid_characters = F.array_distinct(
        F.regexp_extract_all("st_name_norm", F.lit(_INVALID_CHARACTER_PATTERN), 0)
    )
    return streets.withColumn("old_text", F.explode(invalid_characters)).select(
        "*",
        F.lit("character").alias("kind"),
        F.replace("st_name_norm", "old_text", F.lit(_PLACEHOLDER)).alias("template"),
        F.explode(F.lit(list(_REPLACEMENT_CHARACTERS))).alias("new_text"),
    )


def _word_replacements(
    templates: DataFrame, official_templates: DataFrame
) -> DataFrame:
    """For each word, find the similar official word that occurs most often in the same templates.

    Only templates with exactly one official word are counted. This excludes ambiguous templates
    like 'x AVE', which would pair every avenue with every other.
    """
    official_words = official_templates.groupBy(*_CONTEXT_KEYS).agg(
        F.min("old_text").alias("new_text"), F.count("*").alias("fillers")
    )
    candidates = Lookup(
        official_words.filter(F.col("fillers") == 1), _CONTEXT_KEYS
    ).inner(templates)
    rule_counts = (
        candidates.filter(_are_similar_words(F.col("old_text"), F.col("new_text")))
        .groupBy(*RULE_KEYS)
        .count()
    )
    return first_per_group(
        rule_counts, _PATTERN_KEYS, -F.col("count"), "new_text"
    ).drop("count")


def _are_similar_words(left: Column, right: Column) -> Column:
    """Check that two words have the same digits and are a word and its abbreviation, or one edit apart."""
    distance = F.levenshtein(left, right)
    is_subsequence = distance == F.abs(F.length(left) - F.length(right))
    is_abbreviation = is_subsequence & (left.substr(1, 1) == right.substr(1, 1))
    is_typo = (distance == 1) & (F.least(F.length(left), F.length(right)) >= 3)
    has_same_digits = F.regexp_replace(left, "[^0-9]", "") == F.regexp_replace(
        right, "[^0-9]", ""
    )
    return has_same_digits & (is_abbreviation | is_typo)
