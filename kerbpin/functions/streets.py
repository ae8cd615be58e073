"""Rule sets that normalise street name variants into a single join key.

A rule set is a sequence of rules, applied once and in order. Stored tables and match rates depend
on the exact keys, so published rule sets must never change; add improvements under a new name.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName, as_column

Rule = Callable[[Column], Column]
Spellings = Mapping[str, Sequence[str]]

# Use an explicit character class because \b treats accented letters differently across Java versions.
_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"


def substitute(pattern: str, replacement: str = "") -> Rule:
    """Return a rule that replaces every match of a Java regular expression."""
    return lambda text: F.regexp_replace(text, pattern, replacement)


def truncate_at(*delimiters: str) -> Rule:
    """Return a rule that removes the first occurrence of any delimiter and everything after it."""
    return substitute(f"(?s){_alternation_pattern(delimiters)}.*")


def strip_prefix(*prefixes: str) -> Rule:
    """Return a rule that removes one of ``prefixes`` and the following space from the start."""
    return substitute(f"^{_alternation_pattern(prefixes)} ")


def drop_words(*words: str) -> Rule:
    """Return a rule that removes whole words, preserving the surrounding spaces."""
    return substitute(_whole_word_pattern(words))


def replace_words(spellings: Spellings) -> Rule:
    """Return a rule that replaces whole words in uppercase text with their canonical form."""
    return _standardise(_whole_word_pattern, spellings)


def replace_last_word(spellings: Spellings) -> Rule:
    """Like ``replace_words``, but only for a final word preceded by a space."""
    return _standardise(
        lambda words: rf"(?<= ){_alternation_pattern(words)}\z", spellings
    )


def _alternation_pattern(literals: Sequence[str]) -> str:
    prefix = commonprefix(literals)
    return (
        re.escape(prefix)
        + "(?:"
        + "|".join(re.escape(literal[len(prefix) :]) for literal in literals)
        + ")"
    )


def _whole_word_pattern(words: Sequence[str]) -> str:
    # A lookahead on the first letter skips the more expensive checks at most positions.
    initials = re.escape("".join(sorted({word[0] for word in words})))
    return f"(?=[{initials}])(?<!{_WORD_CHARACTER}){_alternation_pattern(words)}(?!{_WORD_CHARACTER})"


def _standardise(
    build_pattern: Callable[[Sequence[str]], str], spellings: Spellings
) -> Rule:
    """Return a rule that marks all variants in one regex pass, then applies literal replacements.

    This is much faster than one regex per canonical form. Matches are wrapped in lowercase
    sentinel characters, which cannot occur in uppercase text.
    """
    canonical_by_word = {
        word: canonical for canonical, words in spellings.items() for word in words
    }
    pattern = build_pattern(list(canonical_by_word))

    def rule(text: Column) -> Column:
        text = F.regexp_replace(text, pattern, "a$0z")
        for word, canonical in canonical_by_word.items():
            text = F.replace(text, F.lit(f"a{word}z"), F.lit(canonical))
        return text

    return rule


_FOLD_CASE = (F.trim, F.upper)
_DROP_ORDINALS = substitute("([0-9])(?:ST|ND|RD|TH)", "$1")
_CLEAN_PUNCTUATION_AND_SPACES = (substitute("[.'/#]"), substitute("  +", " "), F.trim)
_KEEP_ALPHANUMERIC = (substitute("[^A-Z0-9 ]"), F.trim)

# Street suffixes and directionals, which do not identify a street on their own. The second list is
# the first without AV and PKY.
_SUFFIX_STRIP_WORDS = """
    STREET ST AVENUE AVE AV ROAD RD PLACE PL DRIVE DR BLVD LANE LN PKWY PKY EXPRESSWAY EXP TER
    COURT CT TH ND WEST EAST NORTH SOUTH W E N S
""".split()
_BARE_WORDS = [word for word in _SUFFIX_STRIP_WORDS if word not in ("AV", "PKY")]

# Each versioned rule set lists, in order: cross-street delimiters, travel-direction and
# side-of-street prefixes, and canonical forms with their variants.
RULE_SETS: dict[str, Sequence[Rule]] = {
    "basic": (*_FOLD_CASE, substitute("[^A-Z0-9 -]")),
    "compact": (substitute("[^A-Z0-9]"),),
    "compact_folded": (F.upper, substitute("[^A-Z0-9]")),
    "bare": (F.upper, drop_words(*_BARE_WORDS), *_KEEP_ALPHANUMERIC),
    "suffix_strip": (F.upper, drop_words(*_SUFFIX_STRIP_WORDS), *_KEEP_ALPHANUMERIC),
    "v5": (
        *_FOLD_CASE,
        truncate_at(" @"),
        strip_prefix("NB", "SB", "EB", "WB"),
        replace_last_word(
            {
                "ST": ["STREET", "STRE", "STR"],
                "AVE": ["AVENUE"],
                "PKWY": ["PARKWAY", "PKY"],
                "BLVD": ["BOULEVARD", "BOULEV", "BLV"],
                "RD": ["ROAD", "ROA"],
                "EXPY": ["EXPRESSWAY", "EXP"],
            }
        ),
        substitute(r"(?s) AVE.\z", " AVE"),
        substitute("^AVENUE ", "AVE "),
        replace_words({"E": ["EAST"], "W": ["WEST"]}),
        _DROP_ORDINALS,
        *_CLEAN_PUNCTUATION_AND_SPACES,
    ),
    "v6": (
        *_FOLD_CASE,
        truncate_at(" @"),
        strip_prefix(
            "NB",
            "SB",
            "EB",
            "WB",
            "N/S OF",
            "S/S OF",
            "E/S OF",
            "W/S OF",
            "R/O",
            "C/O",
            "OPP",
            "FRONT OF",
            "REAR OF",
        ),
        replace_last_word(
            {
                "ST": ["STREET", "STRE", "STR"],
                "AVE": ["AVENUE"],
                "PKWY": ["PARKWAY", "PKY", "PK"],
                "BLVD": ["BOULEVARD", "BOULEV", "BLV"],
                "RD": ["ROAD", "ROA"],
                "DR": ["DRIVE", "DRI"],
            }
        ),
        substitute(r"(?s) AVE.\z", " AVE"),
        replace_words({"E": ["EAST"], "W": ["WEST"], "N": ["NORTH"], "S": ["SOUTH"]}),
        _DROP_ORDINALS,
        *_CLEAN_PUNCTUATION_AND_SPACES,
    ),
    "v7": (
        *_FOLD_CASE,
        truncate_at(" @", " &", " /", "  AT ", "  CORNER OF ", "  CONER OF "),
        strip_prefix(
            "NB",
            "SB",
            "EB",
            "WB",
            "N/B",
            "S/B",
            "E/B",
            "W/B",
            "NORTHBOUND",
            "SOUTHBOUND",
            "EASTBOUND",
            "WESTBOUND",
        ),
        strip_prefix(
            "N/S OF",
            "S/S OF",
            "E/S OF",
            "W/S OF",
            "R/O",
            "C/O",
            "OPP",
            "FRONT OF",
            "REAR OF",
            "F/O",
            "B/O",
        ),
        replace_words({"AVE OF THE AMERICAS": ["6 AVE", "SIXTH AVE"]}),
        replace_words(
            {
                "SEVENTH AVE": ["7 AVE"],
                "EIGHTH AVE": ["8 AVE"],
                "EXPY": ["EXPRESSWAY", "EXP"],
                "RD": ["ROAD"],
                "PL": ["PLACE"],
                "ST": ["STREET", "STRE", "STR", "SAINT"],
                "AVE": ["AVENUE", "AVEN"],
                "PKWY": ["PARKWAY", "PKY", "PK"],
                "BLVD": ["BOULEVARD", "BOULEV", "BLV"],
                "E": ["EAST"],
                "W": ["WEST"],
                "N": ["NORTH"],
                "S": ["SOUTH"],
            }
        ),
        _DROP_ORDINALS,
        *_CLEAN_PUNCTUATION_AND_SPACES,
    ),
}


def street_key(street: ColumnOrName, rule_set: str = "v7") -> Column:
    """Normalise a street name into a join key using one of ``RULE_SETS``; null stays null."""
    if rule_set not in RULE_SETS:
        raise ValueError(
            f"Unknown street rule set {rule_set!r}; choose from {list(RULE_SETS)}."
        )
    key = as_column(street)
    for rule in RULE_SETS[rule_set]:
        key = rule(key)
    return key


def normalise_until_stable(initial_key: ColumnOrName) -> Column:
    """Reapply the v7 rules to a v7 key until it converges, returning ``struct(key, passes, previous)``.

    ``passes`` counts the passes that changed the key. The loop is a per-row expression, so even
    hundreds of passes trigger no extra Spark job. The iteration bound is always sufficient: apart
    from one pass that standardises words exposed by removing punctuation, every change consumes
    characters of the original key (a cross street, prefix, avenue number or ordinal suffix).
    """

    def build_state(key: Column, passes: Column, previous: Column) -> Column:
        return F.struct(
            key.alias("key"), passes.alias("passes"), previous.alias("previous")
        )

    def apply_pass(state: Column, _: Column) -> Column:
        next_state = build_state(
            street_key(state["key"]), state["passes"] + 1, state["key"]
        )
        return F.when(state["key"] == state["previous"], state).otherwise(next_state)

    initial_key = as_column(initial_key)
    initial_state = build_state(initial_key, F.lit(-1), F.lit(None).cast("string"))
    return F.aggregate(
        F.sequence(F.lit(0), F.length(initial_key) + 2), initial_state, apply_pass
    )


def extract_cross_street(street: ColumnOrName) -> Column:
    """Extract the cross street after the first ' @ '; null if there is no such delimiter."""
    street = as_column(street)
    position = F.instr(street, " @ ")
    return F.when(position > 0, F.substr(street, position + len(" @ ")))
