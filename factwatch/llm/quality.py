"""Evaluate text quality rules into a failure bitmask, using only Spark's built-in functions.

Scanning the texts is the only expensive step, so it happens once: `measure` evaluates every rule
and records the metrics and one bit per rule. A policy is then just a mask over these bits, and
`compute_rule_ablations` reports each rule's impact without rescanning the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    bit_count,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from factwatch.errors import ParameterError
from factwatch.functions.fences import let
from factwatch.llm.columns import word_windows
from factwatch.llm.texts import WORD
from factwatch.sources.schemas import quoted

REPEAT_WINDOW = 5

# Common English insults. Pass a list that fits the languages of the corpus.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)


class Rule(NamedTuple):
    """A quality rule with a SQL predicate over the metrics that is true when a text fails."""

    name: str
    fails: str


# Append only: a rule's index is its bit position in persisted `failed_bits` values.
RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 40 * n_lines"),
    Rule("odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("few_letters", "100 * n_letters < 60 * word_chars"),
    Rule("shouting", "100 * n_capitals > 50 * n_letters"),
    Rule("unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
    Rule("abusive", "n_insults >= 2"),
)

_BITS = {rule.name: 1 << index for index, rule in enumerate(RULES)}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    names = set(names)
    if unknown := names - set(_BITS):
        raise ParameterError(f"there is no quality rule {', '.join(sorted(unknown))}")
    return sum(_BITS[name] for name in names)


@dataclass(frozen=True)
class Policy:
    """A filter that keeps texts failing no `hard` rule and at most `tolerated` `soft` rules."""

    version: str
    hard: int
    soft: int = 0
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a text with the given failure bitmask passes this policy."""
        soft_failures = bit_count(failed_bits.bitwiseAND(self.soft))
        return (failed_bits.bitwiseAND(self.hard) == 0) & (
            soft_failures <= self.tolerated
        )


MINIMAL = Policy("minimal-1", hard=rule_mask(["too_short", "repeated_passages"]))
STANDARD = Policy(
    "standard-1",
    hard=MINIMAL.hard
    | rule_mask(["many_symbols", "repeated_lines", "shouting", "abusive"]),
    soft=rule_mask(["odd_word_length", "few_letters", "unfinished_lines"]),
    tolerated=1,
)
STRICT = Policy("strict-1", hard=STANDARD.hard | STANDARD.soft)
POLICIES = (MINIMAL, STANDARD, STRICT)


def measure(docs: DataFrame, insults: Sequence[str] = INSULTS) -> DataFrame:
    """Add the quality metrics and `failed_bits`. The result can be persisted without its text.

    Words are separated by ASCII whitespace and lines by line feeds; only lines with a word count.
    `n_dup_lines` counts lines that duplicate an earlier one, and `n_repeat_words` counts the words
    covered by any 5-gram that occurs more than once.

    Null or empty texts score zero on every metric and fail `too_short`. Long texts are measured in
    full, in O(n log n) time. Each row is evaluated independently. Existing columns with the same
    name as an output column are overwritten.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    # Unlike a projection, a generator stops Catalyst from duplicating this work in later filters.
    metrics = inline(array(_compute_text_metrics(text, insults)))
    metric_columns = docs.select(metrics).columns
    other_columns = docs.drop(*metric_columns).columns
    failed_bits = sum(
        expr(rule.fails).cast("long") * _BITS[rule.name] for rule in RULES
    )
    return docs.select(*map(quoted, other_columns), metrics).withColumn(
        "failed_bits", failed_bits
    )


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the `kept` flag, the applied `policy` version and the names of all `failed_rules`."""
    bits = col("failed_bits")
    rule_names = (when(bits.bitwiseAND(bit) != 0, name) for name, bit in _BITS.items())
    return metrics.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy": lit(policy.version),
            "failed_rules": array_compact(array(*rule_names)),
        }
    )


def drop_rejected(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Drop rows that fail the policy, preserving all input columns."""
    metrics = measure(docs.select("text", struct("*").alias("row")))
    return apply_policy(metrics, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of disabling each rule under each policy.

    `n_failing` texts fail the rule and `n_kept` pass the policy. Without the rule, `n_regained`
    more texts with `words_regained` words would pass. Empty input returns no rows.
    """
    bits = col("failed_bits")
    mask_totals = metrics.groupBy(bits).agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(name).alias("rule"),
            (bits.bitwiseAND(bit) != 0).alias("fails"),
            policy.keeps(bits).alias("kept"),
            (policy.keeps(bits.bitwiseAND(~bit)) & ~policy.keeps(bits)).alias(
                "regained"
            ),
        )
        for policy in policies
        for name, bit in _BITS.items()
    ]

    def sum_if(value_column: str, flag_column: str) -> Column:
        return F.sum(col(value_column) * col(flag_column).cast("long"))

    return (
        mask_totals.select("n", "words", inline(array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("n", "fails").alias("n_failing"),
            sum_if("n", "kept").alias("n_kept"),
            sum_if("n", "regained").alias("n_regained"),
            sum_if("words", "regained").alias("words_regained"),
        )
    )


def _compute_text_metrics(text: Column, insults: Sequence[str]) -> Column:
    def build_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        residual_chars = parts["unusual"]

        def count_chars(pattern: str) -> Column:
            return length(residual_chars) - length(
                regexp_replace(residual_chars, pattern, "")
            )

        word_chars = length(concat_ws("", words))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars(r"[#*$%&|<>]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_finished_lines": size(F.filter(lines, _has_terminal_punctuation)),
            "n_letters": word_chars - count_chars(r"[^\p{L}\x09-\x0D]+"),
            "n_capitals": count_chars(r"\p{Lu}+"),
            "n_insults": _count_listed_words(text, insults),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Splitting on one literal character avoids a regex, and most characters (a-z and spaces) can
    # skip classification.
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), "\t\n\v\f\r", text
    )
    parts = struct(
        array_remove(split(normalized, " "), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )
    return let(parts, build_metrics)


def _has_terminal_punctuation(line: Column) -> Column:
    last_char = right(rtrim(line, lit(" \t\r")), lit(1))
    return last_char.isin(*".!?\"'…”»。！？")


def _count_listed_words(text: Column, word_list: Sequence[str]) -> Column:
    """Count case-insensitive occurrences of the listed words that have no adjacent letter."""
    if not word_list:
        return lit(0)
    alternatives = "|".join(rf"\Q{word}\E" for word in word_list)
    initials = "".join(sorted({rf"\x{{{ord(word[0]):x}}}" for word in word_list}))
    pattern = (
        rf"[^a-z](?=(?iu:[{initials}]))(?<!\p{{L}})(?iu:{alternatives})(?!\p{{L}})"
    )
    return regexp_count(concat(lit(" "), text), lit(pattern))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Window strings are built only if two hashes are equal."""

    def hash_window(last_word: Column, start: Column) -> Column:
        return xxhash64(
            *(get(words, start + offset) for offset in range(REPEAT_WINDOW - 1)),
            last_word,
        )

    hashes = transform(F.slice(words, REPEAT_WINDOW, size(words)), hash_window)
    may_repeat = size(array_distinct(hashes)) <= size(words) - REPEAT_WINDOW
    return when(
        may_repeat, let(word_windows(words, REPEAT_WINDOW), _count_covered_words)
    ).otherwise(0)


def _count_covered_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting first to make duplicates adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            previous = get(ordered, index - 1)
            following = get(ordered, index + 1)
            return (entry["window"] == previous["window"]) | (
                entry["window"] == following["window"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def sum_coverage(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), window_size),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    window_size = lit(REPEAT_WINDOW)
    indexed = transform(
        windows, lambda x, i: struct(x.alias("window"), i.alias("start"))
    )
    return let(let(sort_array(indexed), find_duplicate_starts), sum_coverage)
