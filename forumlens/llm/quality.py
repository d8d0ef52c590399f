"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

All measures and verdicts are built-in expressions over the text column, so the filter needs one
scan, no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.expressions import WHITE_SPACE, let

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ["the", "be", "to", "of", "and", "that", "have", "with", "der", "die", "das", "und", "den", "von", "mit",
              "nicht", "le", "la", "les", "et", "des", "du", "que", "en", "el", "los", "las", "del", "y", "un", "de"]


@dataclass(frozen=True)
class Rule:
    """A document fails the rule if ``measure``, a SQL expression over the counts, leaves [low, high]."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


BASE_RULES = [
    Rule("too_short", "n_words", low=50),
    Rule("repeats_itself", "n_repeat_words / nullif(n_words, 0)", high=0.5),
]
RULES = [
    Rule("word_length", "word_chars / nullif(n_words, 0)", low=2.5, high=12),
    Rule("symbols", "n_symbols / nullif(n_words, 0)", high=0.2),
    Rule("stop_words", "n_stop_words", low=2),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", high=0.5),
]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    def repeated(sorted_windows: Column) -> Column:
        def twin(window: Column, i: Column) -> Column:
            return (F.get(sorted_windows, i - 1)["hash"] == window["hash"]) | (F.get(sorted_windows, i + 1)["hash"] == window["hash"])
        starts = F.transform(F.filter(sorted_windows, twin), lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))
        return F.size(F.array_distinct(F.flatten(starts)))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), repeated))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) < 3, 0).otherwise(let(windows, count))


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules use; null text counts as empty."""
    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.char_length(F.array_join(words, "")).alias("word_chars"),
                        F.size(F.array_intersect(F.array(*map(F.lit, STOP_WORDS)), words)).alias("n_stop_words"),
                        _repeat_words(words).alias("n_repeat_words"))

    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES, -1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return F.struct(let(words, of_words).alias("words"), let(lines, of_lines).alias("lines"),
                    F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"))


def failed_rules(rules: list[Rule]) -> Column:
    """Names of the rules that a row of counts fails. A ratio over no words or lines passes."""
    def broken(rule: Rule) -> Column:
        value = F.expr(rule.measure).cast("double")
        return F.when(~value.between(rule.low, rule.high), rule.name)
    return F.array_compact(F.array(*map(broken, rules)))


def quality_verdicts(docs: DataFrame, rules: list[Rule] = RULES, base_rules: list[Rule] = BASE_RULES) -> DataFrame:
    """One row per document: doc_id, the counts, ``base_failed``, ``failed`` rule names and ``kept``."""
    counted = docs.select("doc_id", text_counts(F.col("text")).alias("c"))
    longs = [F.col(f"c.{path}").cast("long").alias(path.split(".")[-1]) for path in
             ("words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words",
              "words.n_stop_words", "lines.n_lines")]
    judged = counted.select("doc_id", *longs).withColumns({"base": failed_rules(base_rules), "other": failed_rules(rules)})
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (F.size("base") > 0).alias("base_failed"), (F.size("base") + F.size("other") == 0).alias("kept"),
                         F.concat("base", "other").alias("failed"))
