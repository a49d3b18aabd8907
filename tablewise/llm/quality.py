"""Text quality: figures of every document, and a cascade of rules.

A document is rejected by the first rule that it fails, so later rules cost
nothing for it.  The order comes from a sample: rules that reject many
documents for little work go first.  The order changes how long the cascade
takes and which rule gets named, never which documents pass.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.storage import stored
from tablewise.llm.native import bind, printed_words

#: Rows on which the rules' costs and rejections are estimated.
SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 8


def with_text_figures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside 8-word windows found again in the text).
    All are 0 for a null or empty text."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumn("_words", printed_words(F.col(text))).withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]+", ""))).cast("bigint"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": _repeated_words(F.col("_words")).cast("bigint"),
    }).drop("_words")


def _repeated_words(words: Column) -> Column:
    size = REPEAT_WINDOW
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))

    def covered(starts: Column) -> Column:
        """Each window adds the words up to the next one's start."""
        steps = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda n, x: n + x)

    def starts(hashes: Column) -> Column:
        """Where the windows start that have an equal one: neighbours once sorted."""
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        pairs = bind(ordered, lambda o: F.zip_with(o, F.slice(o, F.lit(2), F.size(o)), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bind(starts(hashes), covered)).otherwise(0)

    return F.when(F.size(words) > size, bind(windows, count)).otherwise(0)


def writing_rules(text: str = "text") -> dict[str, Column]:
    """Rules that reject text no one would write, on a table with text figures."""
    body, words = F.coalesce(F.col(text), F.lit("")), F.greatest(F.col("n_words"), F.lit(1))

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(body, pattern, ""))

    following = bind(printed_words(F.col(text)), lambda w: F.size(F.filter(
        F.zip_with(w, F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1))), lambda a, b: a == b), lambda same: same)))
    return {
        "symbols": F.col("n_symbols") > 0.1 * words,
        "shouting": count(r"[^\p{Lu}]+") > 0.5 * F.greatest(count(r"[^\p{L}]+"), F.lit(1)),
        "exclamations": count("[^!]+") > 0.5 * words,
        "stuttering": following > 0.2 * words,
        "word length": (F.col("word_chars") > 15 * words) | (F.col("word_chars") < 2 * words),
        "repeated lines": F.col("n_dup_lines") > 0.5 * F.greatest(F.size(F.split(body, "\n")), F.lit(1)),
    }


def sampled(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` random rows, or all of a smaller table."""
    return docs.sample(min(1.0, rows / max(1, docs.count())), seed=7)


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """The rules' names by rejections per second on ``sample``, best first."""
    sample = stored(sample)

    def timed(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - began, hits

    worth = {}
    for name, rule in rules.items():
        timed(rule)  # compiles the rule
        seconds, hits = timed(rule)
        worth[name] = hits / max(seconds, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def reject_by_cascade(docs: DataFrame, rules: dict[str, Column], order: list[str]) -> DataFrame:
    """``docs`` with ``rejected_by``, the first rule in ``order`` that the row
    fails, or null.  A rule that is null for a row does not reject it."""
    return docs.withColumn("rejected_by", F.coalesce(*[F.when(rules[name], F.lit(name)) for name in order]))
