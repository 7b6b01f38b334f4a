"""Text quality rules as a short-circuit cascade, in DataFrame functions only.

Each rule rejects a text by one measure. How long a rule takes and what share of texts it rejects are measured on a
small sample; the rules are then chained in one CASE expression by rejections per second, so most bad texts leave
at a cheap rule and only good ones pay for all of them. The order changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import WORD, first_rows, stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` and the lambdas in it use it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words lying in windows of eight words that occur twice or more in the text, the first occurrence included."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: let(
            F.sort_array(F.transform(F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])),
                                     lambda x: x["i"])),
            # Each window adds what it reaches beyond the one before it.
            lambda at: F.aggregate(F.transform(at, lambda i, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), i - F.get(at, k - 1)))),
                                   F.lit(0).cast("long"), lambda total, n: total + n)))

    def hashed(values: Column, *steps: int) -> Column:
        return F.transform(values, lambda x, i: F.xxhash64(x, *[F.get(values, i + s) for s in steps]))

    # Three hashes of three words each, begun at words 0, 3 and 5, cover a window of eight.
    counted = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(hashed(h, 1, 2), lambda three: let(
        F.slice(hashed(three, 3, 5), F.lit(1), F.size(three) - (WINDOW - 1)),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(counted)


def with_base_counts(rows: DataFrame) -> DataFrame:
    """Add the counts that every document gets to rows with a non-NULL column `text`."""
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    return rows.withColumn("words", words).select(
        *rows.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))


def without(pattern: str) -> Column:
    return F.length(F.regexp_replace("text", pattern, ""))


#: Each rule's condition for rejecting a text, over the column `text` and the base counts.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: F.col("n_symbols") > 0.1 * F.col("n_words"),
    "word_length": lambda: ~(F.col("word_chars") / F.col("n_words")).between(2.5, 12),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.size(F.split("text", "\n")),
    "shouting": lambda: F.length("text") - without(r"\p{Lu}+") > 0.3 * F.col("word_chars"),
    "exclamations": lambda: F.regexp_count("text", F.lit("!+")) > 0.1 * F.col("n_words"),
    "few_letters": lambda: F.length("text") - without(r"[^\p{L}\x20\x09-\x0D]+") > 0.5 * F.col("word_chars"),
}


def cascade_order(counted: DataFrame, rules: dict[str, Callable[[], Column]]) -> list[str]:
    """Rule names by rejections per second on a sample with the base counts."""
    sample = stored(counted)

    def seconds_and_hits(condition: Column) -> tuple[float, int]:
        began = time.monotonic()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return time.monotonic() - began, hits

    for _ in range(2):  # the first run also compiles
        idle = seconds_and_hits(F.col("n_words") < 0)[0]
    worth = {}
    for name, rule in rules.items():
        took, hits = seconds_and_hits(rule())
        worth[name] = (hits + 1) / max(took - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: dict[str, Callable[[], Column]] | None = None,
          min_words: int = 20, max_repeat_pct: int = 30, sample_rows: int = 1000) -> DataFrame:
    """(doc_id, the base counts, base_failed, kept) for every document.

    base_failed: fewer than `min_words` words, or more than `max_repeat_pct` percent of them in repeated windows.
    kept: passes that and every rule. A NULL text counts as empty, so it fails. Repeated rows stay, each judged alike.
    """
    rules = RULES if rules is None else rules
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    order = cascade_order(with_base_counts(first_rows(rows, sample_rows)).where(~failed), rules)
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(rules[name](), False)
    return with_base_counts(rows).withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True)).drop("text")
