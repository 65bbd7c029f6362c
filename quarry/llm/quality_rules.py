"""Quality rules over whole texts, applied as a cascade that stops at the first rule that rejects a text.

All measures and rules are SQL expressions.  A rejected text costs no more
rules, so their order matters: each rule's cost and the share of texts that it
rejects are estimated on a sample, and the rules that reject most for their
cost go first.  The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

WINDOW = 8  # words that count as repeated when they stand in the text again
SAMPLE_ROWS = 4000
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"

# SQL conditions over a text and its measures; each rejects the texts for which it is true.
LINES = r"size(split(text, '\n'))"
RULES = {
    "short or long words": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": f"2 * n_dup_lines > {LINES}",
    "few words with letters": r"10 * regexp_count(text, r'[^ \t-\r]*\p{L}[^ \t-\r]*') < 6 * n_words",
    "lines cut off": rf"10 * regexp_count(text, r'(?m)(\.\.\.|…)[ \t\r]*$') > 3 * {LINES}",
    "bullet list": rf"10 * regexp_count(text, r'(?m)^[ \t]*[-*•‣●][ \t]') > 9 * {LINES}",
    "placeholder text": "text ilike '%lorem ipsum%'",
    "broken encoding": r"100 * regexp_count(text, r'[\x{FFFD}\x00-\x08]') > word_chars",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """How many words stand in a window of ``width`` words that occurs again, overlaps counted once.

    Windows are compared by a 64-bit hash.  Most texts repeat none, which one
    pass over the hashes tells; only the others are sorted.
    """
    starts = F.sequence(F.lit(0), F.size(words) - width)
    windows = let(F.transform(words, lambda w: F.xxhash64(w)),
                  lambda h: F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(width)))))
    none = F.lit(0).cast("bigint")

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = let(placed, lambda p: F.filter(p, lambda x, i: F.coalesce(
            (F.get(p, i - 1)["hash"] == x["hash"]) | (F.get(p, i + 1)["hash"] == x["hash"]), F.get(p, i - 1)["hash"] == x["hash"],
            F.get(p, i + 1)["hash"] == x["hash"], F.lit(False))))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["at"])), F.struct(none.alias("words"), F.lit(0).alias("end")),
            lambda s, at: F.struct((s["words"] + at + width - F.greatest(at, s["end"])).alias("words"), (at + width).alias("end")),
            lambda s: s["words"])

    found = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(none))
    return F.when(F.size(words) > width, found).otherwise(none)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of every whole text; a null text has none of anything.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier line) and
    ``n_repeat_words``.  Columns of these names are replaced.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    size = lambda array: F.size(array).cast("bigint")
    of_words = let(words_of(text), lambda w: F.struct(
        size(w).alias("n_words"), F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    found = docs.withColumns({
        "n_words": of_words,
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: size(x) - size(F.array_distinct(x))),
    })
    parts = ("word_chars", "n_repeat_words", "n_words")
    return found.withColumns({name: F.col("n_words")[name] for name in parts})


def judged(docs: DataFrame, rules: dict[str, str] | None = None, exempt: str = "false", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with their measures and ``rejected_by``: the name of a rule that rejects the text, or null if none does.

    ``rules`` are SQL conditions over ``text`` and the measures (``RULES`` by
    default).  Where several reject a text, the one named is whichever the
    cascade met first.  Rows for which the condition ``exempt`` is true run no
    rules.  Empty and null texts have no words, and none of ``RULES`` rejects
    them; repeated rows are judged alike.
    """
    rules = RULES if rules is None else rules
    rows = measured(docs, text_col)
    judge = first_failure(rules, order_rules(docs, rules, text_col, sample_rows))
    return rows.withColumn("rejected_by", F.when(~F.expr(exempt), judge))


def order_rules(docs: DataFrame, rules: dict[str, str], text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The names of ``rules``, those first that reject the most of about ``sample_rows`` random rows for the time they take."""
    drawn = docs.select(docs[text_col].alias("text")).sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=7)
    sample = stored(measured(drawn), "rule-sample")
    worth = {}
    for name, rule in rules.items():
        seconds = []
        for _ in range(2):  # the first run also compiles the rule
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
            seconds.append(time.perf_counter() - began)
        worth[name] = (rejected + 0.5) / min(seconds)
    return sorted(rules, key=worth.get, reverse=True)


def first_failure(rules: dict[str, str], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects the row, or null; the rules after it are not evaluated."""
    cases = " ".join(f"when {rules[name]} then '{name}'" for name in order)
    return F.expr(f"case {cases} end") if order else F.lit(None).cast("string")
