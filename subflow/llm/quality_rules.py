"""Quality rules as a ledger: measure every text once, keep one failure bit per rule, decide later.

A policy is a named, versioned set of rules. Applying one, or finding out what each of its rules
removes, only reads the ledger's bits. Everything here is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
_TRIMMED = " \t\n\x0b\x0c\r"

#: Each rule and the condition, over the measurements, under which a text fails it. A rule's place is its bit.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "duplicate_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
    "capitals": lambda: 10 * F.col("n_capitals") > 4 * F.col("word_chars"),
    "exclamations": lambda: 5 * F.col("n_exclamations") > F.col("n_words"),
}

#: Rules of each policy version. A published version never changes; new rules make a new one.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "2024-1": ("few_words", "repeated_words", "symbols", "duplicate_lines", "word_length", "capitals", "exclamations"),
}
LATEST = "2024-1"
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once and use it several times, also inside of functions over arrays."""
    return F.transform(F.array(value), use)[0]


def policy_mask(version: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[version])


def _repeated_words(words: Column) -> Column:
    """Words inside of three-word windows that the text has at least twice.

    Windows are compared by a 64-bit hash. Sorting them puts equal ones side by side, so the work
    stays close to linear in texts of any length; texts without equal windows are not sorted.
    """
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def marks(rows: Column) -> Column:
            twice = lambda x, i: (x["h"] == F.get(rows, i - 1)["h"]) | (x["h"] == F.get(rows, i + 1)["h"])
            return F.transform(F.filter(rows, lambda x, i: F.coalesce(twice(x, i), F.lit(False))), lambda x: x["i"])

        spread = F.flatten(F.transform(let(ordered, marks), lambda i: F.array(i, i + 1, i + 2)))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.size(F.array_distinct(spread)))

    def windows(w: Column) -> Column:
        hashes = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(hashes, 1, F.greatest(F.size(w) - 2, F.lit(0)))

    return let(let(words, windows), covered)


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word: how many there are, and how many equal an earlier one."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(_TRIMMED)) != "")
    return let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))


def _count(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failures``, one bit for each rule that the text fails.

    Words are runs of characters other than ASCII white space. A null or empty text has no words and
    fails ``few_words``. Input columns with the names of added ones are replaced.
    """
    others = [c for c in documents.columns if c not in (*MEASUREMENTS, "failures")]
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, SPACE), "")
    measured = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    rows = documents.select(
        *others, measured.alias("n_words"), _duplicate_lines(whole).alias("n_lines"),
        _count(whole, r"[^#*$%&|<>]+").alias("n_symbols"), _count(whole, "[^A-Z]+").alias("n_capitals"),
        _count(whole, "[^!]+").alias("n_exclamations"))
    rows = rows.select(
        *others, "n_words.n_words", "n_words.word_chars", "n_symbols", F.col("n_lines.n").alias("n_lines"),
        F.col("n_lines.dup").alias("n_dup_lines"), "n_words.n_repeat_words", "n_capitals", "n_exclamations")
    failures = sum((F.when(failed(), F.lit(1 << i)).otherwise(0) for i, failed in enumerate(f for f in RULES.values())), F.lit(0))
    return rows.withColumn("failures", failures.cast("long"))


def passes(version: str = LATEST) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(rows: DataFrame, version: str = LATEST) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only this rule removes.

    Rows are first counted by failure bits, so the aggregation handles one row per combination of
    rules at most, however many texts there are.
    """
    mask = policy_mask(version)
    counted = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    each = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                               for i, rule in enumerate(RULES) if rule in POLICIES[version])))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        counted.select("bits", "n", each.alias("r")).groupBy(F.lit(version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
             F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_this"))
    )
