"""Quality rules recorded as one bit each, so that policies can change later.

:func:`rule_ledger` measures every text once and stores which rules it fails
as bits of one integer. A policy is a set of rules; applying another policy, or
asking what a rule costs, reads only the stored bits and never the texts.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but these characters.
SPACES = " \t\n\u000b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Rule name to failing condition, in bit order: new rules are added at the end.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 10 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 60 * F.col("n_lines"),
    "stuttering": lambda: 100 * F.col("n_stutters") > 25 * F.col("n_words"),
    "shouting": lambda: 100 * F.col("n_capitals") > 50 * F.col("n_words"),
}

#: Policy version to the rules that reject a document under it.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters", "n_capitals")


def rule_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in set(rules))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _covered_words(windows: Column) -> Column:
    """Number of words inside windows whose hash occurs at least twice."""
    keyed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated_starts(s: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(s, i - 1)["h"] == x["h"]).otherwise(False)
            return before | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(s, twin), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return _let(_let(keyed, repeated_starts), covered)


def _ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed`` beside ``row``, the whole input row."""
    text = docs.select(F.struct("*").alias("row"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    split = text.select(
        "*",
        F.filter(F.split("text", SPACE_RUN), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    measured = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w, i: (i > 0) & (w == F.get("words", F.greatest(i - 1, F.lit(0)))))).cast("long").alias("n_stutters"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capitals"),
        windows.alias("windows"),
    )
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered_words(F.col("windows"))).otherwise(0)
    # Adds nothing, but keeps Spark from moving a filter on the bits below the
    # measurements, where it would measure every text anew for each use.
    bits = F.monotonically_increasing_id() * 0
    for i, condition in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(condition(), F.lit(1 << i)).otherwise(0).cast("long"))
    return measured.withColumn("n_repeat_words", repeats.cast("long")).drop("windows").withColumn("failed", bits)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Every document's measurements and ``failed``, whose bit i is set when rule i fails.

    A null text counts as empty: all its measurements are 0. Windows are told
    apart by 64-bit hashes. Repeated rows are all returned; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    return _ledger(docs.select("doc_id", "text")).select("row.doc_id", *MEASURES, "failed")


def passing_documents(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` that pass every rule of the policy, as they are."""
    return _ledger(docs).where(passes(policy)).select("row.*")


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and failing nothing else.

    ``only_this`` is what leaving the rule out would let through. Rows are first
    counted per combination of bits, of which there are few.
    """
    mask = F.lit(rule_mask(POLICIES[policy])).cast("long")
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).cast("long").alias("bit")) for name in POLICIES[policy]
    ])
    each = patterns.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.rule", "r.bit")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("only_this"),
    )
