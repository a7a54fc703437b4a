"""Secrets in texts: three fixed forms, and strings that are too random.

The fixed forms are assignments such as ``api_key = ...``, cloud access ids and
long hexadecimal strings. Beside them, every long mixed string is a candidate:
a window slides over it, the counts of the characters in the window are kept up
to date as one enters and one leaves, and a window with high Shannon entropy for
its kind of characters marks the string. Strings matching the allow-list, such
as UUIDs and names made of words, are not reported by entropy.

Everything is built from DataFrame functions. Positions count code points, and
ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
#: A maximal run with a digit, or with both upper and lower case; other runs are words or paths.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})"
    r"(?=[A-Za-z+/_-]*[0-9]|(?=[a-z+/_-]*[A-Z])[A-Z+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}"
)

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
#: Bits per character that a window must reach, by the characters of the string.
MIN_ENTROPY = {"hex": 3.0, "letters": 3.55, "mixed": 3.6}
#: Fails where six consonants follow each other, as they do in few words; digraphs count once.
SPEAKABLE = r"(?![A-Z]*[a-z]*(?>sch|[cgpst]h|ck|ng|[bcdfghjklmnpqrstvwxz]){6})"
#: A word, perhaps with a short number (utf8), or a number, perhaps with a unit (10ms).
SLUG_PART = rf"(?:{SPEAKABLE}[a-z]+[0-9]{{0,4}}|[0-9]+[a-z]{{0,2}})"
#: Words of two letters, and common abbreviations without a vowel.
SHORT_WORD = (
    r"(?i:an|as|at|by|do|de|el|en|et|ex|go|id|if|im|in|io|is|it|la|le|my|no|of|on|or|py|so|to|un|up|us|we|zu"
    r"|cfg|cmd|css|csv|ctx|html|https?|msg|pdf|ptr|sql|src|str|tmp|txt|xml)(?![a-z])"
)
#: A word with a vowel, after capitals or none; capitals alone; or one or two small letters.
CASED_WORD = (
    rf"(?:{SHORT_WORD}|(?=[A-Z]*[a-z]*[aeiouy]|[A-Z]*[AEIOUY][a-z]){SPEAKABLE}[A-Z]*[a-z]{{2,}}"
    r"|[A-Z]++s?(?![A-Za-z])|[a-z]{1,2}(?![a-z]))"
)
#: Strings that look random but are no secrets.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|x{6,}",
    rf"^{SLUG_PART}(?:[/_-]{SLUG_PART}){{2,}}+$",
    # Names such as parseHttpResponse or Some/Long-Path; random letters have more runs of capitals.
    rf"^(?!(?>.*?[A-Z]{{2,}}+(?=[a-z])){{3}})(?:[+/_-]*+{CASED_WORD})++[+/_-]*$",
)

SPAN = "struct<start:bigint,kind:int,stop:bigint>"


def _spans(text: Column, pattern: str, kind: int, value_group: int, least: int) -> Column:
    """Spans of the matches whose value has ``least`` characters or more."""
    parts = F.struct(
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("sizes"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)), F.length).alias("values"),
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

    def located(p: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            begin = state["at"] + F.get(p["gaps"], i)
            end = begin + F.get(p["sizes"], i)
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("stop"))
            kept = F.when(F.get(p["values"], i) >= least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
            return F.struct(end.alias("at"), F.concat(state["out"], kept).alias("out"))

        return F.aggregate(F.sequence(F.lit(0), F.size(p["sizes"]) - 1), start, step, lambda s: s["out"])

    found = F.transform(F.array(parts), located)[0]
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def highest_window_entropy(string: Column) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of the string.

    Only letters, digits and ``+/_-`` may occur. Strings shorter than a window
    have no window and give 0.
    """
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)])
    zeros = F.array_repeat(F.lit(0), len(alphabet))
    slots = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    state = F.struct(zeros.alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def slide(places: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            enters = F.get(places, i)
            leaves = F.when(i >= WINDOW, F.get(places, F.greatest(i - WINDOW, F.lit(0)))).otherwise(-1)
            n_in = F.get(s["counts"], enters)
            n_out = F.coalesce(F.get(s["counts"], leaves), F.lit(0))
            change = F.get(weight, n_in + 1) - F.get(weight, n_in) + F.when(n_out > 0, F.get(weight, n_out - 1) - F.get(weight, n_out)).otherwise(0.0)
            total = s["sum"] + F.when(enters == leaves, 0.0).otherwise(change)
            counts = F.transform(s["counts"], lambda c, j: c + F.when(j == enters, 1).otherwise(0) - F.when(j == leaves, 1).otherwise(0))
            entropy = F.when(i >= WINDOW - 1, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(0.0)
            return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(s["best"], entropy).alias("best"))

        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), state, step, lambda s: s["best"])

    return F.when(F.length(string) >= WINDOW, F.transform(F.array(slots), slide)[0]).otherwise(0.0)


def _is_random(string: Column, allowed: Sequence[str]) -> Column:
    least = F.when(string.rlike("^[0-9a-fA-F]+$"), MIN_ENTROPY["hex"]).when(string.rlike("[0-9]"), MIN_ENTROPY["mixed"]).otherwise(MIN_ENTROPY["letters"])
    listed = F.lit(False)
    for pattern in allowed:
        listed = listed | string.rlike(pattern)
    return F.when(listed, False).otherwise(highest_window_entropy(string) >= least)


def _with_spans(docs: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """``text`` and ``spans`` beside ``row``, the whole input row."""
    text = docs.select(F.struct("*").alias("row"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    t, none = F.col("text"), F.array().cast(f"array<{SPAN}>")
    found = text.select(
        "row", "text",
        F.concat(_spans(t, ASSIGN, 0, 2, 12), _spans(t, ACCESS, 1, 0, 18), _spans(t, HEX, 2, 0, 16)).alias("fixed"),
        _spans(t, CANDIDATE, 3, 0, WINDOW).alias("candidates"),
    )
    alone = F.filter("candidates", lambda c: ~F.exists("fixed", lambda f: (f["start"] <= c["start"]) & (c["stop"] <= f["stop"])))
    random = F.filter(
        alone, lambda c: _is_random(F.substring(t, c["start"].cast("int") + 1, (c["stop"] - c["start"]).cast("int")), allowed)
    )
    return found.select("row", "text", F.array_sort(F.concat("fixed", F.when(F.size("candidates") > 0, random).otherwise(none))).alias("spans"))


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Each document's ``spans``: an array of (start, kind, stop), in that order.

    ``kind`` is an index into KINDS. Within a kind, matches are leftmost and do
    not overlap; different kinds may overlap. Strings found by entropy are left
    out only where one fixed form covers them completely. A null text counts as empty and has no
    spans. Returns ``doc_id``, ``text`` and ``spans`` of every row.
    """
    return _with_spans(docs.select("doc_id", "text"), allowed).select("row.doc_id", "text", "spans")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"].cast("int") + 1, (s["start"] - state["at"]).cast("int"))
        piece = F.when(s["start"] >= state["at"], F.array(gap, F.lit(mark))).otherwise(F.array().cast("array<string>"))
        first = (F.size(state["out"]) == 0) | (s["start"] >= state["at"])
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"), F.when(first, F.concat(state["out"], piece)).otherwise(state["out"]).alias("out"))

    def finish(state: Column) -> Column:
        rest = F.substring(text, state["at"].cast("int") + 1, F.length(text))
        return F.concat(F.array_join(state["out"], ""), rest)

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def redact_documents(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """The rows of ``docs`` with their secrets replaced; ``n_chars``, if there, follows the text."""
    clean = _with_spans(docs, allowed).select("row", F.when(F.col("row.text").isNotNull(), redact(F.col("text"), F.col("spans"))).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
