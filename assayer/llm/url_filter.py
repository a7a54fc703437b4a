"""URL filtering by host rules and a weighted vocabulary.

A short list of allow and block rules decides first. Other urls are searched for
unwanted terms, all in one pass of an Aho-Corasick automaton: one strict term, or
two different soft ones, block the url. A naming term is strict in the host and
soft elsewhere: a site called after betting offers it, while a page may just
write about it. Harmless sites with such a name need an allow rule.

A term is written as its forms, separated by spaces; plurals are added. A form
counts only where no letter or digit touches it, except on a side with a ``*``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that block a url on their own: adult, gambling, medicine, advertising, piracy and spam.
STRICT = (
    "*porn porno* pornhub pornstar porntube", "xxx", "hentai", "nsfw", "milf", "blowjob", "camgirl", "sexcam", "escort",
    "*casino* kasino", "sportsbook", "slotmachine slot-machine",
    "viagra*", "cialis", "levitra",
    "adserver ad-server", "adclick ad-click", "adtrack adtracker adtracking ad-track ad-tracker ad-tracking", "doubleclick", "popunder",
    "warez", "keygen",
    "spam spamming spammed",
)
#: Terms that block a url if its host is named after them, and are soft elsewhere.
NAMING = (
    "adult", "sex sexy", "erotic erotica", "nude", "fetish", "swinger",
    "bet betting bettor", "gamble gambling gambler", "poker", "roulette", "baccarat", "jackpot", "lottery lotto",
    "ads ad.*", "advert adverts advertising",
    "payday", "torrent",
)
#: Terms of which two are needed.
SOFT = (
    "bonus", "cheap cheaper cheapest", "click clicking", "crack cracked cracking", "dating", "farm farming", "free", "loan", "pill",
    "win winner winning",
)
ENOUGH = 2


@dataclass(frozen=True)
class Rule:
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _plural(form: str) -> str:
    if form.endswith(("s", "x", "z", "ch", "sh")):
        return form + "es"
    return form[:-1] + "ies" if form.endswith("y") and form[-2:-1] not in tuple("aeiou") else form + "s"


class Vocabulary:
    """Sums the weights of the different terms found in a url."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str], naming: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        forms = {}
        for in_host, elsewhere, terms in ((1, 1, soft), (ENOUGH, 1, naming), (ENOUGH, ENOUGH, strict)):
            for term in terms:
                written = term.lower().split()
                for form in written + [_plural(f) for f in written if "*" not in f]:
                    text = form.strip("*")
                    forms[text] = (len(text), written[0], form.startswith("*"), form.endswith("*"), in_host, elsewhere)
        for text, form in forms.items():
            self._automaton.add_word(text, form)
        self._automaton.make_automaton()

    def weight(self, url: str | None) -> int:
        text = (url or "").lower()
        host = re.match(r"(?s).*?://[^/?#]*", text)
        host_end = host.end() if host else 0
        found = {}
        for last, (length, term, open_left, open_right, in_host, elsewhere) in self._automaton.iter(text) if len(self._automaton) else ():
            before, after = text[max(0, last - length):last - length + 1], text[last + 1:last + 2]
            if (open_left or not before.isalnum()) and (open_right or not after.isalnum()):
                found[term] = max(found.get(term, 0), in_host if last < host_end else elsewhere)
        return sum(found.values())


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT, naming: Sequence[str] = NAMING
) -> DataFrame:
    """Each page's host, path, deciding rule and verdict, ``allow`` or ``block``.

    Of several fitting rules the longest decides. A null url, or one without
    ``://``, has an empty host and path, which no rule fits; a null url is
    allowed. Repeated rows are all returned.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))

    @F.pandas_udf("long")
    def weight(urls: pd.Series) -> pd.Series:
        vocabulary = Vocabulary(strict, soft, naming)
        return urls.map(vocabulary.weight).astype("int64")

    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.when(weight("url") >= ENOUGH, "block").otherwise("allow")
    for r in reversed(ordered):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + r.host) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
