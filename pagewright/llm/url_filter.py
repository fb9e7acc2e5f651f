"""URL filter rules found through their rarest literal token.

A rule is a regular expression with the literal tokens every matching url must
contain. Rules are indexed by whichever of those tokens is rarest among the urls
to judge, so a url -- split into tokens once -- fetches only the few rules it could
match, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters and digits are tokens of their own, since a blocked word may stand next to a number.
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+")

#: Words of site names that are blocked when no listing decides. A listing can allow a site that one of them hits by mistake.
BLOCKED_WORDS = (
    # gambling
    "baccarat", "bets", "betting", "bingo", "blackjack", "bookmaker", "casino", "casinos", "gambling", "jackpot", "poker", "roulette", "slots", "sportsbook",
    # pills
    "cialis", "levitra", "pills", "tramadol", "viagra", "xanax",
    # adult
    "adult", "camgirls", "erotic", "escorts", "hentai", "milf", "nude", "nudes", "porn", "porno", "sex", "xxx",
    # advertising
    "ads", "adserver", "adservice", "adtech", "clickbank", "popads", "popunder",
    # spam
    "linkfarm", "spam", "spammer", "warez",
)


def url_tokens(text: str) -> frozenset[str]:
    return frozenset(t.lower() for t in TOKEN.findall(text))


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in ``host + path``; of several matches the highest ``weight`` wins."""

    name: str
    pattern: str
    verdict: str
    weight: int
    listed: bool

    @property
    def tokens(self) -> frozenset[str]:
        """The tokens that every match holds whole: not the end of a listing, nor digits at the ends of a word, which may go on."""
        cut = r"(?:[A-Za-z]+|[0-9]+)\Z" if self.listed else r"\A[0-9]+|[0-9]+\Z"
        return url_tokens(re.sub(cut, "", self.name))


def listing(verdict: str, prefix: str) -> Rule:
    """A rule for a host with all its subdomains and every path under a prefix, written ``host/path``."""
    host, slash, path = prefix.partition("/")
    pattern = rf"^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}"
    return Rule(prefix, pattern, verdict, len(prefix), True)


def blocked_word(word: str) -> Rule:
    """A rule for hosts that hold a word between dots, dashes or digits; listings go before it."""
    return Rule(word, rf"^(?:[^/]*[^a-z/])?{re.escape(word)}(?![a-z])[^/]*(?:/|$)", "block", 0, False)


def token_counts(pages: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many urls hold each of the given tokens; the result is as large as the rule list."""
    found = pages.select(F.explode(F.array_intersect(
        F.regexp_extract_all(F.lower("url"), F.lit(f"({TOKEN.pattern})")), F.array(*map(F.lit, sorted(tokens))))).alias("token"))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


def index_rules(rules: list[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """The rules under their rarest token; rules without a token, under the empty string, meet every url."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the deciding listing), ``verdict`` and ``matched``.

    Of the listings that fit a url the longest decides, and of equally long ones the first by
    name; without one, a matching word rule decides; without either, ``default``. ``matched``
    names the deciding rule of either kind. A null url, or one without ``://``, has an empty
    host and path, which no rule fits. Repeated rows are judged alike and all returned.
    """
    index = index_rules(rules, token_counts(pages, set().union(*(r.tokens for r in rules)) or {""}))

    @F.pandas_udf("host string, path string, rule string, verdict string, matched string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        compiled = {t: [(r, re.compile(r.pattern)) for r in group] for t, group in index.items()}
        out = []
        for url in urls:
            host, path = split_url(url)
            site = host + path
            fits = [rule for token in {"", *url_tokens(site)} for rule, pattern in compiled.get(token, ())
                    if pattern.search(site)]
            best = min(fits, key=lambda r: (-r.weight, r.name), default=None)
            out.append((host, path, best.name if best and best.listed else None,
                        best.verdict if best else default, best.name if best else None))
        return pd.DataFrame(out, columns=["host", "path", "rule", "verdict", "matched"])

    return pages.select("page_id", judge("url").alias("judged")).select("page_id", "judged.*")
