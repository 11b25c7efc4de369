"""URL filtering by rules and by a Bloom filter cascade, in DataFrame functions only.

A cascade answers membership in a list exactly for every key of a known universe.  Its first filter holds
the listed keys.  The second holds the other keys that the first wrongly accepts, the third the listed keys
that the second wrongly accepts, and so on until no mistake is left.  A few bits per listed key replace a
join of every URL with the list.

A list of more than ``MOST_LISTED`` keys is not turned into filters, which travel inside the query; it is
joined instead, with the same result.

Results for odd rows: a null URL, or one without ``://``, has an empty host and path and is not listed;
repeated rows get the same verdict; an empty list blocks nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.sources.tables import read_table

MOST_LISTED = 200_000
BITS_PER_KEY = 10
PROBES = 4

#: Host and path, verdict.  A rule holds for its host, all subdomains, and paths that start with its path.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: The list that the cascade encodes: hosts with one of these words between dots and hyphens, by category.
UNWANTED = {
    "adult": "adult adults camgirl camgirls erotic escort escorts hentai nude nudes porn porno sex sexy xxx",
    "betting": "bet bets betting bingo bookie bookies bookmaker bookmakers casino casinos gamble gambling jackpot jackpots "
               "lotto poker roulette slots wager wagers",
    "pharmacy spam": "cialis levitra pill pills tramadol viagra xanax",
    "fraud and malware": "malware phish phishing ransomware scam scams spyware",
    "spam": "spam spammer spammers",
    "pirated copies": "keygen keygens nulled warez",
}


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without one."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; null without one."""
    rule = verdict = F.lit(None).cast("string")
    for of_host, of_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(of_path)
        rule, verdict = F.when(fits, of_host + of_path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _bits_of(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(64 * words)) for i in range(PROBES)]


def _accepts(key: Column, level: int, words: list[int]) -> Column:
    """Whether the filter of a level, an array of 64-bit words, accepts a key."""
    stored = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    found = F.lit(True)
    for bit in _bits_of(key, level, len(words)):
        found = found & (F.getbit(F.get(stored, F.floor(bit / 64).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1)
    return found


def build_cascade(keys: DataFrame) -> list[list[int]]:
    """Filters for ``keys(key, listed)``, the whole universe with one row per key."""
    keys = keys.checkpoint()
    held, others = keys.where("listed"), keys.where("not listed")
    levels: list[list[int]] = []
    while size := held.count():
        level, words = len(levels), -(-size * BITS_PER_KEY // 64)
        bit = held.select(F.explode(F.array(*_bits_of(F.col("key"), level, words))).alias("bit"))
        filled = bit.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
        stored = [0] * words
        for row in filled.toLocalIterator():
            stored[row.word] = row.bits
        levels.append(stored)
        held, others = others.where(_accepts(F.col("key"), level, stored)), held
    return levels


def is_listed(key: Column, levels: list[list[int]]) -> Column:
    """Exact membership for every key of the universe that the cascade was built on.

    The first filter that refuses a key decides: the even ones hold listed keys, the odd ones others.
    """
    listed = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        listed = F.when(_accepts(key, level, levels[level]), listed).otherwise(level % 2 == 1)
    return listed


def filter_urls(pages: DataFrame, unwanted: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for ``pages(page_id, url)`` and a list ``unwanted(host)``."""
    parts = pages.select("page_id", host_of(F.coalesce("url", F.lit(""))).alias("host"), path_of(F.coalesce("url", F.lit(""))).alias("path"))
    listed = unwanted.where("host <> ''").select("host").distinct()
    if listed.limit(MOST_LISTED + 1).count() <= MOST_LISTED:
        universe = parts.select("host").distinct().join(listed.withColumn("listed", F.lit(True)), "host", "left")
        levels = build_cascade(universe.select(F.col("host").alias("key"), F.coalesce("listed", F.lit(False)).alias("listed")))
        judged = parts.withColumn("listed", is_listed(F.col("host"), levels))
    else:
        judged = parts.join(listed.withColumn("listed", F.lit(True)), "host", "left")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL; hosts named with an unwanted word are blocked unless a rule says otherwise."""
    pages = read_table(spark, data_dir, "pages")
    named = f"(^|[.-])({'|'.join(' '.join(UNWANTED.values()).split())})([.-]|$)"
    unwanted = pages.select(host_of(F.col("url")).alias("host")).where(F.col("host").rlike(named))
    return filter_urls(pages, unwanted, RULES)
