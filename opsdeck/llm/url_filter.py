"""Allow and block verdicts for urls: written rules first, then a classifier of the words in the url.

Host names run words together, and so do some paths.  Each run of letters is split into
the most likely sequence of words (Viterbi over single-word frequencies taken from titles,
paths and hyphenated hosts), and a multinomial naive Bayes model scores the words of host
and path.  Only distinct names and distinct combinations of them are worked on, so a host
with a third of all pages costs no more than any other.
"""

from __future__ import annotations

from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest word that a part of a host is split into.
LONGEST_WORD = 20
#: Letters of a name in which words are searched at a time.
STRETCH = 200
#: Groups that the urls with one name are dealt into when they meet its odds.
GROUPS = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that mark a host as an example of what to block.
BLOCKED_TOPICS = ("adult", "ads", "bet", "bets", "casino", "escort", "gambling", "lottery", "malware", "phishing",
                  "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits; NULL where none does.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A rule fits its host and
    all subdomains if the path starts with the rule's path, which begins with ``/``.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def split_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Most likely words that make up ``name``, a word's chance being its share of ``total``.

    A stretch that is no known word may stand too, at a chance that falls tenfold
    with each letter.  Of equally likely splits, the one with the longer last word wins.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = counts.get(name[start:end])
            chance = log(count / total) if count else -log(total) - (end - start) * log(10)
            options.append((best[start][0] + chance, -start))
        chance, start = max(options)
        best.append((chance, -start))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def _words(text: Column) -> Column:
    """Runs of letters, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def word_counts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(word, count) over titles and paths of all pages, and the hyphenated parts of each different host.

    A run-together name must not pass for a word because it names a site: undivided
    parts of a host don't count, nor does their repetition in the site's own titles and paths.
    """
    title = F.regexp_extract(html_col, r"(?is)<title[^>]*>([^<]*)", 1)
    host = url_host(url_col)
    texts = pages.select(F.regexp_extract_all(host, F.lit(r"(?<![\p{L}-])\p{L}+(?![\p{L}-])"), F.lit(0)).alias("names"),
                         _words(F.concat_ws(" ", url_path(url_col), title)).alias("words"))
    written = texts.select(F.explode(F.filter("words", lambda w: ~F.array_contains("names", w))).alias("word"))
    parts = F.regexp_extract_all("host", F.lit(r"(?<!\p{L})\p{L}+(?=-)|(?<=-)\p{L}+"), F.lit(0))
    joined = pages.select(host.alias("host")).where(F.contains("host", F.lit("-"))).distinct().select(
        F.explode(parts).alias("word"))
    return written.union(joined).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def name_words(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for distinct runs of letters (column ``name``), each split into words.

    Only the words that occur inside a name are joined to it, so no task needs the
    whole vocabulary.  Long names are searched in stretches, which overlap by the longest word.
    """
    total = counts.agg(F.sum("count")).first()[0] or 1
    firsts = F.sequence(F.lit(1), F.length("name"), F.lit(STRETCH))
    keyed = names.select(F.sha2("name", 256).alias("key"), "name")
    stretches = keyed.select("key", F.explode(F.transform(
        firsts, lambda i: F.substring(F.col("name"), i, F.lit(STRETCH + LONGEST_WORD - 1)))).alias("part"))
    inside = F.flatten(F.transform(F.sequence(F.lit(1), F.length("part")), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("part") - i + 1)),
        lambda size: F.substring(F.col("part"), i, size))))
    found = stretches.select("key", F.explode(F.array_distinct(inside)).alias("word")).join(counts, "word").groupBy("key").agg(
        F.collect_set(F.struct("word", "count")).alias("known"))

    @F.arrow_udf("array<string>")
    def split(name: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([split_words(n.as_py(), {k["word"]: k["count"] for k in ks.as_py() or ()}, total)
                         for n, ks in zip(name, known, strict=True)], pa.list_(pa.string()))

    return keyed.join(found, "key", "left").select("name", split("name", "known").alias("words"))


def _scores(urls: DataFrame, in_names: DataFrame, smoothing: float) -> DataFrame:
    """(host, path_names, score) by naive Bayes learned from ``urls``, whose ``bad`` says which to block."""
    each = urls.select("host", "path_names", "pages", "bad", F.explode(F.concat(_words(F.col("host")), "path_names")).alias("name"))
    bad_pages = F.sum(F.when(F.col("bad"), F.col("pages")).otherwise(0)).alias("bad")
    good_pages = F.sum(F.when(F.col("bad"), 0).otherwise(F.col("pages"))).alias("good")
    by_name = each.groupBy("name").agg(bad_pages, good_pages)
    # Learned once from each name, so that a single endless name can't outweigh all others.
    by_word = by_name.join(in_names.distinct(), "name").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).checkpoint()
    bad, good, size = by_word.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    bad_all, good_all = urls.agg(bad_pages, good_pages).first()
    prior = log(((bad_all or 0) + smoothing) / ((good_all or 0) + smoothing))
    odds = F.log((F.col("bad") + smoothing) / ((bad or 0) + smoothing * size + smoothing)) - F.log(
        (F.col("good") + smoothing) / ((good or 0) + smoothing * size + smoothing))
    name_odds = in_names.join(by_word.select("word", odds.alias("odds")), "word").groupBy("name").agg(F.sum("odds").alias("odds"))
    # A name such as "com" stands in nearly every url, so its urls are dealt into groups.
    dealt = each.withColumn("group", F.pmod(F.xxhash64("host", "path_names"), F.lit(GROUPS)).cast("int"))
    copies = name_odds.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    return dealt.join(copies, ["name", "group"]).groupBy("host", "path_names").agg((F.sum("odds") + prior).alias("score"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", topics: tuple[str, ...] = BLOCKED_TOPICS, smoothing: float = 1.0) -> DataFrame:
    """Verdict on every page: (id, host, path, rule, verdict, score).

    The longest rule that fits decides.  Elsewhere naive Bayes does: hosts with one of
    ``topics`` among their words are the examples to block and all others the examples
    to allow, counted over all pages.  Every other word of the blocked hosts and of their
    paths is learned too, so a host without a listed word is blocked if its words are
    mostly theirs.  The urls blocked that way are examples for a second and last model.  Run-together names are split in hosts and paths alike, and a word
    counts as often as it stands in a url; within one name it is learned once.  ``score`` is the log odds for blocking, and a
    url is blocked above 0.  A url without letters in host and path is allowed unless a rule
    says otherwise, with score 0.
    """
    judged = pages.select(F.col(id_col).alias("id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"),
                          F.array_sort(_words(url_path(url_col))).alias("path_names"))
    kinds = judged.groupBy("host", "path_names").agg(F.count(F.lit(1)).alias("pages")).checkpoint()
    in_hosts = kinds.select("host").distinct().select("host", F.explode(_words(F.col("host"))).alias("name"))
    names = in_hosts.select("name").union(kinds.select(F.explode("path_names"))).distinct().checkpoint()
    words = name_words(names, word_counts(pages, url_col, html_col).checkpoint()).checkpoint()
    listed = words.where(F.arrays_overlap("words", F.array(*map(F.lit, topics)))).select("name")
    bad_hosts = in_hosts.join(listed, "name", "left_semi").select("host").distinct().withColumn("bad", F.lit(True))
    known = kinds.join(bad_hosts, "host", "left").withColumn("bad", F.coalesce("bad", F.lit(False))).checkpoint()

    in_names = words.select("name", F.explode("words").alias("word"))
    first = _scores(known, in_names, smoothing)
    # Urls that only the first model blocks would otherwise teach the second that their words are harmless.
    again = known.join(first, ["host", "path_names"], "left").select(
        "host", "path_names", "pages", (F.col("bad") | (F.coalesce("score", F.lit(0.0)) > 0)).alias("bad")).checkpoint()
    scores = _scores(again, in_names, smoothing)
    scored = judged.join(scores, ["host", "path_names"], "left")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    score = F.coalesce("score", F.lit(0.0))
    return scored.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, F.when(score > 0, "block").otherwise("allow")).alias("verdict"),
                         score.alias("score"))
