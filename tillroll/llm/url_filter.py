"""URL filtering by rules, and by what host and path names say where no rule fits.

Host names run words together. A unigram Viterbi search splits each distinct
name into its likeliest words, with word frequencies counted on the pages
themselves, and a multinomial naive Bayes model scores the words of host and
path. The pages that the rules decide are its examples.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.storage import stored

# (host, path, verdict): a rule fits a host and its subdomains, where the path begins so.
Rule = tuple[str, str, str]
# Longest word looked for in a host name, in characters.
LONGEST = 24


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a url; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as its text and verdict; null where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, begin, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(begin)
        text, verdict = F.when(fits, name + begin).otherwise(text), F.when(fits, decision).otherwise(verdict)
    return text, verdict


def _split(name: str, counts: dict[str, int], total: float) -> list[str]:
    """Likeliest words of a name; letters that form no known word stay together as one."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST), end):
            word = name[start:end]
            # An unknown word is the less likely the longer it is.
            chance = math.log(counts[word] / total) if word in counts else -math.log(total) - 2.5 * len(word)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented_names(names: DataFrame, texts: DataFrame) -> DataFrame:
    """``name`` and its ``words`` for each distinct ``name``.

    ``texts`` has one column of text whose words are counted. Only the parts of
    a name meet the counts, in a join, so neither table has to fit in memory.
    """
    counts = (texts.select(F.explode(F.regexp_extract_all(F.lower(texts[0]), F.lit("([a-z0-9]+)"), 1)).alias("part"))
              .where(F.length("part") <= LONGEST).groupBy("part").agg(F.count("*").alias("n")))
    names = stored(names.select("name").where("name <> ''").distinct())
    at = F.sequence(F.lit(1), F.length("name"))
    size = F.sequence(F.lit(2), F.lit(LONGEST))
    parts = names.select("name", F.explode(at).alias("at")).select("name", "at", F.explode(size).alias("size")).where(
        "at + size - 1 <= length(name)").select("name", F.expr("substring(name, at, size)").alias("part")).distinct()
    counts = stored(counts.join(parts.select("part").distinct(), "part"))
    total = float(counts.agg(F.sum("n")).first()[0] or 1)
    known = parts.join(counts, "part").groupBy("name").agg(F.map_from_entries(
        F.collect_list(F.struct("part", "n"))).alias("counts"))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split(name: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([_split(n, dict(c) if c is not None else {}, total + 1) for n, c in zip(name, counts, strict=True)])

    return names.join(known, "name", "left").select("name", split("name", "counts").alias("words"))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each row of ``pages``.

    The longest fitting rule decides. Elsewhere naive Bayes does: ``score`` is
    the log-odds of "block" for the words of host and path, and pages above
    zero are blocked. Null urls and those without ``://`` have an empty host and
    path, and like urls without a known word fall to the prior. Without examples
    of both verdicts the ``default`` holds. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = stored(pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
                  .select("*", rule.alias("rule"), verdict.alias("verdict")))
    names = urls.select(F.explode(F.split("host", r"[^a-z0-9]+")).alias("name"))
    split = segmented_names(names, pages.select(F.regexp_replace("html", "<[^>]*>", " ").alias("text")))

    # Pages of one host and path pattern share their words, so each pattern is scored once.
    pattern = F.regexp_replace(F.lower("path"), "[0-9]+", "0")
    patterns = stored(urls.groupBy("host", pattern.alias("pattern")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")))
    hosts = (patterns.select("host").distinct()
             .select("host", F.explode(F.split("host", r"[^a-z0-9]+")).alias("name")).where("name <> ''")
             .join(split, "name").select("host", F.explode("words").alias("word")))
    paths = patterns.select("host", "pattern", F.explode(F.split("pattern", r"[^\p{L}0-9]+")).alias("word")).where("word <> ''")
    words = stored(patterns.select("host", "pattern").join(hosts, "host").unionByName(paths)
                   .join(patterns, ["host", "pattern"]))

    per_word = words.groupBy("word").agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
    a, b, size = per_word.agg(F.sum("a"), F.sum("b"), F.count("*")).first()
    allowed, blocked = urls.agg(F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")).first()
    if not (a and b):
        scored = patterns.select("host", "pattern", F.lit(-1.0 if default == "allow" else 1.0).alias("score"))
    else:
        odds = F.log((F.col("b") + 1) / (b + size)) - F.log((F.col("a") + 1) / (a + size))
        sums = words.join(per_word.select("word", odds.alias("odds")), "word").groupBy("host", "pattern").agg(
            F.sum("odds").alias("odds"))
        scored = patterns.join(sums, ["host", "pattern"], "left").select(
            "host", "pattern", (F.coalesce("odds", F.lit(0.0)) + math.log(blocked / allowed)).alias("score"))
    return urls.withColumn("pattern", pattern).join(scored, ["host", "pattern"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
