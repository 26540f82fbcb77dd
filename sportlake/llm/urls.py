"""URL filters: rules first, then naive Bayes over the words hidden in host names.

Host names run words together (``cheappills``).  A unigram model splits them by
Viterbi, and multinomial naive Bayes scores the host's words and the words of
the path.  It learns from the hosts themselves: one that holds a word of a
short seed list counts as unwanted, and the words around the seeds follow.
Each host counts once, however many pages it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportlake.llm.scratch import Scratch

#: Words that mark a host as unwanted.
SEED_WORDS = ("adult", "ads", "bet", "bets", "casino", "gambling", "malware", "phishing", "pills", "porn", "spam",
              "viagra", "warez", "xxx")
LONGEST_WORD = 24


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and path such as ``example.com/en/``; it holds for subdomains too."""

    site: str
    verdict: str

    def fits(self) -> Column:
        host, slash, path = self.site.partition("/")
        return (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(slash + path))


def parse_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for a null or a text without ``://``."""
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(host, capitals, capitals.lower()), "path": path})


class WordSplitter:
    """Splits a name into its likeliest words under a unigram model; unknown stretches stay whole.

    ``counts`` needs only the words that the names hold, if ``total`` gives the occurrences of all words.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None) -> None:
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {word: -math.log(n / total) for word, n in counts.items()}
        self.unknown = math.log(total) + 2

    def split(self, name: str) -> list[str]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - LONGEST_WORD), end):
                piece = name[start:end]
                # Unknown letters cost more the more there are, so that known words inside them are found.
                cost = self.cost.get(piece, self.unknown + 3.0 * len(piece))
                options.append((best[start] + cost, start))
            cost, start = min(options)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        return words[::-1]


#: All stretches of a name that may be a word.
STRETCHES = f"""array_distinct(flatten(transform(sequence(1, length(piece)), start ->
    transform(sequence(1, least({LONGEST_WORD}, length(piece) - start + 1)), size -> substr(piece, start, size)))))"""


def _split_pieces(pieces: DataFrame, model: DataFrame) -> DataFrame:
    """``(piece, word)`` for every word of each distinct ``piece``, split under the counts ``model(word, n)``."""
    total = model.agg(F.sum("n")).first()[0]
    known = (pieces.select("piece", F.explode(F.expr(STRETCHES)).alias("word")).join(model, "word")
             .groupBy("piece").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("counts")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("piece").to_pylist()
            rows = zip(names, batch.column("known").to_pylist(), batch.column("counts").to_pylist(), strict=True)
            words = [WordSplitter(dict(zip(known or (), counts or (), strict=True)), total).split(name)
                     for name, known, counts in rows]
            yield pa.RecordBatch.from_arrays([batch.column("piece"), pa.array(words, pa.list_(pa.string()))],
                                             names=["piece", "words"])

    return (pieces.join(known, "piece", "left").select("piece", "known", "counts")
            .mapInArrow(split, "piece string, words array<string>").select("piece", F.explode("words").alias("word")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], seeds: Sequence[str] = SEED_WORDS) -> DataFrame:
    """Verdict for every row of ``pages(page_id, url)``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest rule that
    fits, else null), ``verdict`` (``allow`` or ``block``: the rule's, else
    the classifier's) and ``odds`` (log odds of block).

    A null or malformed url has an empty host and path, no rule and the
    verdict allow.  Repeated rows are judged alike; other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    parsed = parse_urls(pages.select("page_id", "url"))
    hosts = scratch.store(parsed.where("host <> ''").select("host").distinct())

    pieces = hosts.select(F.explode(F.expr("regexp_extract_all(host, '[a-z]+', 0)")).alias("word")).groupBy("word")
    # A piece that only one host has may itself be several words run together.
    common = pieces.agg(F.count("*").alias("n")).where((F.col("n") > 1) & ~F.col("word").isin(*seeds))
    model = scratch.store(common.union(pages.sparkSession.createDataFrame([(seed, 10) for seed in seeds], "word string, n long")))
    # The last label, such as org, says nothing about one host.
    named = hosts.select("host", F.explode(F.expr(
        "regexp_extract_all(regexp_extract(host, '(?s)^(.*)[.][^.]*$', 1), '[a-z]+', 0)")).alias("piece"))
    split = scratch.store(_split_pieces(named.select("piece").distinct(), model))
    of_hosts = scratch.store(named.join(split, "piece").select("host", "word").distinct())

    unwanted = of_hosts.where(F.col("word").isin(*seeds)).select("host", F.lit(1).alias("bad")).distinct()
    path_words = F.explode(F.expr("array_distinct(regexp_extract_all(lower(path), '[a-z]+', 0))"))
    on_hosts = parsed.where("host <> ''").select("host", "path").distinct().select(
        "host", path_words.alias("word")).distinct().withColumn("word", F.concat(F.lit("/"), "word"))
    counts = scratch.store(of_hosts.union(on_hosts).join(unwanted, "host", "left").groupBy("word").agg(
        F.count("*").alias("n"), F.count("bad").alias("bad")))
    n_hosts, n_bad = hosts.count(), unwanted.count()
    prior = math.log((n_bad + 1) / (n_hosts - n_bad + 1))
    seen = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
                      F.coalesce(F.sum(F.col("n") - F.col("bad")), F.lit(0)).alias("good")).first()
    odds = counts.select("word", (F.log((F.col("bad") + 0.5) / (seen.bad + 0.5 * seen.words))
                                  - F.log((F.col("n") - F.col("bad") + 0.5) / (seen.good + 0.5 * seen.words))).alias("odds"))

    host_odds = of_hosts.join(odds, "word").groupBy("host").agg(F.sum("odds").alias("of_host"))
    paths = parsed.where("host <> ''").select("path").distinct()
    path_odds = (paths.select("path", path_words.alias("word")).withColumn("word", F.concat(F.lit("/"), "word"))
                 .join(odds, "word").groupBy("path").agg(F.sum("odds").alias("of_path")))
    # Rounded, as the order in which odds are added up may differ from run to run.
    total = F.round(prior + F.coalesce("of_host", F.lit(0.0)) + F.coalesce("of_path", F.lit(0.0)), 9)
    scored = parsed.join(host_odds, "host", "left").join(path_odds, "path", "left").select(
        F.col("page_id").cast("long"), "host", "path", F.when(F.col("host") == "", prior).otherwise(total).alias("odds"))
    rule, verdict = F.lit(None).cast("string"), F.when((F.col("odds") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    for each in sorted(rules, key=lambda r: len(r.site)):
        rule, verdict = F.when(each.fits(), each.site).otherwise(rule), F.when(each.fits(), each.verdict).otherwise(verdict)
    return scored.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "odds")
