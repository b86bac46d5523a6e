"""Filter URLs with allow/block rules, falling back to a word-based classifier if no rule matches.

A unigram model segments concatenated names such as "bestcasinobonus" into words, and multinomial
naive Bayes scores the words of the host and path. The dictionary and weights are joined as
DataFrames, so the vocabulary is never truncated to fit in memory.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from math import log
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcord.operators.joins import broadcast_if_small, prepare_for_skew_join
from netcord.workspace import materialize, materialize_and_measure

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult, pharmacy, piracy and advertising sites.
SEED_WORDS = frozenset("""
    bets betting casino gambling jackpot poker roulette slots
    adult escort porn xxx
    cialis pills viagra
    keygen torrent warez
    ads adserver clickbait payday spam
    """.split())

SHORTEST_WORD, LONGEST_WORD = 3, 24
# Maximum length of a DNS label. Longer runs of letters are segmented in chunks of this length.
MAX_NAME_LENGTH = 63
# Minimum number of hosts that must share a label for it to count as a dictionary word.
MIN_HOSTS_PER_WORD = 3
# An out-of-vocabulary word costs as much as the rarest known word, plus this penalty per letter.
COST_PER_UNKNOWN_LETTER = log(26)


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seed_words: Collection[str] = SEED_WORDS,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, block_score) per row of `pages(page_id, url)`.

    The longest matching rule sets the verdict, and block rules win ties. If no rule matches, a URL
    is blocked when `block_score`, its naive Bayes probability, exceeds 0.5. The model is trained on
    all URLs with weak labels: blocked if they contain one of `seed_words`, otherwise allowed. Each
    word is counted once per host and class, regardless of how many pages the host has.

    The host follows the first '://', with ASCII letters lowercased; the path ends before '?' or '#'.
    Both are empty for a URL that is null or has no '://'. A URL without letters scores 0. Duplicate
    rows and null ids are kept, other columns are ignored, and empty input returns an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is '{ALLOW}' or '{BLOCK}'")
    url, pattern = F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase
    )
    # URLs that differ only in their paths' digits and punctuation share a `wording` key and score.
    parsed_urls = (
        pages.select(
            "page_id",
            host.alias("host"),
            F.regexp_extract(url, pattern, 2).alias("path"),
        )
        .withColumn("path_names", _extract_names(F.col("path")))
        .withColumn("wording", F.unhex(F.md5(F.concat_ws("/", "host", "path_names"))))
    )
    distinct_urls = materialize(
        parsed_urls.select("wording", "host", "path_names").distinct()
    )
    scores = _score_naive_bayes(_tokenize_urls(distinct_urls, seed_words), seed_words)

    score = F.coalesce("block_score", F.lit(0.0))
    rule = _match_longest_rule(rules)
    return parsed_urls.join(broadcast_if_small(scores), "wording", "left").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(score > 0.5, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        score.alias("block_score"),
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return (name, words) with the most likely (Viterbi) segmentation of each distinct name.

    `word_counts(word, count)` is the unigram model. An out-of-vocabulary substring is kept as a
    single unknown word. Ties go to the segmentation with the longer last word.
    Null and empty names are dropped.
    """
    dictionary, metrics = materialize_and_measure(
        word_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        total=F.sum("count"),
    )
    max_word_cost = log(max(metrics["total"] or 0, 2))
    names = names.select("name").filter(F.col("name") != "").distinct()
    span_costs = (
        names.selectExpr("name", "explode(sequence(0, length(name) - 1)) AS start")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({LONGEST_WORD}, len(name) - start))) AS size",
        )
        # Include the first letter as a span so that names with no known word are not dropped.
        .filter(f"size >= {SHORTEST_WORD} OR start + size = 1")
        .withColumn("word", F.expr("substr(name, start + 1, size)"))
        .join(dictionary, "word", "left")
        .filter("count IS NOT NULL OR size = 1")
        .selectExpr(
            "name", "struct(start, start + size AS stop) AS span", "size", "count"
        )
        .withColumn("cost", F.when(F.col("size") > 1, max_word_cost - F.log("count")))
        .groupBy("name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("span", "cost"))).alias("costs")
        )
    )
    return span_costs.select(
        "name", _viterbi(F.col("name"), F.col("costs"), max_word_cost).alias("words")
    )


def _viterbi(name: Column, costs: Column, max_word_cost: float) -> Column:
    """Return the lowest-cost segmentation. `best[n]` holds the solution for the first n letters."""

    def make_state(cost: Column, start: Column, words: Column) -> Column:
        return F.struct(cost.alias("cost"), start.alias("start"), words.alias("words"))

    def append_best_state(best: Column, stop: Column) -> Column:
        def make_candidate(prefix: Column, start: Column) -> Column:
            size = stop - start
            is_valid_length = (size >= SHORTEST_WORD) | (size == F.length(name))
            cost = F.coalesce(
                costs[F.struct(start.alias("start"), stop.alias("stop"))],
                F.when(is_valid_length, max_word_cost + COST_PER_UNKNOWN_LETTER * size),
                F.lit(float("inf")),
            )
            words = F.array_append(prefix["words"], F.substring(name, start + 1, size))
            return make_state(prefix["cost"] + cost, start, words)

        return F.array_append(best, F.array_min(F.transform(best, make_candidate)))

    initial = F.array(make_state(F.lit(0.0), F.lit(0), F.array().cast("array<string>")))
    stops = F.sequence(F.lit(1), F.length(name))
    return F.aggregate(
        stops, initial, append_best_state, lambda best: F.element_at(best, -1)["words"]
    )


def _extract_names(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"\p{{L}}{{1,{MAX_NAME_LENGTH}}}"), 0
    )


def _tokenize_urls(urls: DataFrame, seed_words: Collection[str]) -> DataFrame:
    """Return a (wording, site, word) row for every word of every URL.

    The dictionary is built from the URLs themselves: delimited words in paths and hyphenated host
    labels, and labels shared by several hosts. The seed words are added to it.
    """
    hyphenated = F.filter(F.split("host", r"\."), lambda label: label.contains("-"))
    unhyphenated = F.filter(F.split("host", r"\."), lambda label: ~label.contains("-"))
    delimited = F.concat(_extract_names(F.array_join(hyphenated, ".")), "path_names")
    names = urls.select(
        "wording",
        F.xxhash64("host").alias("site"),
        F.posexplode(
            F.array(_extract_names(F.array_join(unhyphenated, ".")), delimited)
        ).alias("apart", "all"),
    ).select("wording", "site", "apart", F.explode("all").alias("name"))
    seeds = urls.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(sorted(seed_words)).cast("array<string>")),
        F.lit(MIN_HOSTS_PER_WORD),
    )
    word_counts = (
        names.groupBy(F.col("name").alias("word"))
        .agg(F.count_distinct("site").alias("count"), F.max("apart").alias("apart"))
        .filter((F.col("apart") == 1) | (F.col("count") >= MIN_HOSTS_PER_WORD))
        .drop("apart")
        .union(seeds)
    )
    segmented = names.join(
        prepare_for_skew_join(segment_names(names, word_counts)), "name"
    )
    return materialize(
        segmented.select("wording", "site", F.explode("words").alias("word"))
    )


def _score_naive_bayes(tokens: DataFrame, seed_words: Collection[str]) -> DataFrame:
    """Return (wording, block_score). Counts are smoothed in proportion to their class size."""
    seed_matches = (
        tokens.filter(F.col("word").isin(*seed_words)).select("wording").distinct()
    )
    labelled = materialize(
        tokens.join(seed_matches.withColumn("seeded", F.lit(True)), "wording", "left")
        .select("site", "word", F.isnotnull("seeded").alias("seeded"))
        .distinct()
    )
    class_counts = [
        F.count_if("seeded").alias(BLOCK),
        F.count_if(~F.col("seeded")).alias(ALLOW),
    ]
    blocked_words, allowed_words = (
        count + 1 for count in labelled.agg(*class_counts).first()
    )
    blocked_sites, allowed_sites = (
        labelled.drop("word").distinct().agg(*class_counts).first()
    )

    def log_likelihood(count_col: str, total_words: int) -> Column:
        return F.log(
            F.col(count_col) / total_words + 1 / (blocked_words + allowed_words)
        )

    log_ratio = log_likelihood(BLOCK, blocked_words) - log_likelihood(
        ALLOW, allowed_words
    )
    weights = (
        labelled.groupBy("word")
        .agg(*class_counts)
        .select("word", log_ratio.alias("evidence"))
    )
    log_odds = F.sum("evidence") + log((blocked_sites + 1) / (allowed_sites + 1))
    return (
        tokens.join(prepare_for_skew_join(weights), "word")
        .groupBy("wording")
        .agg(F.round((1 + F.tanh(log_odds / 2)) / 2, 9).alias("block_score"))
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a (name, verdict) struct for the longest rule matching `host` and `path`, or null."""
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    )
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
