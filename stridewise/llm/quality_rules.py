"""Quality rules whose cutoffs are proven on labelled documents.

Every rule compares one statistic of a text with a cutoff. Rejecting a good
document is the risk; ``risk`` bounds the share of a stratum's good documents that all
rules together reject, and each rule has an equal part of it. For each stratum and rule
the cutoffs are tried from the loosest to the strictest on all documents labelled good;
a cutoff is accepted while an exact binomial test shows that the rule keeps to its part.
The error level of the tests is divided by the number of rules and strata, and trying
cutoffs in a fixed order needs no further correction, so with probability
``1 - error`` no stratum exceeds its risk. A rule without an accepted cutoff rejects
nothing in that stratum.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log, pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.llm.common import known_labels

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Cutoffs of each statistic, loosest first; a text above the cutoff is rejected
CUTOFFS = {
    "symbol_share": [0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03],
    "repeated_line_share": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2],
    "repeated_word_share": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2],
    "shout_share": [0.5, 0.3, 0.2, 0.1, 0.05, 0.03],
    "mean_word_length": [40.0, 25.0, 20.0, 15.0, 12.0],
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it.

    It also keeps a filter on the result in one piece: the optimizer would copy a
    plain column's expression to each place that uses it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside a five-word window that occurs twice or more."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(placed: Column) -> Column:
        again = F.filter(placed, lambda w, k: F.coalesce(w["h"] == F.get(placed, k - 1)["h"], F.lit(False))
                         | F.coalesce(w["h"] == F.get(placed, k + 1)["h"], F.lit(False)))
        # each window adds the words that the one before it does not cover
        return F.aggregate(F.sort_array(F.transform(again, lambda w: w["i"])),
                           F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                           lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n")),
                           lambda s: s["n"])

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(placed, covered)).otherwise(0)

    of_words = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count))
    return F.when(F.size(words) >= WINDOW, of_words).otherwise(0)


def text_counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_shouts, n_lines, n_dup_lines and n_repeat_words.

    Words are runs of anything but ASCII white space; a NULL text counts as empty.
    n_lines counts the lines with a word, n_dup_lines those equal to an earlier one.
    """
    text = F.coalesce(text, F.lit(""))

    def without(value: Column, chars: str) -> Column:
        for char in chars:
            value = F.replace(value, F.lit(char), F.lit(""))
        return value

    words = let(F.btrim(text, F.lit(SPACE)), lambda t: F.when(t == "", F.array().cast("array<string>"))
                .otherwise(F.split(t, "[ \\t-\\r]+")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    of_words = let(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
                                             repeated_words(w).alias("repeats")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeats")))
    size = F.length(text)
    return let(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda c: F.struct(
        c["words"]["n"].cast("long").alias("n_words"),
        c["words"]["chars"].cast("long").alias("word_chars"),
        (size - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (size - F.length(without(text, "!"))).cast("long").alias("n_shouts"),
        c["lines"]["n"].cast("long").alias("n_lines"),
        c["lines"]["repeats"].cast("long").alias("n_dup_lines"),
        c["words"]["repeats"].cast("long").alias("n_repeat_words")))


def rule_statistics(counts: Column) -> dict[str, Column]:
    """The statistic of each rule, from the text counts."""
    chars, words = F.greatest(counts["word_chars"], F.lit(1)), F.greatest(counts["n_words"], F.lit(1))
    return {
        "symbol_share": counts["n_symbols"] / chars,
        "repeated_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeated_word_share": counts["n_repeat_words"] / words,
        "shout_share": counts["n_shouts"] / chars,
        "mean_word_length": counts["word_chars"] / words,
    }


def base_failure(counts: Column) -> Column:
    """Texts under ten words, or with over a fifth of their words repeated, fail whatever the cutoffs."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def log_factorial_excess(x: Column) -> Column:
    """log(x!) less Stirling's formula; the series is exact to double precision from 16 on."""
    stirling = (x + 0.5) * F.log(x) - x + F.lit(0.5 * log(2 * pi))
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (x * x)) / (x * x)) / (x * x)) / x
    return F.when(x < 16, F.log(F.factorial(F.least(x, F.lit(16)).cast("int"))) - stirling).otherwise(series)


def log_binomial_tail(rejected: Column, tried: Column, risk: float) -> Column:
    """log P(X <= rejected) for X binomial(tried, risk), exact to double precision.

    The terms are summed from the largest downwards until they no longer matter. From
    the mean on the result is 0, its upper bound: no such count proves anything.
    """
    def deviance(x: Column, mean: Column) -> Column:
        return x * F.log(x / mean) + mean - x

    r, n = rejected.cast("double"), tried.cast("double")
    passed = n - r
    largest = (log_factorial_excess(n) - log_factorial_excess(r) - log_factorial_excess(passed)
               - deviance(r, n * risk) - deviance(passed, n * (1 - risk)) - 0.5 * F.log(2 * pi * r * passed / n))
    odds = (1 - risk) / risk
    fall = 1 - r * odds / (passed + 1)  # each term is smaller than the one before by at least this share
    spread = 9 * F.sqrt(n * risk * (1 - risk)) + 10
    terms = F.least(r, F.ceil(F.least(40 / F.greatest(fall, F.lit(1e-9)), spread)).cast("double")).cast("long")
    one = F.lit(1.0)
    below = F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(terms, F.lit(1).cast("long"))),
                        F.struct(one.alias("term"), one.alias("sum")),
                        lambda s, k: let(s["term"] * (r - k + 1) * odds / (passed + k),
                                         lambda term: F.struct(term.alias("term"), (s["sum"] + term).alias("sum"))),
                        lambda s: s["sum"])
    return (F.when(r == 0, n * log(1 - risk)).when(r < n * risk, largest + F.log(below)).otherwise(0.0))


def certified_cutoffs(counted: DataFrame, stratum: str, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Strictest proven cutoff of each rule: one column per rule (NULL: none).

    Strata with too few good documents to prove any cutoff have no row.

    ``counted`` holds good documents with their ``text_counts``; those that fail
    the base conditions are passed over.
    """
    risk = risk / len(CUTOFFS)
    counts = F.col("text_counts")
    statistics, passed = rule_statistics(counts), ~base_failure(counts)
    rejected = [F.count_if(passed & (statistics[rule] > cutoff)).alias(f"{rule}_{k}")
                for rule, cutoffs in CUTOFFS.items() for k, cutoff in enumerate(cutoffs)]
    totals = counted.groupBy(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum")) \
        .agg(F.count_if(passed).alias("_n"), *rejected)
    totals = totals.withColumn("_strata", F.count("*").over(Window.partitionBy(F.lit(0))))
    level = F.log(F.lit(error / len(CUTOFFS))) - F.log(F.col("_strata"))
    totals = totals.where(F.col("_n") * F.log(F.lit(1 - risk)) <= level)
    chosen = []
    for rule, cutoffs in CUTOFFS.items():
        proven, best = F.lit(True), F.lit(None).cast("double")
        for k, cutoff in enumerate(cutoffs):
            proven = proven & F.col(f"{rule}_{k}_proven")
            best = F.when(proven, F.lit(cutoff)).otherwise(best)
        chosen.append(best.alias(f"_{rule}"))
    tested = totals.select("_stratum", *[
        (log_binomial_tail(F.col(f"{rule}_{k}"), F.col("_n"), risk) <= level).alias(f"{rule}_{k}_proven")
        for rule, cutoffs in CUTOFFS.items() for k in range(len(cutoffs))])
    return tested.select("_stratum", *chosen)


def learned_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05,
                    error: float = 0.05) -> DataFrame:
    """Cutoffs of each stratum from all documents labelled good in ``labels``.

    ``counted`` holds doc_id, the stratum and ``text_counts``. Only these small columns
    are joined with the labels, never the texts.
    """
    good = (counted.select("doc_id", F.col(stratum).alias("_group"), "text_counts")
                   .join(known_labels(labels, "quality", F.col("quality") == 1), "doc_id"))
    return certified_cutoffs(good, "_group", risk, error)


def judged(counted: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Append ``base_failed`` and ``kept`` to documents with their ``text_counts``.

    Where a stratum has no cutoffs only the base conditions apply.
    """
    own = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    joined = counted.withColumn("_own", own).join(F.broadcast(cutoffs), F.col("_own") == F.col("_stratum"), "left")

    def keeps(counts: Column) -> Column:
        good_enough = ~base_failure(counts)
        for rule, value in rule_statistics(counts).items():
            good_enough = good_enough & F.coalesce(value <= F.col(f"_{rule}"), F.lit(True))
        return good_enough

    return (joined.withColumn("base_failed", let(F.col("text_counts"), base_failure))
                  .withColumn("kept", let(F.col("text_counts"), keeps))
                  .drop("_own", "_stratum", *[f"_{rule}" for rule in CUTOFFS]))


def with_verdict(documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05,
                 error: float = 0.05, text_col: str = "text") -> DataFrame:
    """Append ``text_counts`` (a struct), ``base_failed`` and ``kept``.

    Texts are counted once to learn the cutoffs and once to judge them, so that they
    needn't travel. Where the texts themselves aren't wanted, store their counts and
    call ``learned_cutoffs`` and ``judged``. NULL and empty texts fail; repeated rows
    get the same verdict.
    """
    counted = documents.withColumn("text_counts", text_counts(F.col(text_col)))
    return judged(counted, learned_cutoffs(counted, labels, stratum, risk, error), stratum)
