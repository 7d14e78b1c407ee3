"""Quality rules learned as a decision list.

Figures of each text (shares of symbols, repeated words and lines, word lengths) are computed
with built-in column functions. From labelled documents, sequential covering then learns an
ordered list of rules such as "symbol_share > 0.1 and word_length <= 5: reject", which
becomes one conditional expression over the figures.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import stored

SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOL = r"[^#*$%&|<>]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ALL_COUNTS = [*COUNTS, "n_stuttered"]
# Figures that rules may test, as shares or means, so that they do not depend on a text's length.
FIGURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_rate": "n_dup_lines / greatest(n_words, 1)",
    "stutter_share": "n_stuttered / greatest(n_words, 1)",
    "words": "double(n_words)",
}
# Where thresholds are taken among the values of a figure that are not 0: evenly, and in both tails.
SHARES = [0.01, 0.04, *(i / 9 for i in range(1, 9)), 0.96, 0.99]
WINDOW = 8


class Condition(NamedTuple):
    figure: str
    above: bool
    threshold: float


Rule = list[Condition]


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with ALL_COUNTS (all long); a null text counts as empty.

    n_words words between white space, word_chars characters in them, n_symbols characters out
    of #*$%&|<>, n_dup_lines lines with a word that equal an earlier line, n_repeat_words words
    in windows of WINDOW words that occur twice or more in the text, the first time included,
    n_stuttered words that equal the word before them.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.select("*", F.array_remove(F.split(whole, SPACE), "").alias("_words"),
                        F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    size = F.size("_words")
    windows = F.when(size > WINDOW, F.transform(F.sequence(F.lit(1), size - (WINDOW - 1)),
                                                lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    hashed = split.select(
        *docs.columns, size.cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda word, i: word == F.get("_words", i - 1))).cast("long").alias("n_stuttered"),
        windows.alias("_windows"))
    return hashed.withColumn("n_repeat_words", _covered(F.col("_windows")).cast("long")).drop("_windows")


def _covered(windows: Column) -> Column:
    """Words in windows whose hash occurs more than once; most texts end at the first comparison."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.transform(
        F.array(ordered), lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (x.h == F.get(s, k + 1).h) | (x.h == F.get(s, k - 1).h)), lambda x: x.i)))
    # A window adds the words up to the next repeated one, WINDOW at most.
    words = F.aggregate(repeated[0], F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda at, i: F.struct(
        (at.n + F.least(F.lit(WINDOW), i - at.last)).alias("n"), i.alias("last")), lambda at: at.n)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), words).otherwise(0)


def base_failed() -> Column:
    """Whether a text is too short or repeats itself too much, whatever was learned."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def labelled_cells(counted: DataFrame, labels: DataFrame) -> tuple[dict[str, list[float]], np.ndarray]:
    """Thresholds per figure, and a table of labelled documents counted by cell.

    A cell is a combination of intervals between thresholds, so documents that are alike share one. Columns: the intervals
    per figure, then good and bad documents for growing rules, then good and bad ones for pruning.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = counted.join(known, "doc_id").where(~base_failed()).select(
        "doc_id", "quality", *[F.expr(e).alias(f) for f, e in FIGURES.items()])
    # Most texts have no repeated line, say; 0 is one value, and the others are resolved among themselves.
    steps = [F.percentile_approx(F.nullif(F.col(f), F.lit(0.0)), SHARES, 1000).alias(f) for f in FIGURES]
    # Good and bad documents each give thresholds, so that both spreads are resolved however rare one is.
    cuts = rows.groupBy(F.col("quality") > 0).agg(*steps).collect()
    values = {f: sorted({0.0, *(v for row in cuts for v in row[f] or ())}) for f in FIGURES}
    # Midway between values that occur, so that a rule keeps its distance from good documents.
    thresholds = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}
    place = [sum(((F.col(f) > t).cast("int") for t in thresholds[f]), F.lit(0)) for f in FIGURES]
    grow = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0
    counts = [F.count_if(part & (F.col("quality") > 0 if good else F.col("quality") <= 0))
              for part in (grow, ~grow) for good in (True, False)]
    cells = rows.groupBy(*[p.alias(f) for p, f in zip(place, FIGURES)]).agg(*counts).collect()
    return thresholds, np.array([tuple(c) for c in cells], np.int64).reshape(-1, len(FIGURES) + 4)


def learn_rules(thresholds: dict[str, list[float]], cells: np.ndarray, precision: float = 0.95, least: int = 5) -> list[Rule]:
    """Rules for rejecting documents, by sequential covering.

    A rule grows by the condition that gains most information about bad documents, until it covers no
    good one. Then its last conditions are taken away as long as that helps on the documents held
    back for pruning. It is accepted when at least `precision` of all it covers is bad and it covers
    `least` bad documents; what it covers is set aside before the next rule is grown.
    """
    tests = [(Condition(f, above, t), (cells[:, i] > k) == above)
             for i, f in enumerate(FIGURES) for k, t in enumerate(thresholds[f]) for above in (True, False)]
    good, bad, kept_good, kept_bad = (cells[:, len(FIGURES) + i] for i in range(4))
    left, rules = np.ones(len(cells), bool), []
    while tests and (left & (bad > 0)).any():
        rule, covered, steps = [], left, []
        while (g := good[covered].sum()) and (b := bad[covered].sum()):
            gains = []
            for _, met in tests:
                to = covered & met
                p, n = bad[to].sum(), good[to].sum()
                gains.append(p * (np.log2(p / (p + n)) - np.log2(b / (b + g))) if p else 0)
            best = int(np.argmax(gains))
            if gains[best] <= 1e-9:
                break
            rule.append(tests[best][0])
            covered = covered & tests[best][1]
            steps.append(covered)
        # The shortest beginning of the rule with the best balance on the documents held back.
        worth = [(kept_bad[c].sum() - kept_good[c].sum()) / max(1, kept_bad[c].sum() + kept_good[c].sum()) for c in steps]
        if not worth:
            break
        length = int(np.argmax(worth)) + 1
        covered = steps[length - 1]
        p, n = (bad + kept_bad)[covered].sum(), (good + kept_good)[covered].sum()
        if p < least or p < precision * (p + n):
            break
        rules.append(rule[:length])
        left = left & ~covered
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list over ALL_COUNTS: false where the first rule that applies rejects, else true."""
    kept = F.when(base_failed(), False)
    for rule in rules:
        met = F.lit(True)
        for figure, above, threshold in rule:
            value = F.expr(FIGURES[figure])
            met = met & (value > threshold if above else value <= threshold)
        kept = kept.when(met, False)
    return kept.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, COUNTS, base_failed and kept.

    `labels` has doc_id and quality (above 0: good); rows with nulls are ignored, and the lowest of
    several qualities counts. Without labels of both kinds only the fixed rules apply. Null and
    empty texts fail for having too few words. Repeated rows are judged alike.
    """
    counted = stored(with_counts(docs.select("doc_id", "text")).select("doc_id", *ALL_COUNTS), "text-counts")
    rules = learn_rules(*labelled_cells(counted, labels))
    return counted.select("doc_id", *COUNTS, base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows and columns of `docs` that `judge_quality` keeps."""
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    rules = learn_rules(*labelled_cells(stored(with_counts(labelled).select("doc_id", *ALL_COUNTS), "labelled-counts"), labels))
    names = {c: f"_{i}_own" for i, c in enumerate(docs.columns)}
    own = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    # The row number keeps the condition above the counts; pushed below them, it would compute them again for each use.
    kept = verdict(rules) & (F.monotonically_increasing_id() >= 0)
    return with_counts(own, names["text"]).withColumn("_kept", kept).where("_kept").select(*[F.col(n).alias(c) for c, n in names.items()])
