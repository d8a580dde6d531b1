"""Quality rules for texts: fixed limits, then a decision list learned from labels.

Everything here is a column expression.  The statistics of a text are computed
in its own row, and the learned rules are ordered conditions over them, such as
"more than 0.3 signs per word and words longer than 9 letters: reject".

Rules are learned by sequential covering.  A rule starts empty and takes the
condition that best separates the rejected documents it covers from the good
ones, until it covers no good one; conditions that do not hold up on documents
kept apart are pruned from its end; documents that the rule covers are set
aside and the next rule is learned from the rest.  Each decision needs only
counts per feature and interval, which Spark aggregates over all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.common import stored

BLANKS = r"[\x20\x09-\x0D]+"

#: What rules look at: ratios that do not depend on a text's length.
FEATURES = {
    "signs_per_word": "n_symbols / n_words",
    "letters_per_word": "word_chars / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "capitals_per_letter": "n_capitals / word_chars",
    "marks_per_word": "n_marks / n_words",
}
ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]


def _sorted_windows(words: Column, n: Column) -> Column:
    """The windows of three words, sorted so that those that occur at least twice in the text stand together.

    Each window becomes its hash and its position.  Sorted, equal windows are
    neighbours.
    """
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    marked = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(window(i).alias("hash"), i.cast("long").alias("place")))
    return F.when(n < 4, F.array().cast("array<struct<hash:bigint,place:bigint>>")).otherwise(F.sort_array(marked))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over the whole text of each row.

    Words are runs of characters other than space, tab and line ends.

    n_words, word_chars   words, and the characters in them
    n_symbols             characters of ``#*$%&|<>``
    n_dup_lines           lines with a word that equal an earlier line
    n_repeat_words        words in three-word windows that occur twice or more
    n_capitals, n_marks   capital letters; ``!`` and ``?``

    A NULL text has none of anything.  Existing columns of these names are
    replaced, all others pass through.
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    rows = docs.drop(*ADDED).withColumns(
        {
            "__words": F.array_remove(F.split(text, BLANKS), ""),
            "__lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            "n_symbols": count(r"[#*$%&|<>]"),
            "n_capitals": count(r"\p{Lu}"),
            "n_marks": count(r"[!?]"),
        }
    )
    rows = rows.withColumns({"__n": F.size("__words"), "word_chars": F.length(F.array_join("__words", "")).cast("long")})
    rows = rows.withColumn("__windows", _sorted_windows(F.col("__words"), F.col("__n")))
    hashed = lambda x: x.getField("hash")
    twins = F.filter("__windows", lambda x, i: (hashed(x) == hashed(F.get("__windows", i + 1))) | ((i > 0) & (hashed(x) == hashed(F.get("__windows", i - 1)))))
    places = F.transform(twins, lambda x: x.getField("place"))
    rows = rows.withColumn("__starts", F.sort_array(places))
    gaps = F.transform("__starts", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("__starts", i + 1) - x, F.lit(3).cast("long"))))
    return rows.withColumns(
        {
            "n_words": F.col("__n").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x),
        }
    ).drop("__words", "__lines", "__n", "__windows", "__starts")


def base_failed() -> Column:
    """Whether a text is too short, or more than half of it lies in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A feature above a limit, or up to it."""

    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false at the first rule that covers the text, else true."""
    chain = F
    for rule in rules:
        chain = chain.when(covers(rule), False)
    return chain.otherwise(True) if rules else F.lit(True)


def _limits(rows: DataFrame, steps: int) -> dict[str, list[float]]:
    """Candidate limits per feature: its quantiles among the good and among the rejected texts."""
    shares = [i / steps for i in range(steps + 1)]
    found = rows.groupBy("bad").agg(*[F.percentile_approx(F.expr(sql), shares, 10_000).alias(f) for f, sql in FEATURES.items()]).collect()
    return {f: sorted({x for row in found for x in row[f] or []}) for f in FEATURES}


def _counts(rows: DataFrame, limits: dict[str, list[float]]) -> dict[str, list[list[int]]]:
    """Per feature and interval between limits: (rejected, good) texts."""
    place = lambda f: F.array_size(F.filter(F.array(*[F.lit(x) for x in limits[f]]), lambda x: F.expr(FEATURES[f]) > x))
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), place(f).alias("interval")) for f in FEATURES if limits[f]]))
    counts = {f: [[0, 0] for _ in range(len(x) + 1)] for f, x in limits.items()}
    for row in rows.select("bad", cells.alias("c")).groupBy("c", "bad").count().collect():
        counts[row["c"]["feature"]][row["c"]["interval"]][0 if row["bad"] else 1] += row["count"]
    return counts


def _best_condition(counts: dict[str, list[list[int]]], limits: dict[str, list[float]]) -> tuple[float, Condition | None, int]:
    """(gain, condition, good texts it still covers): the condition that tells most about rejection."""
    best: tuple[float, Condition | None, int] = (0.0, None, 0)
    for feature, cells in counts.items():
        bad, good = (sum(c[i] for c in cells) for i in (0, 1))
        low_bad = low_good = 0
        for limit, (b, g) in zip(limits[feature], cells):
            low_bad, low_good = low_bad + b, low_good + g
            for above, p, n in ((True, bad - low_bad, good - low_good), (False, low_bad, low_good)):
                if p:
                    gain = p * (log2(p / (p + n)) - log2(bad / (bad + good)))
                    if gain > best[0] + 1e-9:
                        best = gain, Condition(feature, above, limit), n
    return best


def _prune(rows: DataFrame, rule: Rule, least_precision: float) -> Rule:
    """The beginning of ``rule`` that does best on ``rows``; empty if none is precise enough there."""
    ends = range(1, len(rule) + 1)
    sums = rows.agg(*[F.count_if(covers(rule[:i]) & (F.col("bad") == b)).alias(f"{b}{i}") for i in ends for b in (True, False)]).first()
    values = {i: (sums[f"True{i}"], sums[f"False{i}"]) for i in ends}
    sound = [i for i, (p, n) in values.items() if p and p >= least_precision * (p + n)]
    return rule[: max(sound, key=lambda i: (values[i][0] - values[i][1], -i))] if sound else ()


def learn_rules(labelled: DataFrame, steps: int = 32, most_rules: int = 12, most_conditions: int = 4, least_precision: float = 0.95) -> list[Rule]:
    """The rules that reject texts, in order, from rows with text statistics, ``doc_id`` and ``quality`` (1 good, 0 bad).

    A third of the documents, chosen by hash, is kept apart for pruning.  A rule
    must be right about ``least_precision`` of what it rejects there, so that
    good texts stay.  Without texts of both labels there are no rules.
    """
    known = labelled.where("quality IN (0, 1) AND n_words > 0")
    rows = stored(known.select(F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part"), (F.col("quality") == 0).alias("bad"), *ADDED), "labelled").coalesce(8)
    limits = _limits(rows, steps)
    rules: list[Rule] = []
    while len(rules) < most_rules:
        left = rows.where(verdict(rules))
        rule: Rule = ()
        while len(rule) < most_conditions:
            _, condition, good = _best_condition(_counts(left.where("part > 0").where(covers(rule)), limits), limits)
            if condition is None:
                break
            rule += (condition,)
            if not good:
                break
        rule = _prune(left.where("part = 0"), rule, least_precision) if rule else ()
        if not rule:
            break
        rules.append(rule)
    return rules


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text statistics, ``base_failed`` and ``kept``.

    Rules are learned from the labelled texts that pass the fixed limits.  A
    text is kept if it passes them and no rule covers it.  A document with
    several labels counts as bad if one of them is.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = stored(text_statistics(docs.select("doc_id", "text")).drop("text").withColumn("base_failed", base_failed()), "statistics")
    rules = learn_rules(rows.where("NOT base_failed").select("doc_id", *ADDED).join(known, "doc_id"))
    return rows.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(verdict(rules)))
