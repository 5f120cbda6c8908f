"""Quality rules kept as a ledger: every rule is evaluated once, policies are read off its bits.

The ledger holds, per document, the measurements and one failure bit per rule. Which documents a
policy keeps, and what each of its rules costs, then follow from the bits without reading a text again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"

# Failure condition of each rule on the measurements. A rule keeps its place, and so its bit, for ever.
RULES: Mapping[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 15 * n_words",
}

# Which rules each version of the policy applies.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "2025-1": ("few_words", "repeated_words", "symbols", "shouting"),
    "2025-2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The failure bits that make the policy reject a document."""
    places = {rule: place for place, rule in enumerate(RULES)}
    return sum(1 << places[rule] for rule in POLICIES[policy])


def _repeated_window_words(size: int) -> Column:
    """Words of column ``words`` in windows of ``size`` words that stand in the text more than once.

    ``windows`` holds (hash, start) in hash order, so equal windows are neighbours.
    """
    repeated = F.filter(
        "windows",
        lambda w, i: (w.hash == F.get("windows", i + 1).hash) | ((i > 0) & (w.hash == F.get("windows", i - 1).hash)),
    )
    starts = F.sort_array(F.transform(repeated, lambda w: w.start))
    return starts


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the measurements of every row of ``docs``; a null text counts as empty.

    Windows are compared by a 64-bit hash of their words.
    """
    window = 3
    hashed = lambda word, i: F.struct(
        F.xxhash64(word, *(F.get("words", i + k) for k in range(1, window))).alias("hash"), i.alias("start")
    )
    whole = F.greatest(F.size("words") - (window - 1), F.lit(0))
    reach = lambda start, i: F.least(F.coalesce(F.get("starts", i + 1) - start, F.lit(window)), F.lit(window))
    without = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select(
            "id",
            F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"),
            F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
            (F.length("text") - without(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.length("text") - without(r"\p{Lu}+")).cast("long").alias("n_capitals"),
        )
        .select(
            "*", F.sort_array(F.slice(F.transform("words", hashed), 1, whole)).alias("windows")
        )
        .select("*", _repeated_window_words(window).alias("starts"))
        .select(
            F.col("id").alias(id_col),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            "n_capitals",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(F.transform("starts", reach), F.lit(0).cast("long"), lambda total, n: total + n)
            .alias("n_repeat_words"),
        )
    )


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``measure`` plus ``failed_rules``, a long with bit k set where the k-th rule of RULES fails.

    One row per row of ``docs``: a null or empty text has no words and fails few_words; repeated ids are
    judged row by row; an empty table gives an empty ledger. Columns other than the two named are ignored.
    """
    bits = [F.when(F.expr(rule), 1 << place).otherwise(0).cast("long") for place, rule in enumerate(RULES.values())]
    return measure(docs, id_col, text_col).withColumn("failed_rules", sum(bits[1:], bits[0]))


def kept_by(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether the policy keeps a document with these failure bits."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, only_this_rule) for each rule of a policy, over a ledger.

    ``failed`` counts the documents that fail the rule, ``only_this_rule`` those that the policy would
    keep without it. The ledger is first counted by its failure bits, of which there are few.
    """
    mask = policy_mask(policy)
    patterns = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")).count()
    places = {rule: place for place, rule in enumerate(RULES)}
    counts = patterns.agg(*(
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(1 << places[rule])) != 0, F.col("count"))), F.lit(0))
            .alias("failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == 1 << places[rule], F.col("count"))), F.lit(0))
            .alias("only_this_rule"),
        ).alias(rule)
        for rule in POLICIES[policy]
    ))
    return counts.select(F.explode(F.array(*POLICIES[policy])).alias("one")).select("one.*")
