"""Quality rules as a ledger: every rule is evaluated once, policies are applied to its bits.

``rule_ledger`` measures each text and stores one failure bit per rule.  A policy is a
versioned mask of the rules that reject, so changing the policy, or asking what one rule
costs, is bit arithmetic on the ledger and never reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.llm.storage import unused

SPACE = r"[\x20\x09-\x0D]"

#: Condition under which each rule fails, by name; a rule's bit is its place in this list.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

#: Rules that reject a document, by policy version.
POLICIES: dict[str, list[str]] = {
    "v1": ["few_words", "repeated_words"],
    "v2": ["few_words", "repeated_words", "symbols", "repeated_lines", "word_length"],
}


def policy_mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _window_hash(words: Column) -> Column:
    return F.xxhash64(words)


def _windows(words: str) -> Column:
    """Every 3-word window as its hash, its words and its position."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    triples = F.arrays_zip(*(F.slice(words, k, count).alias(f"w{k}") for k in (1, 2, 3)))
    return F.transform(triples, lambda w, i: F.struct(_window_hash(w).alias("hash"), w.alias("words"), i.alias("at")))


def _repeat_words(ordered: str) -> Column:
    """Words inside a 3-word window that the text holds twice or more.

    Windows are sorted by hash, then by their words, so equal ones are neighbours even if
    others share their hash.
    """
    count = F.greatest(F.size(ordered) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(ordered, 1, count).alias("a"), F.slice(ordered, 2, count).alias("b"))
    equal = F.filter(pairs, lambda p: (p["a"]["hash"] == p["b"]["hash"]) & (p["a"]["words"] == p["b"]["words"]))
    covered = F.transform(equal, lambda p: F.array(*(p[side]["at"] + k for side in "ab" for k in range(3))))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add measurements and the failure bits ``failures`` to every row.

    Measurements (long): ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier line) and ``n_repeat_words`` (words in a 3-word window found twice
    or more).  Null and empty texts have no words and fail ``few_words``.  Columns of the
    same names are replaced; rows are never merged or dropped.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words, own_lines, ordered = unused(docs, "_words", "_lines", "_sorted")
    measured = (
        docs.withColumns({words: F.array_remove(F.split(value, f"{SPACE}+"), ""), own_lines: lines})
        .withColumn(ordered, F.sort_array(_windows(words)))
        .withColumns({
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_lines": F.size(own_lines).cast("long"),
            "n_dup_lines": (F.size(own_lines) - F.size(F.array_distinct(own_lines))).cast("long"),
            "n_repeat_words": _repeat_words(ordered),
        })
        .drop(words, own_lines, ordered)
    )
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str, failures: str = "failures") -> Column:
    """True where no rule of the policy version fails."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents failing it, and those that only it rejects.

    ``only_this`` is what would come back if the rule were removed.  Rows are first counted
    by failure bits, so at most one row per combination of rules is shuffled.
    """
    mask = policy_mask(POLICIES[policy])
    combos = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    bit = lambda rule: 1 << list(RULES).index(rule)
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bit(r)).alias("bit")) for r in POLICIES[policy]))
    return (
        combos.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
             F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"))
    )
