"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy, which is a named set of rules, is
applied later by a single bit test, and policies can be changed, compared and
ablated without reading any text again.

Defined cases: a null or blank text has zero words and fails ``few_words``;
repeated rows are judged one by one; other columns pass through unchanged, but for
those named like a measurement, which it replaces.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.text import words

WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")

#: Bit n of the ledger is rule n.  New rules go to the end, so that stored ledgers stay readable.
RULES = ("few_words", "repeated_windows", "symbols", "capitals", "word_length", "repeated_lines")
#: A policy is a version name and the rules that reject a document under it.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "full": RULES,
}


def failures() -> dict[str, Column]:
    """When each rule fails, over the measurements."""
    n = F.col("n_words")
    return {
        "few_words": n < 10,
        "repeated_windows": 100 * F.col("n_repeat_words") > 20 * n,
        "symbols": 100 * F.col("n_symbols") > 20 * n,
        "capitals": 100 * F.col("n_capitals") > 50 * F.col("word_chars"),
        "word_length": (F.col("word_chars") > 20 * n) | (F.col("word_chars") < 2 * n),
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
    }


def _repeated_words(windows: str) -> Column:
    """Words covered by windows that occur twice or more, from (hash, position) pairs in hash order.

    A window that starts d words after the previous repeated one adds min(d, WINDOW) words.
    """
    twin = lambda w, i: (F.get(windows, i - 1)["hash"] == w["hash"]) | (F.get(windows, i + 1)["hash"] == w["hash"])
    starts = F.sort_array(F.transform(F.filter(windows, lambda w, i: F.coalesce(twin(w, i), F.lit(False))), lambda w: w["at"]))
    none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("covered"))
    add = lambda seen, at: F.struct(at.alias("last"), (seen["covered"] + F.least(at - seen["last"], F.lit(WINDOW))).alias("covered"))
    return F.aggregate(starts, none, add, lambda seen: seen["covered"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by the measurements of ``MEASURES`` (all long)."""
    others = [c for c in docs.columns if c != text and c not in MEASURES]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    left = lambda pattern: F.length(body) - F.length(F.regexp_replace(body, pattern, ""))
    split = docs.select(
        *others,
        words(F.col(text)).alias("_words"),
        lines.alias("_lines"),
        left(r"[#*$%&|<>]+").alias("n_symbols"),
        left(r"\p{Lu}+").alias("n_capitals"),
    )
    first = F.sequence(F.lit(0), F.greatest(F.size("_words") - WINDOW, F.lit(0)))
    window = lambda at: F.xxhash64(*[F.get("_words", at + k) for k in range(WINDOW)])
    hashed = split.select(
        *others,
        F.size("_words").alias("n_words"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
        "n_symbols",
        "n_capitals",
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.transform(first, window).alias("_hashes"),
    )
    # Most texts repeat no window: only the others pay for sorting theirs.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.sort_array(F.transform("_hashes", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    windows = hashed.withColumn("_windows", F.when(repeats, placed)).drop("_hashes")
    counted = windows.withColumn("n_repeat_words", F.coalesce(F.when(F.col("_windows").isNotNull(), _repeated_words("_windows")), F.lit(0)))
    return counted.select(*others, *[F.col(c).cast("long").alias(c) for c in MEASURES])


def record(measured: DataFrame) -> DataFrame:
    """Add ``failed_rules``: bit n is set when rule n of ``RULES`` fails.

    The ledger leaves by way of explode, because Spark moves a filter on a
    plain column into the measurements and would work them out again for it.
    """
    failed = failures()
    bits = [F.when(failed[rule], F.lit(1 << n)).otherwise(F.lit(0)).cast("long") for n, rule in enumerate(RULES)]
    ledger = bits[0]
    for bit in bits[1:]:
        ledger = ledger.bitwiseOR(bit)
    return measured.withColumn("failed_rules", F.explode(F.array(ledger)))


def mask(rules: Sequence[str]) -> int:
    """The bits of some rules."""
    return sum(1 << RULES.index(rule) for rule in rules)


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame) -> DataFrame:
    """What every rule does in every policy: (policy, rule, failed, rejected_only_by_it, rejected).

    Documents are counted once per distinct ledger value, and the rest is bit
    arithmetic over those few counts.
    """
    spark = ledger.sparkSession
    cells = [(p, r, mask([r]), mask(rules)) for p, rules in POLICIES.items() for r in rules]
    wanted = spark.createDataFrame(cells, "policy string, rule string, rule_bit long, policy_bits long")
    counts = ledger.groupBy("failed_rules").agg(F.count("*").alias("docs"))
    hits = F.col("failed_rules").bitwiseAND(F.col("policy_bits"))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("docs"))), F.lit(0))
    return (
        wanted.join(counts, F.col("failed_rules").bitwiseAND(F.col("policy_bits")) != 0, "left")
        .groupBy("policy", "rule")
        .agg(
            total(hits.bitwiseAND(F.col("rule_bit")) != 0).alias("failed"),
            total(hits == F.col("rule_bit")).alias("rejected_only_by_it"),
            total(hits != 0).alias("rejected"),
        )
    )
