"""Quality rules kept as a ledger of failure bits.

``quality_ledger`` measures every text once and stores, beside the
measurements, one integer whose bit ``k`` says that rule ``k`` failed. Policies
(named, versioned sets of rules) and ablations then work on that integer alone:
changing a policy never reads a text again.

Only built-in functions are used, so the whole ledger runs inside the JVM.

Defined cases: a null text has no words, so every measurement is 0. Rows are
measured one by one; repeated rows give repeated ledger rows and an empty table
an empty ledger. The input's other columns are left out, so their names cannot
clash.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import WHITE_SPACE, column

WINDOW = 8
# Distinct words are counted in parts of so many words and added up, since their share falls with a text's length.
PART = 1000


@dataclass(frozen=True)
class Rule:
    """A named condition over the ledger's measurements that marks bad text."""

    name: str
    fails: str


# The position in this list is the rule's bit. Add new rules at the end, so that stored ledgers stay readable.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols_per_word", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("shouting", "10 * n_upper > 3 * word_chars"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("exclamations", "10 * n_exclamations > 2 * n_words"),
    Rule("few_distinct_words", "4 * n_distinct_words < n_words"),
)

# Each policy names the rules that reject a text.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "symbols_per_word", "repeated_lines"),
    "v2": tuple(rule.name for rule in RULES),
}


def rule_mask(names: Iterable[str], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    position = {rule.name: bit for bit, rule in enumerate(rules)}
    return sum(1 << position[name] for name in set(names))


def _pair_up(step: int) -> Column:
    """Hash every run with the run ``step`` words later: runs twice as long."""
    return F.expr(f"zip_with(_runs, slice(_runs, {step + 1}, size(_runs)), (a, b) -> xxhash64(a, b))")


def _distinct_words() -> Column:
    return F.expr(f"""
        aggregate(sequence(0, (size(_runs) - 1) div {PART}), 0L, (n, i) -> n + size(array_distinct(slice(_runs, CAST(i * {PART} + 1 AS INT), {PART}))))""")


def _repeated_words() -> Column:
    """Words covered by windows of ``WINDOW`` words found twice or more.

    ``_pairs`` holds (hash, position) of every window, sorted, so that equal
    windows are neighbours. Each repeated window adds the words that the one
    before it does not cover.
    """
    return F.expr(f"""
        aggregate(
          array_sort(transform(
            filter(_pairs, (p, k) -> p.h <=> get(_pairs, k - 1).h OR p.h <=> get(_pairs, k + 1).h), p -> p.i)),
          named_struct('covered', 0, 'end', 0),
          (a, i) -> named_struct('covered', a.covered + {WINDOW} - greatest(a.end - i, 0), 'end', i + {WINDOW}),
          a -> a.covered)
    """)


def measure(docs: DataFrame, text: str = "text", keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns plus the measurements of every whole text."""
    value = F.coalesce(column(text), F.lit(""))
    names = [column(c) for c in keep]
    split = docs.select(
        *names,
        F.array_remove(F.split(value, WHITE_SPACE), "").alias("_words"),
        F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(value, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(value, F.lit("!")).cast("long").alias("n_exclamations"),
    )
    hashed = split.select(
        *names,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_upper",
        "n_exclamations",
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_runs"),
    ).withColumn("n_distinct_words", _distinct_words())
    runs, step = hashed, 1
    while step < WINDOW:
        runs, step = runs.withColumn("_runs", _pair_up(step)), 2 * step
    # The last runs lack some of their words.
    windows = runs.withColumn("_runs", F.expr(f"slice(_runs, 1, greatest(size(_runs) - {WINDOW - 1}, 0))"))
    # Most texts repeat no window, which a hash set shows without sorting.
    pairs = F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    paired = windows.withColumn("_pairs", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), pairs)).drop("_runs")
    return paired.withColumn("n_repeat_words", F.coalesce(_repeated_words(), F.lit(0)).cast("long")).drop("_pairs")


def quality_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Measurements and ``failure_bits`` of every document, each rule evaluated once."""
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, text, keep).withColumn("failure_bits", bits)


def passes(policy: str, rules: tuple[Rule, ...] = RULES, policies: dict[str, tuple[str, ...]] = POLICIES) -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col("failure_bits").bitwiseAND(F.lit(rule_mask(policies[policy], rules))) == 0


def ablation(ledger: DataFrame, rules: tuple[Rule, ...] = RULES, policies: dict[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """What each rule of each policy costs.

    Per policy and rule: documents the rule fails, documents only this rule
    rejects (they come back when it is left out), and documents the policy
    keeps. The ledger is first counted per bit pattern, of which there are at
    most ``2 ** len(rules)``, whatever its size.
    """
    patterns = ledger.groupBy("failure_bits").agg(F.count(F.lit(1)).alias("n"))
    cases = [
        F.struct(
            F.lit(policy).alias("policy"),
            F.lit(rule_mask(chosen, rules)).cast("long").alias("mask"),
            F.lit(name).alias("rule"),
            F.lit(rule_mask([name], rules)).cast("long").alias("bit"),
        )
        for policy, chosen in policies.items()
        for name in chosen
    ]
    failed = F.col("failure_bits").bitwiseAND(F.col("c.mask"))

    def count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    return (
        patterns.withColumn("c", F.explode(F.array(*cases)))
        .groupBy("c.policy", "c.rule")
        .agg(
            count_if(F.col("failure_bits").bitwiseAND(F.col("c.bit")) != 0).alias("n_failed"),
            count_if(failed == F.col("c.bit")).alias("n_failed_alone"),
            count_if(failed == 0).alias("n_kept"),
        )
    )
