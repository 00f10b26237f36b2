"""Quality rules, kept as a ledger of failure bits and measurements.

Each rule is evaluated once for each document and sets one bit of ``failed``.
Policies are sets of rules. Applying another policy, or asking what a rule
changes, reads the stored bits and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule name and the SQL condition under which a document fails. A rule's
# place is its bit, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "shouting": "2 * n_exclamations > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "very_long_words": "word_chars > 25 * n_words",
}
# Each published policy stays as it is; changes get a new version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "shouting", "very_long_words"),
}
_GAP = "[\\x20\\x09-\\x0D]+"
_WINDOW = 5


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs more than once."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - _WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(_WINDOW)]))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        starts = _bind(
            placed,
            lambda s: F.transform(
                F.filter(
                    s,
                    lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]),
                ),
                lambda x: x["at"],
            ),
        )
        # Windows that overlap share words, so each adds what is new in it.
        return F.aggregate(
            F.sort_array(starts),
            F.struct(F.lit(-_WINDOW).alias("last"), F.lit(0).alias("words")),
            lambda state, at: F.struct(
                at.alias("last"), (state["words"] + F.least(F.lit(_WINDOW), at - state["last"])).alias("words")
            ),
            lambda state: state["words"],
        )

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= _WINDOW, 0).otherwise(_bind(hashes, lambda h: _bind(windows(h), count)))


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its measurements and the bits of the rules it fails.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_exclamations``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one), ``n_repeat_words`` and ``failed``. Columns of ``docs`` with these
    names are replaced. A NULL or empty text measures 0 throughout, which fails
    ``few_words``. Repeated words are found by 64-bit hashes of word windows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, _GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))

    def measured(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            _repeated_words(w).cast("bigint").alias("n_repeat_words"),
        )

    def counted(rows: Column) -> Column:
        return F.struct(
            F.size(rows).cast("bigint").alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("bigint").alias("n_dup_lines"),
        )

    def count_of(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("bigint")

    by_word, by_line = _bind(words, measured), _bind(lines, counted)
    out = docs.withColumns({"_words": by_word, "_lines": by_line}).withColumns(
        {
            "n_words": F.col("_words.n_words"),
            "word_chars": F.col("_words.word_chars"),
            "n_symbols": count_of("[#*$%&|<>]"),
            "n_exclamations": count_of("!"),
            "n_lines": F.col("_lines.n_lines"),
            "n_dup_lines": F.col("_lines.n_dup_lines"),
            "n_repeat_words": F.col("_words.n_repeat_words"),
        }
    )
    bits = " | ".join(f"IF({fails}, {1 << bit}L, 0L)" for bit, fails in enumerate(RULES.values()))
    return out.drop("_words", "_lines").withColumn("failed", F.expr(bits))


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails no rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and that only it rejects."""
    failed = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    counts = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("docs"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit")) for r in POLICIES[policy]])
    return (
        counts.select("failed", "docs", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("docs")).otherwise(0)).alias("fail"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("docs")).otherwise(0)).alias("fail_only_this"),
        )
    )
