"""Quality rules kept as a ledger of failure bits.

Measuring texts is the expensive part and thresholds change often. So every
text is measured once and checked against every rule once; the ledger keeps
the measurements and one bit per failed rule. A policy is a named set of
rules, applied to the ledger by masking its bits, and what each rule of a
policy contributes follows from the same bits without another look at a text.

Everything is built from column functions within a row, so a ledger is written
without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rule name and the condition on the measurements under which a text fails.
#: A rule's bit is its place here: new rules go to the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
BASE = ("too_few_words", "repeated_words")
#: Policies by version; a version never changes.
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "symbols", "repeated_lines", "short_words", "long_words"),
}

_SPACE = r"[\x20\x09-\x0D]"


def words_of(text: str) -> Column:
    """The words of a text column; none for null."""
    trimmed = F.btrim(F.col(text), F.lit(" \t\n\v\f\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, f"{_SPACE}+")).otherwise(F.array().cast("array<string>"))


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with the measurements of each whole text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters ``#*$%&|<>``; ``n_lines`` that have a word; ``n_dup_lines``,
    those equal to an earlier one; ``n_repeat_words``, the words in runs of
    three that occur more than once in the text.
    """
    # Each window of three words as its hash and its place. Sorted, equal
    # windows are neighbours; their words are compared to be sure.
    window = "xxhash64(w, get(words, i + 1), get(words, i + 2))"
    hashed = f"transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> struct({window} as hash, i as place))"

    def same(other: str) -> str:
        equal = " and ".join(f"get(words, x.place + {k}) = get(words, get(windows, {other}).place + {k})" for k in range(3))
        return f"(x.hash = get(windows, {other}).hash and {equal})"

    repeated = f"transform(filter(windows, (x, i) -> {same('i - 1')} or {same('i + 1')}), x -> cast(x.place as long))"
    # A window adds three words, or fewer if the one before it covers some.
    covered = "aggregate(transform(repeats, (p, i) -> least(3L, coalesce(p - get(repeats, i - 1), 3L))), 0L, (sum, x) -> sum + x)"
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        documents.withColumns({"words": words_of("text"), "lines": F.coalesce(lines, F.array().cast("array<string>"))})
        .withColumn("windows", F.sort_array(F.expr(hashed)))
        .withColumn("repeats", F.sort_array(F.expr(repeated)))
        .withColumns({
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": F.expr(covered),
        })
        .drop("words", "lines", "windows", "repeats")
    )


def mask_of(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, a bit for each failed rule.

    One row for every row of ``documents``. A null or empty text measures zero
    throughout and fails as too short. Other columns are left out.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    columns = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    found = measured(documents.select("doc_id", "text"))
    return found.select("doc_id", *columns, sum(bits[1:], bits[0]).cast("long").alias("failures"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """``(rule, failed, only)`` for each rule of a policy.

    ``failed`` counts the texts that fail the rule, and ``only`` those that
    the policy would keep without it.
    """
    failures = F.col("failures").bitwiseAND(F.lit(mask_of(policy)))
    bits = {rule: 1 << list(RULES).index(rule) for rule in POLICIES[policy]}
    counts = [F.struct(F.lit(rule).alias("rule"), F.count_if(failures.bitwiseAND(F.lit(bit)) != 0).alias("failed"), F.count_if(failures == bit).alias("only")) for rule, bit in bits.items()]
    return entries.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
