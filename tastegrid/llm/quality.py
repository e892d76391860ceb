"""Quality rules as a ledger: texts are measured once, and policies only read bits.

The ledger has each document's measurements, and one bit for each rule that it fails. Trying
another policy, or asking what each rule costs, never touches a text again. All of it is SQL, and
the ledger is built without a shuffle.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.scaling.limits import repartition_if_needed

# Rules with the conditions under which they fail. A rule's bit is its place here, and stored
# ledgers rely on that, so new rules go at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "short_lines": "n_words < 3 * n_lines",
    "insults": "n_insults >= 2",
}

# Common English words of abuse.
INSULTS = (
    "asshole bastard bitch cretin dimwit disgusting dumbass idiot imbecile jerk loser moron "
    "pathetic scum stupid worthless"
).split()

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_insults",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 8


def rule_bitmask(rules: Iterable[str]) -> int:
    """The bits of some rules."""
    return sum({1 << list(RULES).index(rule) for rule in rules})


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails a fatal rule, or more than `tolerance` of the minor ones."""

    version: int
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerance: int = 1

    def keeps(self, failures: Column) -> Column:
        """Whether a document with these failure bits is kept."""
        n_minor = F.bit_count(failures.bitwiseAND(rule_bitmask(self.minor)))
        return (failures.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            n_minor <= self.tolerance
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "few_letters", "shouting", "insults"),
    minor=("repeated_lines", "short_words", "long_words", "short_lines"),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_quality_metrics(
    docs: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Give each row `doc_id`, the `MEASUREMENTS` and `failures`, the bits of the rules it fails.

    Words are split at ASCII white space, and lines at line feeds; only lines with a word count.
    `n_dup_lines` counts lines equal to an earlier one, and `n_repeat_words` the words in any run of
    eight that the text has more than once. A null or empty text measures zero throughout and is
    too short. Each row is measured whole and alone, whatever its id. Other columns are ignored.

    Args:
        insults: The words that `n_insults` counts, each time that one stands as a whole word, in
            any case and with or without a plural s. The default knows English only.
    """
    return _with_failure_mask(
        repartition_if_needed(docs.select("doc_id", "text"), "doc_id"),
        "doc_id",
        insults,
    )


def filter_by_policy(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """Keep the rows, with all their columns, that a policy accepts."""
    ledger = _with_failure_mask(
        docs.select(F.struct("*").alias("row"), "text"), "row", insults
    )
    return ledger.filter(policy.keeps(F.col("failures"))).select("row.*")


def ablate_rules(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Show what each rule does under each policy, from the counts of the distinct failure masks.

    Per `version` and `rule`: `n_kept` by the whole policy, `n_failing` the rule, `n_rescued` and
    `words_rescued` if it were dropped, and the bits of the rules that `always_with` and `ever_with`
    fail together with it (null if nothing fails it). An empty ledger gives no rows.
    """
    failures = F.col("failures")
    masks = ledger.groupBy(failures).agg(
        F.expr("count(*) n_docs"), F.expr("sum(n_words) n_words")
    )
    cases = (
        F.struct(
            F.lit(policy.version).alias("version"),
            F.lit(rule).alias("rule"),
            (failures.bitwiseAND(rule_bitmask([rule])) != 0).alias("fails"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~rule_bitmask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    )
    per_rule = masks.select("*", F.inline(F.array(*cases))).groupBy("version", "rule")
    return per_rule.agg(
        F.expr("sum(if(kept, n_docs, 0)) AS n_kept"),
        F.expr("sum(if(fails, n_docs, 0)) AS n_failing"),
        F.expr("sum(if(kept_without AND NOT kept, n_docs, 0)) AS n_rescued"),
        F.expr("sum(if(kept_without AND NOT kept, n_words, 0)) AS words_rescued"),
        F.expr("bit_and(failures) FILTER (WHERE fails) AS always_with"),
        F.expr("bit_or(failures) FILTER (WHERE fails) AS ever_with"),
    )


def _with_failure_mask(rows: DataFrame, key: str, insults: Sequence[str]) -> DataFrame:
    spaced = reduce(
        lambda text, code: f"replace({text}, chr({code}), ' ')", range(9, 14), "text"
    )
    parts = _with_columns_evaluated_once(
        rows.selectExpr(key, "coalesce(text, '') AS text"),
        words=f"array_remove(split({spaced}, ' '), '')",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE r'{_WORD_PATTERN}')",
        # Characters are classified in what is left without the commonest, a small part of a text.
        marked="regexp_replace(text, '[a-z ]+', '')",
        lowered="lower(text)",
    )
    measured = _with_columns_evaluated_once(
        parts.drop("text"),
        n_words="size(words)",
        word_chars="length(concat_ws('', words))",
        n_symbols="regexp_count(marked, r'[#*$%&|<>]')",
        n_lines="size(lines)",
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        n_other=r"regexp_count(marked, r'[^\p{L}\p{M}\x09-\x0D]')",
        n_capitals=r"regexp_count(marked, r'\p{Lu}')",
        n_insults=_count_occurrences_sql("lowered", insults),
        windows=_window_hashes_sql("words"),
    )
    measured = _with_columns_evaluated_once(
        measured.drop("words", "lines", "marked", "lowered"),
        n_letters="word_chars - n_other",
        n_repeat_words=f"if(size(array_distinct(windows)) = size(windows), 0, {_REPEATED_WORDS_SQL})",
    )
    ledger = measured.select(
        key, *(F.col(name).cast("long") for name in METRIC_COLUMNS)
    )
    bits = (
        f"if({fails}, {rule_bitmask([rule])}L, 0L)" for rule, fails in RULES.items()
    )
    return ledger.withColumn("failures", F.expr(" | ".join(bits)))


def _count_occurrences_sql(lowered: str, words: Sequence[str]) -> str:
    """SQL for how often a lower-case text has any of the words or their plurals as whole words."""
    words = [word.lower() for word in words if word]
    if not words:
        return "0"
    # Unlike \b, these bounds also hold for a word that begins or ends with a symbol.
    pattern = rf"(?U)(?<!\w)(?:{'|'.join(map(re.escape, words))})s?(?!\w)"
    # Every match contains a word, so a plain search spares most texts the slower pattern.
    has_any = f"exists(array({', '.join(map(_quote_sql_string, words))}), word -> contains({lowered}, word))"
    return f"if({has_any}, regexp_count({lowered}, {_quote_sql_string(pattern)}), 0)"


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(re.sub(r"['\\]", r"\\\g<0>", text))


def _window_hashes_sql(words: str) -> str:
    """SQL for a 64-bit hash of every run of eight words, made from those of one, two and four."""
    hashes = f"transform({words}, word -> xxhash64(word))"
    for width in 1, 2, 4:
        n_runs = f"greatest(size(runs) - {width}, 0)"
        halves = f"slice(runs, 1, {n_runs}), slice(runs, {width + 1}, {n_runs})"
        doubled = (
            f"zip_with({halves}, (first, second) -> first ^ shiftleft(second, {width}))"
        )
        hashes = f"transform(array({hashes}), runs -> {doubled})[0]"
    return hashes


# Sorting brings equal windows together. Those with an equal neighbor are put back in text order,
# where each adds the words that the one before it did not cover.
_REPEATED_WORDS_SQL = f"""
    transform(
        array(sort_array(transform(windows, (run, start) -> struct(run AS run, start AS start)))),
        sorted -> aggregate(
            sort_array(filter(
                sorted, (each, i) -> each.run IN (get(sorted, i - 1).run, get(sorted, i + 1).run)
            ).start),
            struct(0 AS total, 0 AS covered),
            (so_far, start) -> struct(
                so_far.total + start + {_WINDOW_WORDS} - greatest(start, so_far.covered) AS total,
                start + {_WINDOW_WORDS} AS covered
            )
        ).total
    )[0]
"""


def _with_columns_evaluated_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns through a generator.

    The optimizer may copy a projected expression into each filter and lambda that uses it, where
    a text would be split again for every word. It never copies a generator.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")
