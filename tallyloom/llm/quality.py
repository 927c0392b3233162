"""Rule-based quality filtering as a short-circuit cascade, in pure Spark SQL.

A *signal* is a metric computed from a text, and a *rule* rejects a document based on its signals.
The cascade computes each signal just before the first rule that needs it, and only for documents
that no earlier rule has rejected. Rule order affects the cost, but not which documents are kept.
"""

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.corpus import WHITESPACE_CHARS, null_to_empty
from tallyloom.sources.scratch import materialize, scratch_scope

# Approximate row count and maximum text size of the sample used to order the rules.
SAMPLE_ROWS = 2000
SAMPLE_TEXT_BYTES = 2**16
WINDOW_WORDS = 8
# Costs below this are indistinguishable from timing noise.
MIN_COST_SECONDS = 0.005


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if lambdas in `body` reuse it."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram (n = WINDOW_WORDS) that occurs more than once."""

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, WINDOW_WORDS)

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def same_ngram(entry: Column, other: Column) -> Column:
            return (entry.hash == other.hash) & (
                ngram_at(entry.start) == ngram_at(other.start)
            )

        def is_repeated(entry: Column, i: Column) -> Column:
            return same_ngram(entry, get(sorted_entries, i - 1)) | same_ngram(
                entry, get(sorted_entries, i + 1)
            )

        return sort_array(F.filter(sorted_entries, is_repeated).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, width)
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        entries = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        n_covered = _let(
            _let(sort_array(entries), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            n_covered
        )

    width = lit(WINDOW_WORDS)
    starts = sequence(lit(0), size(words) - width)
    hashes = transform(starts, lambda start: xxhash64(ngram_at(start)))
    return when(size(words) > width, _let(hashes, count_from_hashes)).otherwise(0)


def _count_consecutive_repeats(words: Column) -> Column:
    """Count the words that equal the preceding word."""
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


class Signal(NamedTuple):
    """A column derived from `text` and from the signals listed in `needs`."""

    compute: Callable[[], Column]
    needs: tuple[str, ...] = ()


SIGNALS = {
    "words": Signal(
        lambda: regexp_extract_all("text", lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    ),
    "lines": Signal(
        lambda: F.filter(
            split("text", "\n"), lambda s: s.rlike(f"[^{WHITESPACE_CHARS}]")
        )
    ),
    "n_words": Signal(lambda: size("words"), ("words",)),
    "word_chars": Signal(lambda: length(concat_ws("", "words")), ("words",)),
    "n_repeat_words": Signal(
        lambda: _let(col("words"), _count_repeated_words), ("words",)
    ),
    "n_echoes": Signal(
        lambda: _let(col("words"), _count_consecutive_repeats), ("words",)
    ),
    "n_lines": Signal(lambda: size("lines"), ("lines",)),
    "n_dup_lines": Signal(
        lambda: size("lines") - size(array_distinct("lines")), ("lines",)
    ),
    "n_symbols": Signal(lambda: regexp_count("text", lit("[#*$%&|<>]"))),
    "n_shouted": Signal(lambda: regexp_count("text", lit(r"\p{Lu}{2,}"))),
}
REPORTED_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class Rule(NamedTuple):
    """A SQL predicate on `text` and the signals in `needs`. Matching documents are rejected."""

    name: str
    rejects: str
    needs: tuple[str, ...] = ()


BASE_RULES = (
    Rule("too_short", "n_words < 20", ("n_words",)),
    Rule(
        "repetitive",
        "100L * n_repeat_words > 30L * n_words",
        ("n_repeat_words", "n_words"),
    ),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", "4L * n_symbols > n_words", ("n_symbols", "n_words")),
    Rule("shouting", "2L * n_shouted > n_words", ("n_shouted", "n_words")),
    Rule("stuttering", "2L * n_echoes > n_words", ("n_echoes", "n_words")),
    Rule("repeated_lines", "2L * n_dup_lines > n_lines", ("n_dup_lines", "n_lines")),
    Rule(
        "odd_words",
        "word_chars NOT BETWEEN 2L * n_words AND 15L * n_words",
        ("word_chars", "n_words"),
    ),
)


def _resolve_dependencies(names: Iterable[str]) -> list[str]:
    """Return the signals and their transitive dependencies in topological order."""
    return [
        *dict.fromkeys(
            n
            for name in names
            for n in (*_resolve_dependencies(SIGNALS[name].needs), name)
        )
    ]


def _with_signals(df: DataFrame, names: Iterable[str], only: str = "true") -> DataFrame:
    for name in _resolve_dependencies(names):
        if name not in df.columns:
            df = df.withColumn(name, when(expr(only), SIGNALS[name].compute()))
    return df


def _measure_signal_costs(sample: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Measure each signal's runtime on the sample in seconds, excluding its dependencies."""

    def time_column(column: str, signals: Sequence[str]) -> float:
        start_time = time.perf_counter()
        _with_signals(sample, signals).select(column).write.format("noop").mode(
            "append"
        ).save()
        return time.perf_counter() - start_time

    scan_cost = min(time_column("text", []), time_column("text", []))
    costs = {}
    for name in names:
        baseline = scan_cost + sum(
            costs[dep] for dep in _resolve_dependencies(SIGNALS[name].needs)
        )
        costs[name] = max(time_column(name, [name]) - baseline, 0.0)
    return costs


def order_rules(
    rules: Sequence[Rule],
    costs: Mapping[str, float],
    rejection_counts: Mapping[frozenset[str], int],
) -> list[Rule]:
    """Order rules greedily by rejections per unit cost.

    `rejection_counts` maps each set of failed rule names to a document count. A rule's score counts
    only documents that pass the earlier rules, and only the cost of signals not yet computed.
    """
    ordered, remaining, costs = [], list(rules), dict(costs)

    def score_rule(rule: Rule) -> tuple[float, float]:
        cost = MIN_COST_SECONDS + sum(
            costs[name] for name in _resolve_dependencies(rule.needs)
        )
        return (
            sum(n for names, n in rejection_counts.items() if rule.name in names)
            / cost,
            -cost,
        )

    while remaining:
        best = max(remaining, key=score_rule)
        remaining.remove(best)
        ordered.append(best)
        costs.update(dict.fromkeys(_resolve_dependencies(best.needs), 0.0))
        rejection_counts = {
            names: n for names, n in rejection_counts.items() if best.name not in names
        }
    return ordered


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    known: Sequence[str] = (),
) -> list[Rule]:
    """Order the rules to minimize their cost on a sample of about `sample_rows` documents.

    Signals listed in `known` are computed regardless of the rules, so they are given zero cost.
    """
    signals = _resolve_dependencies(name for rule in rules for name in rule.needs)
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    failed_rules = array_compact(
        array(*(when(expr(rule.rejects), rule.name) for rule in rules))
    )
    with scratch_scope():
        sample = docs.select(null_to_empty().alias("text")).sample(fraction, seed=0)
        sample = sample.filter(octet_length("text") <= SAMPLE_TEXT_BYTES)
        # Write a single file so that each timing runs on a single core.
        sample = materialize(sample.repartition(1))
        rejection_counts = (
            _with_signals(sample, signals).groupBy(failed_rules).count().collect()
        )
        costs = _measure_signal_costs(sample, signals) | dict.fromkeys(
            _resolve_dependencies(known), 0.0
        )
    return order_rules(
        rules, costs, {frozenset(names): n for names, n in rejection_counts}
    )


def _run_cascade(df: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Add `rejected_by`, the name of the first rule that rejects the text, or null."""
    df = df.withColumn("rejected_by", lit(None).cast("string"))
    for rule in cascade:
        rejected_by = coalesce("rejected_by", when(expr(rule.rejects), rule.name))
        df = _with_signals(df, rule.needs, only="rejected_by IS NULL")
        df = df.withColumn("rejected_by", rejected_by)
    # Block predicate pushdown with a generator. A filter pushed into the cascade would recompute
    # each signal in every rule that uses it.
    return df.withColumn("rejected_by", explode(array("rejected_by")))


def quality_report(docs: DataFrame, cascade: Sequence[Rule] | None = None) -> DataFrame:
    """Return doc_id, the REPORTED_SIGNALS, `base_failed`, `kept` and `rejected_by` per document.

    `base_failed` is true if any of the BASE_RULES rejects the document, which is then never kept.
    If `cascade` is omitted, RULES are planned on these documents; `rejected_by` follows that order.
    Null text is treated as empty. Each row is evaluated independently, regardless of its id.
    """
    cascade = plan_cascade(docs, known=REPORTED_SIGNALS) if cascade is None else cascade
    signals_df = _with_signals(
        docs.select("doc_id", null_to_empty().alias("text")), REPORTED_SIGNALS
    )
    base_failed = expr(" OR ".join(f"({rule.rejects})" for rule in BASE_RULES))
    return _run_cascade(signals_df, cascade).select(
        "doc_id",
        *(col(name).cast("bigint") for name in REPORTED_SIGNALS),
        base_failed.alias("base_failed"),
        (~base_failed & isnull("rejected_by")).alias("kept"),
        "rejected_by",
    )


def drop_low_quality(
    docs: DataFrame, cascade: Sequence[Rule] | None = None
) -> DataFrame:
    """Return the documents that pass every rule, unchanged and without a shuffle.

    If `cascade` is omitted, RULES are planned on these documents; they reject null and empty texts.
    Duplicate rows are either all kept or all dropped.
    """
    cascade = plan_cascade(docs) if cascade is None else cascade
    texts = docs.select(struct("*").alias("row"), null_to_empty().alias("text"))
    return _run_cascade(texts, cascade).filter("rejected_by IS NULL").select("row.*")
