"""Heuristic quality filtering with adaptive thresholds per language and source.

Typical symbol ratios and word lengths differ between German news and English forums. Each metric
is summarised per language and source in a mergeable KLL quantile sketch. These are merged into
language-level and corpus-level sketches, which serve as fallbacks for small groups. A document is
rejected only if it is an outlier within its group, so unlike with fixed-percentile trimming, a
clean group loses no documents. Implemented entirely with Spark SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.tasks import Workspace
from starwright.operators.joins import join_null_safe

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_GROUP_COLUMNS = ["lang", "source"]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# The sketch is exact up to this many documents, with a rank error within 0.1% beyond that.
SKETCH_SIZE = 4096


@dataclass(frozen=True)
class QualityRule:
    """Outlier rule for `measure`, a SQL expression over the output of `compute_text_counts`.

    The limits extend the range between the two `quantiles` by `reach` times its width. The width
    is floored at `min_width`, since both quantiles are zero in many groups.
    """

    name: str
    measure: str
    min_width: float
    quantiles: tuple[float, float] = (0.25, 0.75)
    reach: float = 3.0
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", min_width=0.4, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", min_width=0.03),
    QualityRule(
        "duplicate_lines", "n_dup_lines / n_lines", min_width=0.12, quantiles=(0.1, 0.9)
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words / n_words",
        min_width=0.12,
        quantiles=(0.1, 0.9),
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_group_size: int = 50,
) -> DataFrame:
    """Return the `compute_text_counts` columns plus `base_failed`, `broken_rules` and `kept`.

    Texts with fewer than `min_words` words (including null and empty texts) or too much repetition
    fail the base checks and are excluded when computing limits. `broken_rules` lists the names of
    the violated rules. Limits are inclusive, and a null language or source forms its own group.
    Returns one row per input row, with duplicates counted separately; empty input gives empty output.
    """
    scratch = Workspace(docs.sparkSession, "quality-rules")
    n_words = F.col("n_words")
    base_failed = (n_words < max(min_words, 1)) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    counts = scratch.materialize(compute_text_counts(docs)).withColumn(
        "base_failed", base_failed
    )
    limits = scratch.materialize(
        compute_adaptive_limits(counts.filter(~base_failed), rules, min_group_size)
    )

    def flag_violation(rule: QualityRule) -> Column:
        limit = F.col("limits")[rule.name]
        in_range = F.when(
            n_words > 0, F.expr(rule.measure).between(limit["low"], limit["high"])
        )
        return F.when(~in_range, F.lit(rule.name))

    violations = F.array_compact(F.array(*map(flag_violation, rules)))
    evaluated = join_null_safe(counts, limits, _GROUP_COLUMNS, "left").withColumn(
        "broken_rules", violations
    )
    return evaluated.withColumn(
        "kept", ~base_failed & (F.size("broken_rules") == 0)
    ).drop("limits")


def compute_adaptive_limits(
    counts: DataFrame, rules: Sequence[QualityRule], min_group_size: int
) -> DataFrame:
    """Compute `limits` per `lang` and `source`: a struct of `low` and `high` bounds by rule name."""
    names = [rule.name for rule in rules]
    measures = [F.expr(rule.measure).cast("double") for rule in rules]
    sketches = [F.kll_sketch_agg_double(measure, SKETCH_SIZE) for measure in measures]
    groups = (
        counts.groupBy(*_GROUP_COLUMNS)
        .agg(F.count("*"), *sketches)
        .toDF(*_GROUP_COLUMNS, "size", *names)
    )

    merge_aggs = [F.sum("size").alias("size")]
    merge_aggs += [
        F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in names
    ]
    limits = F.struct(*(_compute_rule_limits(rule).alias(rule.name) for rule in rules))
    limits_if_large = F.when(F.col("size") >= min_group_size, limits)
    lang_limits = (
        groups.groupBy("lang")
        .agg(*merge_aggs)
        .select("lang", limits_if_large.alias("of_language"))
    )
    corpus_limits = (
        groups.agg(*merge_aggs).select(F.when(F.col("size") > 0, limits)).scalar()
    )
    group_limits = groups.select(*_GROUP_COLUMNS, limits_if_large.alias("of_group"))
    return join_null_safe(group_limits, lang_limits, ["lang"]).select(
        *_GROUP_COLUMNS,
        F.coalesce("of_group", "of_language", corpus_limits).alias("limits"),
    )


def _compute_rule_limits(rule: QualityRule) -> Column:
    low, high = (
        F.kll_sketch_get_quantile_double(rule.name, F.lit(q)) for q in rule.quantiles
    )
    margin = rule.reach * F.greatest(high - low, F.lit(rule.min_width))
    lower_bound = low - margin if rule.two_sided else F.lit(float("-inf"))
    return F.struct(lower_bound.alias("low"), (high + margin).alias("high"))


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and full-text counts, which are all 0 for null text.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols`
    the characters `#*$%&|<>`, `n_lines` the non-blank lines, `n_dup_lines` the non-blank lines that
    duplicate an earlier line, and `n_repeat_words` the words covered by a repeated trigram.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(
        "doc_id",
        *_GROUP_COLUMNS,
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOL)).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct("repeated")),
    }
    count_columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return _with_repeated_positions(tokenized).select(
        "doc_id", *_GROUP_COLUMNS, *count_columns
    )


def _with_repeated_positions(tokenized: DataFrame) -> DataFrame:
    """Add a `repeated` column with the positions of all words covered by a repeated trigram.

    Sorting makes duplicates adjacent in O(n log n). Trigrams are first sorted as packed longs (hash
    in the high bits, position in the low bits); the few that share a hash are then compared by text.
    """
    words = F.col("words")

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def pack_trigram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    def find_duplicates(sorted_column: str, key) -> Column:
        return F.filter(
            sorted_column,
            lambda item, i: (key(item) == key(F.get(sorted_column, i - 1)))
            | (key(item) == key(F.get(sorted_column, i + 1))),
        )

    starts = F.array_repeat(F.lit(0), F.size(words) - 2)
    candidates = find_duplicates("numbers", lambda packed: F.shiftright(packed, 32))
    duplicate_starts = find_duplicates(
        "suspects", lambda candidate: candidate["window"]
    )["start"]
    positions = F.transform(
        duplicate_starts, lambda start: F.sequence(start, start + 2)
    )
    return (
        tokenized.withColumn("numbers", F.sort_array(F.transform(starts, pack_trigram)))
        .withColumn("suspects", F.sort_array(F.transform(candidates, unpack_trigram)))
        .withColumn("repeated", F.flatten(positions))
    )
