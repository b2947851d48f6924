"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs ("at most 10% symbols") reject whole languages and formats.
Here every judged measure is summarised per language and source in a
mergeable quantile sketch, the limits are read off the sketch, and a document
fails when it lies far outside what its own group does.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.tables import SPACE, stored, words

SYMBOLS = "[#*$%&|<>]"

JUDGED = ("symbol_share", "dup_line_share", "repeat_share", "word_length")
# Where the distance of a usual document from its group's median is read. Most
# texts have no symbols or repeats at all, so the tail has to tell it for these.
QUANTILES = (0.75, 0.95, 0.99)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts per document: words, word characters, symbols, repeated lines and words.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    at least twice in the text. A NULL text counts as empty. Returns doc_id,
    lang, source and the counts; other columns are not looked at.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    base = docs.select(
        "doc_id",
        "lang",
        "source",
        words(text).alias("w"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    windows = F.when(
        F.size("w") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("w") - 3),
            lambda i: F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    counted = base.select(
        "doc_id",
        "lang",
        "source",
        F.size("w").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        windows.alias("h"),
    )
    # Only texts with a repeated window are sorted. Equal windows then stand
    # side by side, each with its position.
    placed = counted.withColumn(
        "s",
        F.when(
            F.size(F.array_distinct("h")) < F.size("h"),
            F.sort_array(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("h")
    again = F.transform(
        "s",
        lambda x, i: F.when(
            F.coalesce(F.get("s", i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get("s", i + 1)["h"] == x["h"], F.lit(False)),
            x["i"],
        ),
    )
    repeated = placed.withColumn("p", F.sort_array(F.array_compact(again))).drop("s")
    covered = F.aggregate(
        F.transform("p", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("p", i + 1) - x, F.lit(3)))),
        F.lit(0),
        lambda a, b: a + b,
    )
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("p")


def base_failed() -> Column:
    """Too short to judge, or more than half of it repeats."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def with_judged(measures: DataFrame) -> DataFrame:
    """Adds what is judged (0 for a text without words or lines)."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    return measures.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "word_length": share("word_chars", "n_words"),
        }
    )


def group_sketches(measures: DataFrame, k: int = 800) -> DataFrame:
    """One mergeable quantile sketch per judged measure, language and source.

    The rows of this table can be kept and merged with those of later
    batches; a sketch's size depends on ``k``, not on the rows it has seen.
    """
    return measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(c, F.lit(k)).alias(c) for c in JUDGED)
    )


def limits(sketches: DataFrame, spread: float = 4.0, min_rows: int = 100) -> DataFrame:
    """The limits of every judged measure per language and source.

    A limit lies beyond a quantile by ``spread`` times that quantile's distance
    from the median. The first of ``QUANTILES`` that differs from the median
    counts, for the lower limit mirrored; if none does, the median is the limit,
    beyond which one document in a hundred lies. In a group of fewer than ``min_rows``
    documents the quantiles are blended with those of its whole language,
    from the merged sketches of all its sources: the group's own count as
    much as it has rows, so no single document changes the limits at once.
    """
    by_language = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(c).alias(f"all_{c}") for c in JUDGED))
    both = sketches.alias("s").join(by_language.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    own = F.least(F.lit(1.0), F.col("n") / min_rows)

    def blended(measure: str, q: float) -> Column:
        quantile = lambda sketch: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q))
        return own * quantile(measure) + (1 - own) * quantile(f"all_{measure}")

    def limit(measure: str, quantiles: Iterable[float]) -> Column:
        median = blended(measure, 0.5)
        usual = F.coalesce(*(F.nullif(blended(measure, q), median) for q in quantiles), median)
        return usual + spread * (usual - median)

    return both.select(
        "s.lang",
        "s.source",
        *(limit(c, [1 - q for q in QUANTILES]).alias(f"min_{c}") for c in JUDGED),
        *(limit(c, QUANTILES).alias(f"max_{c}") for c in JUDGED),
    )


def judge(docs: DataFrame, spread: float = 4.0, min_rows: int = 100) -> DataFrame:
    """Every document with its measures, its group's limits and the verdict.

    ``kept`` is false if the base rules fail or any judged measure lies beyond
    its group's limits. Documents without language or source form groups of their
    own. Repeated rows are judged alike; an empty table gives no rows.
    """
    measures = stored(with_judged(text_measures(docs)), "quality-measures")
    # Sketches are randomised, so the limits are fixed before they are used.
    # The base rules' failures say nothing about what is usual in a group.
    bounds = stored(limits(group_sketches(measures.where(~base_failed())), spread, min_rows), "quality-limits")
    within = F.lit(True)
    for c in JUDGED:
        beyond = (F.col(c) < F.col(f"min_{c}")) | (F.col(c) > F.col(f"max_{c}"))
        within = within & ~F.coalesce(beyond, F.lit(False))
    m, b = measures.alias("m"), bounds.alias("b")
    joined = m.join(
        b, F.col("m.lang").eqNullSafe(F.col("b.lang")) & F.col("m.source").eqNullSafe(F.col("b.source")), "left"
    )
    return joined.select("m.*", *(f"b.{side}_{c}" for side in ("min", "max") for c in JUDGED)).withColumns(
        {"base_failed": base_failed(), "kept": ~base_failed() & within}
    )
