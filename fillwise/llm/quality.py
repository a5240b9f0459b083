"""Quality rules whose thresholds follow the data of each language and source.

Fixed cutoffs that fit English news drop good German tables.  Here each measure of a text is
summed up in a quantile sketch for its language and source; sketches merge, so each group's
thresholds are drawn towards those of all documents, the more the smaller it is.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import map_texts, saved

SYMBOLS = "#*$%&|<>"
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint"

#: Each measure: two counts to divide, and whether only texts above 0 set its thresholds (most
#: texts repeat nothing; the question is how much those repeat that do).
MEASURES = {
    "word_length": ("word_chars", "n_words", False),
    "symbol_share": ("n_symbols", "word_chars", False),
    "dup_line_share": ("n_dup_lines", "n_lines", True),
    "repeat_share": ("n_repeat_words", "n_words", True),
}
#: Room for a measure that is the same in most texts: a share of 1 %.
LEAST_SPREAD = 0.01


def measure(name: str) -> Column:
    """A measure's value; null where the text has no words."""
    above, below, _ = MEASURES[name]
    return F.try_divide(F.col(above).cast("double"), F.col(below).cast("double"))


def text_counts(text: bytes) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated three-word
    windows, and lines with a word.  Words are parted by ASCII white space."""
    words = text.split()
    chars = len(b"".join(words).decode())
    symbols = sum(text.count(s.encode()) for s in SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    seen, repeated = Counter(windows), 0
    if len(seen) < len(windows):
        covered = 0  # words before this one are counted already
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated, len(lines)


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every document (null text: none)."""
    return map_texts(docs, text_counts, COUNTS, keep=("doc_id", "lang", "source"))


def thresholds(counts: DataFrame, reach: float = 3.0, weight: int = 200) -> DataFrame:
    """For each language and source, the ``low`` and ``high`` bound of every measure.

    A bound lies ``reach`` quartile distances outside the quartiles, so an even group loses
    nothing and only texts far from their own kind fall out.  Quartiles are the mean of the
    group's own and those of all texts, which count like ``weight`` texts of the group.
    """

    def sketched(m: str) -> Column:
        return F.kll_sketch_agg_double(F.when(measure(m) > 0, measure(m)) if MEASURES[m][2] else measure(m)).alias(m)

    sketches = saved(counts.groupBy("lang", "source").agg(*map(sketched, MEASURES)), "quality-sketches")
    merged = sketches.agg(*(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)).first()

    def bounds(m: str) -> Column:
        own, every = F.kll_sketch_get_n_double(m), F.lit(merged[m]).cast("binary")

        def quartile(q: float) -> Column:
            of_all = F.when(F.kll_sketch_get_n_double(every) > 0, F.kll_sketch_get_quantile_double(every, F.lit(q)))
            of_own = F.when(own > 0, F.kll_sketch_get_quantile_double(F.col(m), F.lit(q)))
            return (F.coalesce(of_own, F.lit(0.0)) * own + of_all * weight) / (own + weight)

        low, high = quartile(0.25), quartile(0.75)
        spread = F.greatest(high - low, F.lit(LEAST_SPREAD)) * reach
        return F.struct((low - spread).alias("low"), (high + spread).alias("high")).alias(f"{m}_bounds")

    return sketches.select("lang", "source", *map(bounds, MEASURES))


def filter_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, reach: float = 3.0) -> DataFrame:
    """The counts of every document with ``base_failed`` (too few words, or too many of them
    in repeated windows) and ``kept`` (neither that nor outside its group's thresholds).

    Null languages and sources form groups of their own; repeated rows are judged each; an
    empty table gives no rows.
    """
    counts = saved(measure_documents(docs), "quality-counts")
    bounds = thresholds(counts, reach=reach).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words"))
    above_low = lambda m: F.lit(True) if MEASURES[m][2] else measure(m) >= F.col(f"{m}_bounds.low")
    within = [F.coalesce(above_low(m) & (measure(m) <= F.col(f"{m}_bounds.high")), F.lit(True)) for m in MEASURES]
    verdict = within[0]
    for rule in within[1:]:
        verdict = verdict & rule
    joined = counts.join(bounds, same, "left").withColumn("base_failed", failed)
    return joined.withColumn("kept", ~F.col("base_failed") & verdict).drop("of_lang", "of_source", *(f"{m}_bounds" for m in MEASURES))
