"""Quality rules whose limits follow the corpus.

Fixed cutoffs suit one language or site and punish another. Here every
(language, source) group is summarised by mergeable quantile sketches, the
limits come from those quantiles, and documents are joined with the limits of
their group. Everything is DataFrame expressions; no Python runs on executors.

Defined cases: a null text counts as empty; an empty text has zero counts and
fails the base rules; documents with a null language or source form groups of
their own; an empty table gives an empty result; repeated rows are judged
alike, each once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcape.llm.common import WORD_BREAK, packed, whole_text, written

#: Characters that prose seldom uses and markup debris is full of.
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Measures with a limit: the least spread that counts, so that a uniform group tolerates small differences.
MEASURES = {"symbol_share": 0.01, "capital_share": 0.05, "repeat_share": 0.10, "duplicate_line_share": 0.10}
#: A limit lies this many spreads (median to upper quartile) above the group's median.
SPREADS = 6.0
#: Groups with fewer documents take the limits of their whole language.
MIN_GROUP = 200


def text_statistics(docs: DataFrame) -> DataFrame:
    """Exact counts of each whole text, as columns beside ``doc``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``n_capitals`` and ``n_lines``. Windows are compared by 64-bit hashes.
    """
    hashed = F.transform(
        F.sequence(F.lit(0), F.col("n_words") - 3),
        lambda i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2)),
    )
    twice = F.filter("ordered", lambda w, i: (w["hash"] == F.get("ordered", i - 1)["hash"])
                     | (w["hash"] == F.get("ordered", i + 1)["hash"]))
    steps = (
        packed(docs)
        .withColumn("words", F.array_remove(F.split(whole_text(), WORD_BREAK), ""))
        .withColumn("n_words", F.size("words"))
        .withColumn("lines", F.filter(F.split(whole_text(), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", F.when(F.col("n_words") >= 3, hashed).otherwise(F.array().cast("array<bigint>")))
        .withColumn("ordered", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ))
        .withColumn("repeated", F.sort_array(F.transform(twice, lambda w: w["at"])))
    )
    covered = F.transform("repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("repeated", i + 1) - at, F.lit(3))))
    # Generated columns: a later filter on them must not be pushed down, where it would repeat the work per word.
    return steps.select("doc", F.inline(F.array(F.struct(
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(whole_text(), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.regexp_count(whole_text(), F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
    ))))


def with_measures(stats: DataFrame) -> DataFrame:
    """Add the base verdict and the shares that get adaptive limits."""
    of = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return stats.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "symbol_share": of("n_symbols", "word_chars"),
        "capital_share": of("n_capitals", "word_chars"),
        "repeat_share": of("n_repeat_words", "n_words"),
        "duplicate_line_share": of("n_dup_lines", "n_lines"),
    })


def group_limits(measured: DataFrame) -> DataFrame:
    """The upper limit of every measure per (lang, source), from merged quantile sketches.

    Sketches are built per group over all documents that pass the base rules
    and merged per language for groups with few documents.
    """
    sound = measured.where(~F.col("base_failed")).select(
        F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"), *MEASURES)
    groups = sound.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    groups = written(groups, "quality-sketches")
    languages = groups.groupBy(F.col("lang").alias("whole_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"whole_{m}") for m in MEASURES])
    both = groups.join(languages, F.col("lang").eqNullSafe(F.col("whole_lang")))

    def limit(measure: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(measure)).otherwise(F.col(f"whole_{measure}"))
        median, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return (median + SPREADS * F.greatest(upper - median, F.lit(least))).alias(f"{measure}_limit")

    return both.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
                       *[limit(m, least) for m, least in MEASURES.items()])


def judge(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each packed row with its statistics, ``base_failed`` and ``kept``.

    ``kept`` is false where the base rules fail or a measure exceeds the limit
    of the document's language and source. Texts are measured once and written
    with their measures; ``carry`` names the input columns to keep (all when
    omitted), so a caller that needs no texts stores none.
    """
    measured = with_measures(text_statistics(docs))
    if carry:
        measured = measured.withColumn("doc", F.struct(*[F.col("doc").getField(c).alias(c) for c in {*carry, "lang", "source"}]))
    measured = written(measured, "quality-measures")
    limits = written(group_limits(measured), "quality-limits")
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(F.col(m) <= F.col(f"{m}_limit"), F.lit(True))
    same_group = F.col("doc.lang").eqNullSafe(F.col("group_lang")) & F.col("doc.source").eqNullSafe(F.col("group_source"))
    return measured.join(limits, same_group, "left").select(
        *measured.columns, (~F.col("base_failed") & within).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only."""
    return judge(docs).where("kept").select("doc.*")
