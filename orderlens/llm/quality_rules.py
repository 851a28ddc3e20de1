"""Keep documents that pass a table of thresholds on length, symbols, stop words and lines.

The table is compiled into one projection of built-in functions, so a scan of
the documents judges them without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import WHITE_SPACE, let, text_of, words_of

WINDOW = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be", "this",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "nicht", "ein",
    "de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans",
    "el", "que", "y", "a", "los", "se", "del", "las", "por", "con", "una", "su", "para", "es", "al",
)


@dataclass(frozen=True)
class Rule:
    """A document passes if ``least <= measure <= most``."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=50, most=1_000_000),
    Rule("repeated_share", most=0.5),
    Rule("mean_word_length", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.01),
    Rule("duplicate_line_share", most=0.5),
)


def measures(text: Column) -> Column:
    """A struct of everything that rules can refer to, for a text that is not null."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    counts = let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        ),
    )
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    line_counts = let(
        lines,
        lambda ls: F.struct(
            F.size(ls).alias("n_lines"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        ),
    )

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    def all_measures(c: Column) -> Column:
        n = c["w"]["n_words"]
        return F.struct(
            n.alias("n_words"),
            c["w"]["word_chars"].alias("word_chars"),
            c["s"].alias("n_symbols"),
            c["l"]["n_dup_lines"].alias("n_dup_lines"),
            c["w"]["n_repeat_words"].alias("n_repeat_words"),
            share(c["w"]["n_repeat_words"], n).alias("repeated_share"),
            share(c["w"]["word_chars"], n).alias("mean_word_length"),
            share(c["s"], n).alias("symbols_per_word"),
            share(c["w"]["n_stop_words"], n).alias("stop_word_share"),
            share(c["l"]["n_dup_lines"], c["l"]["n_lines"]).alias("duplicate_line_share"),
        )

    return let(F.struct(counts.alias("w"), symbols.alias("s"), line_counts.alias("l")), all_measures)


def _repeated_words(words: Column) -> Column:
    """Words inside a window of three words that the text holds at least twice.

    Windows are compared by 64-bit hashes within one text.
    """
    n_windows = F.size(words) - (WINDOW - 1)
    hashes = F.transform(
        F.sequence(F.lit(0), n_windows - 1),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))),
    )

    def again(windows: Column) -> Column:
        """Starts of the windows whose neighbour in hash order is equal."""

        def equals(at: Column, window: Column) -> Column:
            return F.coalesce(F.get(windows, at)["hash"] == window["hash"], F.lit(False))

        # an index below 0 is out of the array and gives null
        found = F.filter(windows, lambda w, k: equals(k - 1, w) | equals(k + 1, w))
        return F.sort_array(F.transform(found, lambda w: w["start"]))

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(s - F.get(starts, k - 1), F.lit(WINDOW)))
        )
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(let(by_hash, again), covered)
        )

    return F.when(n_windows < 2, F.lit(0).cast("long")).otherwise(let(hashes, count))


def passes(measured: Column, rules: tuple[Rule, ...]) -> Column:
    """Whether a struct of measures passes every rule."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict &= measured[rule.measure] >= rule.least
        if rule.most is not None:
            verdict &= measured[rule.measure] <= rule.most
    return verdict


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``documents`` with the columns ``quality`` (a struct of measures) and ``kept``.

    A null text has no words and fails any rule on the least number of words.
    Columns of the input named ``quality`` or ``kept`` are replaced.
    """
    return documents.withColumn("quality", measures(text_of(text))).withColumn(
        "kept", passes(F.col("quality"), rules)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    q = F.col("quality")
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    return judged.select(
        "doc_id",
        *(q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (F.col("kept") & ~failed).alias("kept"),
        *(
            q[c].alias(c)
            for c in ("mean_word_length", "symbols_per_word", "stop_word_share", "duplicate_line_share")
        ),
    )
