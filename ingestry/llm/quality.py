"""Quality rules for documents, applied as a short-circuit cascade.

What each rule costs and how many documents it rejects is measured on a
sample.  Rules then run in the order of rejections per cost, and a document is
tested only until the first rule rejects it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^ \t-\r]+"
#: Documents in the sample that sets the order of the rules.  The order changes
#: how long the cascade takes, never what it decides.
SAMPLE_ROWS = 1_000


def let(value: Column, body) -> Column:
    """`body` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks."""
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")


def repeated_words(found: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more."""
    def places(own: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(own) - 3), lambda i: F.struct(
            F.xxhash64(F.get(own, i), F.get(own, i + 1), F.get(own, i + 2)).alias("h"), i.alias("i")))
        return let(F.sort_array(hashed), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])), lambda x: x["i"])))

    # A window adds its words up to where the next one starts.
    covered = let(places(found), lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.coalesce(F.least(F.lit(3), F.get(p, k + 1) - x), F.lit(3))),
        F.lit(0), lambda total, x: total + x))
    return F.when(F.size(found) < 4, 0).otherwise(covered).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """The figures that the rules use, for a text that is not null."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
    }


@dataclass(frozen=True)
class Rule:
    """A name and the condition under which a document is rejected."""

    name: str
    rejects: Column


def standard_rules() -> list[Rule]:
    """Rules on the columns of `with_measures`.  The limits are far from what
    ordinary prose reaches."""
    n = F.col("n_words")
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * F.col("word_chars")),
        Rule("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n)),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.3 * F.size(F.split("text", "\n"))),
        Rule("shouting", F.length(F.regexp_replace("text", r"[^\p{Lu}]", "")) > 0.5 * F.col("word_chars")),
        Rule("few_letters", F.length(F.regexp_replace("text", r"[^\p{L}]", "")) < 0.5 * F.col("word_chars")),
    ]


def ordered(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """`rules` by rejections per second on `sample`, the highest first."""
    gains = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.filter(rule.rejects).count()
        gains.append(rejected / (time.perf_counter() - began))
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gains[i])]


def cascade(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a document, or null.  Later rules are
    not evaluated for it."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, rule.name).otherwise(verdict)
    return verdict


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the text (null: empty), `n_words` and the other measures."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    both = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return (docs.withColumn("text", text).withColumn("_words", both)
            .withColumns({"n_words": F.col("_words.n_words"), **measures(F.col("text")), "n_repeat_words": F.col("_words.n_repeat_words")})
            .drop("_words"))


def judge_quality(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`docs` with its measures, `base_failed`, `rejected_by` and `kept`.

    base_failed: fewer than 50 words, or over half of them in repeated
    three-word windows.  Documents that pass go through the cascade;
    `rejected_by` names the rule that ended it.  Null texts are empty and fail.
    Columns of these names are replaced.
    """
    rules = standard_rules() if rules is None else rules
    sample = with_measures(docs.limit(sample_rows), text_col).cache()
    sample.count()
    rules = ordered(sample, rules)
    sample.unpersist()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (with_measures(docs, text_col).withColumn("base_failed", failed)
            .withColumn("rejected_by", F.when(~F.col("base_failed"), cascade(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept", "rejected_by")
