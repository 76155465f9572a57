"""Quality rules per document, with a verdict per host that shrinks small samples.

Documents are measured by column expressions only. Failures are counted per host, and each
host's failure rate is drawn towards the rate of all hosts by a beta prior fitted to them, so a
host with few documents needs more evidence than one with many. A document is kept if it passes
the basic rules itself and its host isn't rejected.

Null and empty texts have no words and fail. Documents with a null host are judged by their own
rules alone. Repeated rows count each time. Other columns are ignored. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.llm.words import stored

SPACE = r"[\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
#: Hosts are rejected beyond this shrunken share of failing documents.
WORST_RATE = 0.5


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in ``words``."""

    def covered(places: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            new = F.least(F.lit(REPEAT_WORDS), place - total["last"])
            return F.struct((total["n"] + new).alias("n"), place.alias("last"))

        start = F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WORDS).alias("last"))
        return F.aggregate(places, start, add, lambda total: total["n"])

    def repeats(codes: Column) -> Column:
        ordered = F.sort_array(F.transform(codes, lambda code, i: F.struct(code.alias("code"), i.alias("i"))))
        places = bound(
            ordered,
            lambda s: F.transform(
                F.filter(s, lambda x, k: (F.get(s, k - 1)["code"] == x["code"]) | (F.get(s, k + 1)["code"] == x["code"])),
                lambda x: x["i"],
            ),
        )
        return F.when(F.size(F.array_distinct(codes)) == F.size(codes), 0).otherwise(covered(F.sort_array(places)))

    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WORDS - 1))
    codes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WORDS)))
    return F.when(F.size(words) > REPEAT_WORDS, bound(codes, repeats)).otherwise(0)


def document_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``host`` and the measures that the rules use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = bound(
        F.filter(F.split(text, SPACE), lambda w: w != ""),
        lambda words: F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words")),
    )
    return docs.select(
        "doc_id",
        F.col("source").alias("host"),
        measured.alias("m"),
        F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "host", "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words")


def host_rates(judged: DataFrame) -> DataFrame:
    """``host``, its documents, failures, and failure rate under the fitted beta prior."""
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    fit = hosts.agg((F.sum("failures") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean, spread = fit["mean"] or 0.0, fit["spread"] or 0.0
    # Documents that the prior is worth: few if hosts differ, many if they are alike.
    worth = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread else 1000.0
    return hosts.withColumn("rate", (F.col("failures") + mean * worth) / (F.col("n") + worth))


def judge_documents(docs: DataFrame, worst_rate: float = WORST_RATE) -> DataFrame:
    """The measures of every document, whether it fails the basic rules, and whether it is kept."""
    base = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
    # A document also counts against its host if it is mostly symbols or repeated lines.
    more = "10 * n_symbols > n_words OR 10 * n_dup_lines > n_words"
    judged = document_measures(docs).withColumns({"base_failed": F.expr(base), "failed": F.expr(f"{base} OR {more}")})
    judged = stored(judged, "document-measures")
    rejected = host_rates(judged).where(F.col("rate") > worst_rate).select("host", F.lit(True).alias("rejected"))
    return judged.join(rejected, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rejected").isNull()).alias("kept"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
