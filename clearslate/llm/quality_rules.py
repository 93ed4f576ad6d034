"""Quality rules for documents and for the hosts they come from.

Each text is measured and held against two rules: too few words, or too many words in
passages that repeat.  Failures are summed by host.  A host's failure rate is shrunk
towards the rate of all hosts by a beta prior fitted to them, so a few bad pages don't
condemn a small host.  Documents of hosts whose shrunk rate is too high are rejected
with it.

Null texts have no words and fail.  Documents without a host are judged by their text
alone.  Repeated rows are judged each for itself and all count.  An empty corpus stays
empty.  Other columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearslate.operators.materialize import materialize

MIN_WORDS = 10
#: Most words, per cent, in five-word passages that the text holds twice or more.
MAX_REPEATED = 20
#: A host with a higher shrunk failure rate is rejected.
MAX_HOST_FAILURES = 0.5

WINDOW = 5
#: What parts words, besides the space.
BLANKS = "\t\n\x0b\f\r"


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _repeated_words(words: Column) -> Column:
    """Words covered by windows that occur twice or more."""

    def windows(hashes: Column) -> Column:
        each = F.transform(hashes, lambda first, i: F.xxhash64(first, *(F.get(hashes, i + k) for k in range(1, WINDOW))))
        return F.slice(each, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
        return F.aggregate(
            F.sort_array(bind(ordered, repeated)),
            F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
            lambda sums, at: F.struct((sums.words + F.least(F.lit(WINDOW), at - sums.last)).alias("words"), at.alias("last")),
            lambda sums: sums.words)

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: F.coalesce(x.window == F.get(ordered, i + 1).window, F.lit(False)) | (
            (i > 0) & (x.window == F.get(ordered, F.greatest(i - 1, F.lit(0))).window)))
        return F.transform(same, lambda x: x.at)

    return bind(bind(F.transform(words, lambda word: F.xxhash64(word)), windows),
                lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0))


def measure(text: Column) -> Column:
    """A text's n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, all long."""
    text = F.coalesce(text, F.lit(""))
    counts = bind(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")),
             lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    return counts


def measured(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (text, source, ...) as ``doc``, with its host, measures and base_failed."""
    return docs.select(F.struct("*").alias("doc"), F.col("source").alias("host"), measure(F.col("text")).alias("found")).select(
        "doc", "host", "found",
        F.expr(f"found.n_words < {MIN_WORDS} OR 100 * found.n_repeat_words > {MAX_REPEATED} * found.n_words").alias("base_failed"))


def rejected_hosts(judged: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Hosts whose shrunk failure rate is over ``max_failures``, from rows with host and base_failed."""
    hosts = materialize(judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failed")), "hosts")
    # Moments of the rates: what varies beyond chance between hosts sets how far each is shrunk.
    rate, mean = "failed / n", "sum(failed) / sum(n)"
    prior = hosts.selectExpr(f"{mean} AS mean", f"sum(n * pow({rate}, 2)) / sum(n) - pow({mean}, 2) AS spread",
                             "count(*) / sum(n) AS chance").first()
    mean, between = prior.mean or 0.0, 0.0
    if prior.mean is not None:
        between = max(prior.spread - mean * (1 - mean) * prior.chance, 0.0)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0) if between else 1000.0
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("host_rate")).where(F.col("host_rate") > max_failures)


def judge(found: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Rows of ``measured`` with host_rate (of rejected hosts, else null) and kept."""
    return found.join(rejected_hosts(found, max_failures), "host", "left").withColumn(
        "kept", ~F.col("base_failed") & F.col("host_rate").isNull())


def drop_poor(docs: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``docs`` without the rows that the rules reject."""
    return judge(measured(docs), max_failures).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of a folder."""
    found = measured(spark.read.parquet(f"{folder}/documents.parquet"))
    short = found.select(F.struct("doc.doc_id").alias("doc"), "host", "found", "base_failed")
    return judge(materialize(short, "measures")).select("doc.doc_id", "found.*", "base_failed", "kept")
