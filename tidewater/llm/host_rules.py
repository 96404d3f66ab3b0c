"""Quality rules for documents, with a verdict on each host that publishes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import materialize
from tidewater.sources.tables import load

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

# A host is rejected for a rule that more than this share of its documents fail.
HOST_LIMIT = 0.5

# Rules beside the base rule.  Each holds for a document or fails it.
RULES = {
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def _words(text: Column) -> Column:
    trimmed = F.regexp_replace(text, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{WHITE_SPACE}+"))


def _three_word_windows(words: Column) -> Column:
    """Every window with its place, equal windows side by side."""
    window = lambda at: F.struct(F.concat_ws(" ", F.get(words, at), F.get(words, at + 1), F.get(words, at + 2)).alias("text"), at.alias("at"))
    return F.when(F.size(words) < 3, F.array().cast("array<struct<text:string,at:int>>")).otherwise(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)))


def text_measures(documents: DataFrame, host: str = "source") -> DataFrame:
    """Counts that the rules read, one row per row of ``documents``.

    Words are runs of characters other than ASCII white space.  Returns
    ``doc_id``, ``host``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to
    an earlier line) and ``n_repeat_words`` (words inside a three-word window that
    the text holds more than once).  A null text counts as empty.

    Windows are sorted within their own row, so texts never move between tasks.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(rf"[^\x20\x09-\x0D]"))
    split = documents.select("doc_id", F.col(host).alias("host"), text.alias("text"), _words(text).alias("words"), lines.alias("lines"))
    counted = split.select(
        "doc_id",
        "host",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace("text", f"{WHITE_SPACE}+", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _three_word_windows(F.col("words")).alias("windows"),
    )
    text_at = lambda at: F.get(F.col("windows"), at)["text"]
    repeated = F.filter("windows", lambda w, i: w["text"].eqNullSafe(text_at(i - 1)) | w["text"].eqNullSafe(text_at(i + 1)))
    places = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return counted.withColumn("n_repeat_words", F.size(F.array_distinct(places)).cast("bigint")).drop("windows")


def _prior(hosts: DataFrame, rule: str) -> tuple[float, float]:
    """The beta distribution of failure rates over hosts, by the method of moments.

    Hosts count by their documents.  Where rates differ by no more than chance
    would make them, the prior is worth as many documents as there are in total,
    so every host takes the common rate.
    """
    total = hosts.agg(F.sum("n_docs").alias("n"), F.sum(rule).alias("failed"), F.count("*").alias("hosts"), F.sum(1 / F.col("n_docs")).alias("inverse")).first()
    if not total.n:
        return 0.0, 0.0
    mean = total.failed / total.n
    spread = hosts.agg(F.sum(F.col("n_docs") * F.pow(F.col(rule) / F.col("n_docs") - mean, 2))).first()[0] / total.n
    chance = mean * (1 - mean)
    beyond = spread - chance * total.inverse / total.hosts
    weight = min(max((chance - spread) / beyond, 0.0), float(total.n)) if beyond > 0 else float(total.n)
    return mean * weight, (1 - mean) * weight


def host_verdicts(measures: DataFrame) -> DataFrame:
    """How often the documents of each host fail each rule, and what follows for the host.

    ``measures`` comes from ``text_measures``.  Returns ``host``, ``n_docs``, a rate
    per rule (``symbols_rate`` and so on) and ``host_failed``, the rules for which
    the host is rejected.  A rate is shrunk towards that of all hosts by a beta
    prior, so a host with few documents isn't rejected for one bad page.  Documents
    without a host are left out.
    """
    failures = [F.sum(F.expr(rule).cast("bigint")).alias(name) for name, rule in RULES.items()]
    hosts = materialize(measures.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n_docs"), *failures), "hosts")
    rates = {}
    for name in RULES:
        a, b = _prior(hosts, name)
        rates[f"{name}_rate"] = (F.col(name) + a) / (F.col("n_docs") + a + b)
    failed = F.filter(F.array(*[F.when(rate > HOST_LIMIT, F.lit(name)) for name, rate in zip(RULES, rates.values(), strict=True)]), F.isnotnull)
    return hosts.select("host", "n_docs", *[rate.alias(name) for name, rate in rates.items()], failed.alias("host_failed"))


def judge_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """Whether each document passes the quality rules, by itself and by its host.

    ``documents`` needs ``doc_id``, ``text`` and the column ``host``; others are
    ignored.  Returns one row per input row with the counts of ``text_measures``,
    ``base_failed``, ``failed`` (further rules that the document fails),
    ``host_failed`` (rules for which its host is rejected) and ``kept``, true if
    none of the three speaks against the document.

    A document without a host is judged by itself.  Null texts fail the base rule;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    measures = materialize(text_measures(documents, host), "measures")
    verdicts = materialize(host_verdicts(measures).where("size(host_failed) > 0").select("host", "host_failed"), "rejected-hosts")
    none = F.array().cast("array<string>")
    failed = F.filter(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in RULES.items()]), F.isnotnull)
    judged = measures.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", F.expr(BASE_RULE).alias("base_failed"), failed.alias("failed"), F.coalesce("host_failed", none).alias("host_failed")
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0) & (F.size("host_failed") == 0))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on the whole ``documents`` table."""
    return judge_documents(load(spark, data_dir, "documents"))
