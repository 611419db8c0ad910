"""Quality rules judged per document and per host.

Every document is measured by word and line rules. Failures are then counted
per host. A host with few documents says little, so its failure rate is shrunk
towards the corpus by a beta prior fitted to the hosts themselves. Documents
of a host whose shrunk rate is too high are rejected with it.

Null and empty texts have no words and fail. Documents without a host form one
host of their own. Repeated rows are judged one by one. Extra columns stay,
except those named like a measure, which the measure replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.llm.text import BLANK_RUN, let, run_hashes, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
WINDOW = 5


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text."""
    def spread(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.when(
            k > 0, F.least(F.lit(WINDOW), at - F.get(starts, k - 1))).otherwise(WINDOW))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def covered(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda one, k: (
            (F.get(ordered, k - 1)["run"] == one["run"])
            | (F.get(ordered, k + 1)["run"] == one["run"])).eqNullSafe(True))
        return let(F.sort_array(F.transform(twins, lambda one: one["at"])), spread)

    def counted(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(
            runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs),
                      let(ordered, covered)).otherwise(F.lit(0).cast("bigint"))

    return let(run_hashes(tokens, WINDOW), counted)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the measures of each text and whether the rules reject it.

    A text fails with fewer than 10 words, or with over 20 % of its words in
    repeated windows.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def measures(tokens: Column) -> Column:
        lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.length(F.regexp_replace(content, BLANK_RUN, "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("bigint")
            .alias("n_symbols"),
            let(lines, lambda full: F.size(full) - F.size(F.array_distinct(full)))
            .cast("bigint").alias("n_dup_lines"),
            repeated_words(tokens).alias("n_repeat_words"))

    # An exploded one-element array is computed once; a struct column alone
    # would be computed again for each of its fields.
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in (*MEASURES, "kept")]
    measured = docs.select(*kept, F.explode(F.array(let(words(content), measures))).alias("_found"))
    return measured.select(
        *kept, *[F.col("_found")[name].alias(name) for name in MEASURES[:-1]],
        ((F.col("_found.n_words") < 10)
         | (100 * F.col("_found.n_repeat_words") > 20 * F.col("_found.n_words")))
        .alias("base_failed"))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the prior.

    The prior is a beta distribution whose mean is the corpus rate and whose
    weight, in documents, follows from how far host rates spread around it.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.col("base_failed").cast("bigint")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    total, failed, squares, n_hosts = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed"), F.sum(F.col("n_docs") * rate * rate),
        F.count(F.lit(1))).first()
    mean = failed / total if total else 0.0
    # Part of the spread is chance: with n documents a host adds
    # mean * (1 - mean) / n of it, weighted here by its documents.
    noise = mean * (1 - mean)
    spread = max((squares / total - mean * mean) - noise * n_hosts / total, 0.0) if total else 0.0
    weight = min(max(noise / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.withColumn("shrunk_rate", (F.col("n_failed") + F.lit(mean * weight))
                            / (F.col("n_docs") + F.lit(weight)))


def judge(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """measured with `kept`: false for failed texts and for rejected hosts.

    `measured` is read three times, so it should be a written table.
    """
    rejected = (host_rates(measured, host).where(F.col("shrunk_rate") > max_rate)
                .select(F.col("host").alias("_host"), F.lit(True).alias("_rejected")))
    return (measured.join(rejected, F.col(host).eqNullSafe(F.col("_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull())
            .drop("_host", "_rejected"))
