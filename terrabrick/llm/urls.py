"""URL filter: listed rules, then the likelihood ratio of two character language models.

A rule allows or blocks a host with its subdomains, below a path.  Where no
rule fits, a URL is compared with the ones that rules allow and block.  One
variable-order Markov model for each side gives the chance of a character
after up to four others; a context that was never seen hands over to the
next shorter one.  A URL passes if its log-likelihood ratio for each
character reaches the middle between the two sides' own ratios.

Everything is joins and aggregates over distinct URLs and character runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import materialize

# Host, path and verdict of each rule.
Rule = tuple[str, str, str]
CONTEXT = 4
SMOOTHING = 0.5


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in small letters."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``urls`` (host, path, ...) with the longest fitting ``rule`` and its ``verdict``, else null.

    A host is looked up with each of its endings, so the work for a URL does
    not grow with the number of rules.
    """
    listed = urls.sparkSession.createDataFrame(list(rules), "rule_host string, rule_path string, action string")
    labels = F.split("host", r"\.", -1)
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (urls.select("url", "path", F.explode(endings).alias("rule_host")).join(listed, "rule_host")
               .where(F.expr("startswith(path, rule_path)"))
               .withColumn("rule", F.concat("rule_host", "rule_path"))
               .groupBy("url").agg(F.max(F.struct(F.length("rule"), "rule", "action")).alias("best")))
    return (urls.join(fitting, "url", "left")
            .select(*urls.columns, F.col("best.rule").alias("rule"), F.col("best.action").alias("verdict")))


def character_runs(urls: DataFrame, *columns: str) -> DataFrame:
    """Each character of host and path with up to ``CONTEXT`` before it: ``run``, shortest first.

    A URL starts after ``CONTEXT`` blanks, so its first character has a context too.
    """
    text = F.concat(F.lit(" " * CONTEXT), "host", "path")
    at = (urls.where("host <> '' or path <> ''")
          .select(*columns, text.alias("text"), F.explode(F.sequence(F.lit(CONTEXT + 1), F.length(text))).alias("at")))
    return at.select(*columns, F.explode(F.array(*[
        F.expr(f"substring(text, at - {k}, {k + 1})") for k in range(CONTEXT + 1)])).alias("run"))


def likelihood_ratios(judged: DataFrame) -> DataFrame:
    """The model: for each run, what it adds to the ratio of its next shorter run.

    ``judged`` has host, path and verdict of URLs that a rule decides.  The
    chance of a character after a context is smoothed towards evenness.  The
    ratio of a position is that of its longest run in the table.  Every
    shorter ending of a run is in the table too, so the sum over all runs of
    a position telescopes to that ratio, and one aggregate scores a URL.
    """
    allowed = (F.col("verdict") == "allow").cast("long")
    counts = materialize(character_runs(judged, "verdict").groupBy("run")
                         .agg(F.sum(allowed).alias("good"), F.sum(1 - allowed).alias("bad")))
    contexts = (counts.groupBy(F.expr("substring(run, 1, length(run) - 1)").alias("context"))
                .agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"),
                     F.count(F.lit(1)).alias("kinds")))
    smooth = F.lit(SMOOTHING)
    ratio = (F.log((F.col("good") + smooth) / (F.col("all_good") + smooth * F.col("kinds")))
             - F.log((F.col("bad") + smooth) / (F.col("all_bad") + smooth * F.col("kinds"))))
    ratios = materialize(counts.withColumn("context", F.expr("substring(run, 1, length(run) - 1)"))
                         .join(contexts, "context").select("run", ratio.alias("ratio")))
    shorter = ratios.select(F.col("run").alias("ending"), F.col("ratio").alias("less"))
    return (ratios.withColumn("ending", F.expr("substring(run, 2)")).join(shorter, "ending", "left")
            .select("run", (F.col("ratio") - F.coalesce("less", F.lit(0.0))).alias("gain")))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], keep: list[str], url: str = "url") -> DataFrame:
    """The columns ``keep`` of every page, host, path, rule, score and verdict (allow or block).

    ``rule`` is null where the models decide.  A null URL and one without
    ``://`` have an empty host and path; with no character to judge, their
    score is 0.  If rules allow or block no URL at all, there is nothing to
    compare with and the rest is allowed.  Repeated URLs are judged once.
    """
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                        F.coalesce(F.col(f"`{url}`"), F.lit("")).alias("url"))
    distinct = rows.select("url").distinct().select("url", url_host(F.col("url")).alias("host"),
                                                    url_path(F.col("url")).alias("path"))
    judged = materialize(match_rules(distinct, rules))
    model = likelihood_ratios(judged.where("verdict is not null"))
    gains = character_runs(judged, "url").join(model, "run").groupBy("url").agg(F.sum("gain").alias("gain"))
    length = F.greatest(F.length("host") + F.length("path"), F.lit(1))
    scored = materialize(judged.join(gains, "url", "left")
                         .withColumn("score", F.coalesce("gain", F.lit(0.0)) / length).drop("gain"))
    sides = {r["verdict"]: r for r in scored.where("verdict is not null").groupBy("verdict")
             .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    limit = float("-inf")
    if len(sides) == 2:
        good, bad = sides["allow"], sides["block"]
        # As many spreads away from the one side's mean as from the other's.
        spread = max(good["spread"] + bad["spread"], 1e-9)
        limit = (good["mean"] * bad["spread"] + bad["mean"] * good["spread"]) / spread
    verdict = F.coalesce("verdict", F.when(F.col("score") >= limit, "allow").otherwise("block"))
    return (rows.join(scored.withColumn("verdict", verdict), "url")
            .select("row.*", "host", "path", "rule", "score", "verdict"))
