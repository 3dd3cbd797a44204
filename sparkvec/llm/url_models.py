"""Filtering URLs by rules, then by the ratio of two character language models.

One model is learned from accepted URLs, one from rejected ones, with built-in
Spark expressions only. Both predict each character from up to ``ORDER`` before
it. Counts of short contexts back up those of long ones (Witten-Bell smoothing),
so an unseen context costs little. A URL's score is the mean over its characters
of the log of the ratio. It is blocked below a threshold calibrated on the
URLs that rules decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvec.llm.shared import written

ORDER = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains, and the beginning of a path."""

    verdict: str
    text: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, own_path = self.text.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)


#: Longer rules win over shorter ones.
RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"), Rule("allow", "com/fr/"), Rule("block", "com/de/"))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(urls: DataFrame) -> DataFrame:
    """``urls`` with a row for each character: it and the ``ORDER`` before it."""
    padded = F.concat(F.lit("\n" * ORDER), "host", "path", F.lit("\n"))
    return urls.withColumn("padded", padded).withColumn("at", F.explode(F.sequence(F.lit(1), F.length("padded") - ORDER))).withColumn("gram", F.expr(f"substring(padded, at, {ORDER + 1})")).drop("padded", "at")


def log_ratios(grams: DataFrame) -> DataFrame:
    """``gram, ratio`` from rows of (gram, accepted count, rejected count).

    Each order's counts are sums over the grams with the same ending, so one
    table of whole grams is all that is gathered from the URLs.
    """
    one = F.lit(1.0 / 256)
    scored = grams.withColumn("p_accepted", one).withColumn("p_rejected", one)
    for order in range(ORDER + 1):
        ending = F.right("gram", F.lit(order + 1))
        sums = grams.groupBy(ending.alias("ending")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        context = F.expr(f"left(ending, {order})")
        totals = sums.groupBy(context.alias("context")).agg(*(
            f(kind).alias(f"{name}_{kind}") for kind in ("accepted", "rejected") for name, f in (("n", F.sum), ("kinds", lambda k: F.count(F.when(F.col(k) > 0, 1))))))
        sums = sums.withColumn("context", context).join(totals, "context").select("ending", *(F.col(k).alias(f"c_{k}") for k in ("accepted", "rejected")), *totals.columns[1:])
        scored = scored.withColumn("ending", ending).join(sums, "ending")
        for kind in ("accepted", "rejected"):
            seen = F.col(f"n_{kind}") + F.col(f"kinds_{kind}")
            smoothed = (F.col(f"c_{kind}") + F.col(f"kinds_{kind}") * F.col(f"p_{kind}")) / seen
            scored = scored.withColumn(f"p_{kind}", F.when(seen > 0, smoothed).otherwise(F.col(f"p_{kind}")))
        scored = scored.select(*grams.columns, "p_accepted", "p_rejected")
    return scored.select("gram", F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, *, id_col: str = "page_id", url_col: str = "url", rejected_share: float = 0.02) -> DataFrame:
    """One row for each page: ``page_id, host, path, rule, verdict, score``.

    The longest fitting rule decides, and its text is ``rule``. URLs decided by
    rules are also what the models learn from; they decide the rest, whose
    ``score`` is set. A URL is blocked if it scores below half of the rejected
    URLs and below all but ``rejected_share`` of the accepted ones. A null URL, or one without ``://``, has an empty
    host and path and is judged like any other; if rules decide no URL, all
    are allowed. Repeated pages are judged one by one. Other columns are not read.
    """
    split = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for one in sorted(rules, key=lambda r: len(r.text)):
        fits = one.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, one.text).otherwise(rule), F.when(fits, one.verdict).otherwise(verdict)
    split = split.withColumn("rule", rule).withColumn("ruled", verdict)

    urls = split.groupBy("host", "path").agg(F.max("ruled").alias("ruled"), F.count("*").alias("n"))
    grams = _grams(urls)
    counts = written(grams.groupBy("gram").agg(
        F.count(F.when(F.col("ruled") == "allow", 1)).alias("accepted"), F.count(F.when(F.col("ruled") == "block", 1)).alias("rejected")), "url-grams")
    ratios = written(log_ratios(counts), "url-ratios")
    scores = written(grams.join(ratios, "gram").groupBy("host", "path").agg(F.first("ruled").alias("ruled"), F.avg("ratio").alias("score")), "url-scores")
    accepted, rejected = (F.when(F.col("ruled") == ruled, F.col("score")) for ruled in ("allow", "block"))
    limit = scores.agg(F.least(F.percentile_approx(accepted, rejected_share, 10_000), F.percentile_approx(rejected, 0.5, 10_000)).alias("limit"))

    open_scores = scores.where(F.col("ruled").isNull()).select("host", "path", "score").crossJoin(F.broadcast(limit))
    found = split.join(open_scores, ["host", "path"], "left")
    method = F.when(F.col("score") < F.col("limit"), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "score")
