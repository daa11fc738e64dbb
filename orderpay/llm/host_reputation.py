"""URL filter by host reputation, with empirical-Bayes shrinkage.

Labelled pages say how often a host's pages are bad. Few labels say little, so a
host's share starts from a beta prior that comes from its registered domain,
the domain's from its suffix and the suffix's from all pages. How strong each
prior is follows from how much the shares below it differ (beta-binomial method
of moments). A host is blocked if even the lower bound of its bad share is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.frames import cut_lineage, table

MOST_BAD = 0.5
DEVIATIONS = 1.64
# Bounds of a prior's weight, in labelled pages.
WEIGHTS = (2.0, 1000.0)
# Under country suffixes, labels like these mark a suffix of two labels, such as co.uk or com.br.
SECOND_LEVELS = ("ac", "co", "com", "edu", "gob", "gov", "go", "mil", "ne", "net", "or", "org")


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, with A-Z lower-cased."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    after = F.substring(url, F.length(rest) + 4, F.length(url))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """The longest ending under which domains are registered: one of `suffixes`, a country's such as co.uk, or the last label."""
    two = F.substring_index(host, ".", -2)
    found = F.when(two.rlike(rf"^(?:{'|'.join(SECOND_LEVELS)})\.[a-z]{{2}}$"), two).otherwise(F.substring_index(host, ".", -1))
    labels = lambda suffix: suffix.count(".") + 1
    for count in sorted({labels(s) for s in suffixes}):
        ending = F.substring_index(host, ".", -count)
        known = ending.isin(*(s for s in suffixes if labels(s) == count))
        found = F.when(known & (F.length(ending) > F.length(found)), ending).otherwise(found)
    return found


def domain_of(host: Column, suffix: Column) -> Column:
    """The suffix with the label before it, or the host if that is all there is."""
    label = F.substring_index(F.substring(host, F.lit(1), F.length(host) - F.length(suffix) - 1), ".", -1)
    return F.when(F.length(host) > F.length(suffix), F.concat_ws(".", label, suffix)).otherwise(host)


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _priors(children: DataFrame, *on: str) -> DataFrame:
    """The mean bad share below each parent and the weight of the prior it makes.

    `children` carry n and bad. The more their shares differ beyond chance, the
    less weight the prior gets, as in an analysis of variance.
    """
    rate, n = F.col("bad") / F.col("n"), F.col("n")
    sums = children.where("n > 0").groupBy(*on).agg(
        F.count("*").alias("m"), F.sum("n").alias("total"), F.sum(n * n).alias("squares"),
        F.sum(n * rate * rate).alias("second"), F.sum("bad").alias("all_bad"),
    )
    mean = F.col("all_bad") / F.col("total")
    within = F.greatest(mean * (1 - mean), F.lit(1e-9))
    scatter = F.col("second") - F.col("total") * mean * mean
    size = F.greatest(F.col("total") - F.col("squares") / F.col("total"), F.lit(1e-9))
    between = F.greatest((scatter - (F.col("m") - 1) * within) / size / within, F.lit(1e-9))
    weight = F.least(F.greatest(1 / between - 1, F.lit(WEIGHTS[0])), F.lit(WEIGHTS[1]))
    return sums.select(*on, mean.alias("mean"), F.when(F.col("m") > 1, weight).otherwise(WEIGHTS[0]).alias("weight"))


def _shrunk(children: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Give each child the share expected under the prior that its parent makes."""
    priors = parents.select(on, F.col("share").alias("prior")).join(_priors(children, on), on, "left")
    joined = children.join(priors.drop("mean"), on).withColumn("weight", F.coalesce("weight", F.lit(WEIGHTS[0])))
    return joined.withColumn("share", (F.col("bad") + F.col("prior") * F.col("weight")) / (F.col("n") + F.col("weight")))


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """One row per host: host, n, bad, share, bound.

    `outcomes` has a row for each page: host and `bad`, null if the page has no
    label. `share` is the posterior mean of the bad share and `bound` its lower
    bound. Hosts without labelled pages get what their domain lets expect.
    `suffixes` names further endings under which domains are registered, such as
    `github.io`.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")
    )
    hosts = hosts.withColumn("suffix", suffix_of(F.col("host"), suffixes))
    hosts = cut_lineage(hosts.withColumn("domain", domain_of(F.col("host"), F.col("suffix"))))
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    top = _priors(suffixes).first()
    mean, weight = (top["mean"], top["weight"]) if top and top["mean"] is not None else (0.5, WEIGHTS[0])
    suffixes = suffixes.withColumn("share", (F.col("bad") + mean * weight) / (F.col("n") + weight))
    domains = _shrunk(domains, suffixes, "suffix").drop("prior", "weight")
    hosts = _shrunk(hosts, domains, "domain")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("weight") + 1))
    return hosts.select("host", "n", "bad", "share", F.greatest(F.col("share") - DEVIATIONS * deviation, F.lit(0.0)).alias("bound"))


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, most_bad: float = MOST_BAD, suffixes: Sequence[str] = ()
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, bad_share.

    `pages` has page_id, url and `bad` (true, false or null if not labelled). The
    longest fitting rule decides; where none fits, the host's reputation does. A
    URL that is null or has no :// has an empty host and path, which form a host
    of their own. `suffixes` is as in `host_reputation`.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "bad")
    reputation = host_reputation(pages.select("host", "bad"), suffixes).select("host", F.col("share").alias("bad_share"), "bound")
    judged = pages.join(reputation, "host").withColumn("found", rule_of(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("bound") > most_bad, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "bad_share"
    )


def filter_urls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every page's URL.

    A page's last number in the path is the id of the document taken from it; a
    page is bad if that document is labelled toxic or of low quality.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})/?$", 1)
    pages = pages.withColumn("document", F.when(number != "", number.try_cast("long")))
    labels = table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("document")).agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    )
    return filter_urls(pages.join(labels, "document", "left"))
