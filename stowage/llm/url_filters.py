"""URL filters: listed rules, and host reputations by empirical Bayes.

A host with few pages says little about itself, so its rate of bad pages is
shrunk towards that of its registered domain, which is shrunk towards that of
its suffix, and that towards the rate of all pages.  Each level is a beta prior
for the level below, with a strength estimated from how much rates differ there.
A page is blocked when even the lower bound of its host's rate is too high.
A host without labelled pages has the rate that its domain or suffix predicts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.session import Stager, new_work_dir


class UrlRule(NamedTuple):
    """Blocks or allows a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


# Second-level names under which countries register domains.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "ne", "or", "org")
MAX_BAD_RATE = 0.5
BOUND_SDS = 1.645


def url_host(url: Column) -> Column:
    """Lower-case host; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The part below which domains are registered, such as ``com`` or ``co.uk``."""
    shared = "|".join(SHARED_SECOND_LEVELS)
    return F.regexp_extract(host, rf"((?:(?<=\.)(?:{shared})\.[a-z]{{2}}|[^.]*))$", 1)


def domain_of(host: Column) -> Column:
    """The registered domain: one name and the suffix."""
    shared = "|".join(SHARED_SECOND_LEVELS)
    return F.regexp_extract(host, rf"([^.]*\.(?:(?:{shared})\.[a-z]{{2}}|[^.]*)|[^.]*)$", 1)


def rule_verdict(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _shrunk(counts: DataFrame, parent: str, above: DataFrame | None, overall: float) -> tuple[DataFrame, float]:
    """Posterior ``a, b`` of each group, its counts added to a beta prior centred on its parent's mean, and the prior's strength."""
    if above is None:
        with_prior = counts.withColumn("prior", F.lit(overall))
    else:
        with_prior = counts.join(above.select(parent, F.col("mean").alias("prior")), parent)
    # Moments: between-group variance beyond what binomial noise explains.
    m = with_prior.where("n > 1").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * F.col("prior") * (1 - F.col("prior"))).alias("extra"),
        F.sum(F.col("n") * (F.col("n") - 1) * F.col("prior") * (1 - F.col("prior"))).alias("scale")).first()
    share = min(0.5, max(0.001, (m["extra"] or 0.0) / m["scale"])) if m["scale"] else 0.5
    strength = 1 / share - 1
    a = F.col("bad") + F.col("prior") * strength
    b = F.col("n") - F.col("bad") + (1 - F.col("prior")) * strength
    return with_prior.withColumns({"a": a, "b": b}).withColumn("mean", F.col("a") / (F.col("a") + F.col("b"))), strength


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Reputations from labelled pages ``host, bad`` (0 or 1).

    Returns ``level, name, n, bad, mean, bound``: shrunk rate of bad pages and its lower
    bound.  Level ``host`` has each host; ``domain`` and ``suffix`` have what each predicts
    for a host that isn't listed, with the bound of a host without pages.  Pages without a label or a host are left out.  No labels give no reputations.
    """
    # Written once: every level starts from these few counts, not from the pages.
    stage = Stager(outcomes.sparkSession, new_work_dir(outcomes.sparkSession, "url-filters"))
    hosts = (stage(outcomes.where("bad is not null and host <> ''").groupBy("host")
                   .agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("double")).alias("bad")), "hosts")
             .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    # Half a page of each kind keeps the overall rate off 0 and 1.
    overall = ((total["bad"] or 0.0) + 0.5) / ((total["n"] or 0) + 1)
    by_suffix, _ = _shrunk(suffixes, "all", None, overall)
    by_domain, _ = _shrunk(domains, "suffix", by_suffix, overall)
    by_host, strength = _shrunk(hosts, "domain", by_domain, overall)

    def rated(groups: DataFrame, level: str, pages: Column) -> DataFrame:
        sd = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (pages + 1))
        bound = F.greatest(F.col("mean") - BOUND_SDS * sd, F.lit(0.0)).alias("bound")
        return groups.select(F.lit(level).alias("level"), F.col(level).alias("name"), "n", "bad", "mean", bound)

    return (rated(by_host, "host", F.col("a") + F.col("b"))
            .unionByName(rated(by_domain, "domain", F.lit(strength))).unionByName(rated(by_suffix, "suffix", F.lit(strength))))


def filter_urls(pages: DataFrame, reputations: DataFrame, rules: list[UrlRule], url_col: str = "url") -> DataFrame:
    """The table with ``host, path, rule, verdict, bad_rate`` for each row's url.

    A rule decides first.  Without one, a page is blocked when the lower bound of its
    host's rate of bad pages is above ``MAX_BAD_RATE``.  A host that isn't listed has the
    reputation of its domain, or else its suffix; with neither listed, it is allowed.
    """
    url = F.col(url_col)
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    ruled = parsed.withColumn("__ruled", rule_verdict(F.col("host"), F.col("path"), rules))
    hosts = parsed.where("host <> ''").select(F.col("host").alias("__host")).distinct()
    for level, key in (("host", F.col("__host")), ("domain", domain_of(F.col("__host"))), ("suffix", suffix_of(F.col("__host")))):
        listed = reputations.where(F.col("level") == level).select(F.col("name").alias(f"__{level}_name"), F.struct("mean", "bound").alias(f"__{level}_rate"))
        # Suffixes are few, and most hosts share one of them.
        hosts = hosts.join(F.broadcast(listed) if level == "suffix" else listed, key == F.col(f"__{level}_name"), "left")
    rate = F.coalesce("__host_rate", "__domain_rate", "__suffix_rate")
    known = hosts.select("__host", rate["mean"].alias("bad_rate"), rate["bound"].alias("__bound"))
    judged = ruled.join(known, F.col("host") == F.col("__host"), "left")
    return (judged.withColumn("rule", F.col("__ruled.rule"))
            .withColumn("verdict", F.coalesce("__ruled.verdict", F.when(F.col("__bound") > MAX_BAD_RATE, "block").otherwise("allow")))
            .drop("__ruled", "__host", "__bound"))


def junk_page(html: Column) -> Column:
    """Whether a page's text is junk: a label, 1 or 0, for pages that nobody has judged.

    Text is junk when every fifth word or more is a table bar, a word in capitals with
    exclamation marks, or has a run of symbols attached.  A page without text has no label.
    """
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    text = F.replace(text, F.lit("&amp;"), F.lit("&"))
    words = F.regexp_count(text, F.lit(r"\S+"))
    odd = F.regexp_count(text, F.lit(r"[#*$%&]{3}|\s\|\s|!!"))
    return F.when(words > 0, (odd * 5 >= words).cast("int"))
