"""URL filter: explicit rules first, then the reputation of a page's host.

A host's reputation is the share of bad pages among its labelled ones, which come in as a table of outcomes
(from raters, complaints or a classifier). The share is shrunk by beta-binomial priors:
from the host to its registered domain, to its suffix, to all pages. How strongly each level pulls is
estimated from how much the groups of that level differ. A host is blocked only when even the lower bound
of its share is above a limit, so hosts with few pages follow their domain. All work is DataFrame and SQL
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm.tables import landed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule ``(host, path, verdict)`` that fits, written as host and path together, and its
    verdict; null where none fits. A rule fits its host and all subdomains, under its path."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for on, under, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(under)
        text, verdict = F.when(fits, on + under).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def bad_page(html: Column | str, max_symbols: float = 0.05, max_capitals: float = 0.5) -> Column:
    """A page's outcome from its own visible text: true where over ``max_symbols`` of its characters are
    neither letters, digits, white space nor usual punctuation, or over ``max_capitals`` of its letters are
    capitals; null without letters, so that such a page says nothing about its host."""
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")

    def judged(text: Column) -> Column:
        def count(pattern: str) -> Column:
            return F.regexp_count(text, F.lit(pattern))

        letters, symbols = count(r"\p{L}"), count(r"[^\p{L}\p{M}\p{N}\s.,;:!?'\"()\-]")
        bad = (symbols > max_symbols * F.length(text)) | (count(r"\p{Lu}") > max_capitals * letters)
        return F.when(letters > 0, bad)

    # A one-element array, so that the visible text is made once.
    return F.transform(F.array(visible), judged)[0]


def _pull(groups: DataFrame, parent: str) -> float:
    """How many pages the prior of this level counts for, from the spread of the groups' shares around
    their parents' (method of moments)."""
    sums = groups.where(F.col("n") > 0).agg(
        F.sum(F.col("n") * (F.col("k") / F.col("n") - F.col(parent)) ** 2).alias("spread"),
        F.sum(F.col(parent) * (1 - F.col(parent))).alias("chance"),
        F.sum(F.col("n") * F.col(parent) * (1 - F.col(parent))).alias("noise"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("groups"),
    ).first()
    if not sums["n"] or not sums["noise"] or sums["n"] <= sums["groups"]:
        return 10.0
    between = (sums["spread"] - sums["chance"]) / (sums["n"] - sums["groups"])
    inside = sums["noise"] / sums["n"]
    return min(1000.0, max(1.0, inside / between - 1)) if between > 0 else 1000.0


def _last(labels: Column, count: Column) -> Column:
    """The last ``count`` labels of a host, or all if there are fewer."""
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - count + 1, F.lit(1)), count), ".")


def with_domain(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``hosts`` (one row per ``host``) with ``suffix`` and the registered ``domain``, one label longer.

    ``suffixes(suffix)`` holds rules as the Public Suffix List writes them: ``co.uk``; ``*.ck`` for any label
    before ``ck``; ``!www.ck`` for an exception to that. The longest rule wins, an exception over all. Without a
    rule the last label is the suffix."""
    rules = suffixes.where(F.col("suffix").isNotNull()).select(F.lower("suffix").alias("wanted")).distinct()
    labels = F.split("host", r"\.")
    longest = rules.agg(F.max(F.size(F.split("wanted", r"\.")))).first()[0] or 1
    ends = hosts.select("host", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest)))).alias("n"))
    end = _last(labels, F.col("n"))
    any_label = F.concat(F.lit("*."), _last(labels, F.col("n") - 1))
    ends = ends.select("host", "n", F.explode(F.array(end, any_label, F.concat(F.lit("!"), end))).alias("wanted"))
    exception = F.max(F.when(F.col("wanted").startswith("!"), F.col("n") - 1))
    found = ends.join(rules, "wanted").groupBy("host").agg(F.coalesce(exception, F.max("n")).alias("suffix_labels"))
    size = F.coalesce("suffix_labels", F.lit(1))
    return hosts.join(found, "host", "left").select(
        *hosts.columns, _last(labels, size).alias("suffix"), _last(labels, size + 1).alias("domain")
    )


def host_reputation(outcomes: DataFrame, suffixes: DataFrame, z: float = 1.64) -> DataFrame:
    """``outcomes(host, bad)``, one row per page, as one row per host: ``pages`` with an outcome, the
    posterior share ``bad_share`` and its lower bound ``bad_at_least``, ``z`` deviations below."""
    hosts = landed(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("k")), "host-outcomes")
    hosts = landed(with_domain(hosts, suffixes), "hosts")
    total = hosts.agg(F.sum("k"), F.sum("n")).first()
    overall = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)

    def shrunk(groups: DataFrame, name: str, parent: str) -> DataFrame:
        pull = _pull(groups, parent)
        share = (F.col("k") + pull * F.col(parent)) / (F.col("n") + pull)
        return groups.withColumns({name: share, "held": F.col("n") + pull})

    both = [F.sum("n").alias("n"), F.sum("k").alias("k")]
    suffixes = shrunk(hosts.groupBy("suffix").agg(*both).withColumn("all", F.lit(overall)), "in_suffix", "all")
    domains = hosts.groupBy("domain", "suffix").agg(*both).join(suffixes.select("suffix", "in_suffix"), "suffix")
    domains = shrunk(domains, "in_domain", "in_suffix").select("domain", "suffix", "in_domain")
    found = shrunk(hosts.join(domains, ["domain", "suffix"]), "bad_share", "in_domain")
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("held") + 1))
    return found.select(
        "host",
        F.col("n").alias("pages"),
        "bad_share",
        F.greatest(F.col("bad_share") - z * deviation, F.lit(0.0)).alias("bad_at_least"),
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    outcomes: DataFrame,
    suffixes: DataFrame,
    url_col: str = "url",
    max_bad: float = 0.3,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``); existing columns
    of those names are replaced. A rule's verdict stands; other pages are blocked where the lower bound
    of their host's share of bad pages exceeds ``max_bad``.

    ``outcomes(url, bad)`` holds labelled pages, of these or other crawls; a null ``bad`` says nothing.
    Hosts without outcomes are judged by their domain and suffix. ``suffixes`` is described at ``with_domain``. A url
    that is null or has no ``://`` has an empty host and path, and such pages share one reputation. Repeated rows
    stay, and repeated outcomes count as often as they come. An empty table gives an empty result."""
    host, path = url_host(url_col), url_path(url_col)
    unlabelled = pages.select(host.alias("host"), F.lit(None).cast("boolean").alias("bad"))
    labelled = outcomes.select(url_host("url").alias("host"), "bad")
    reputation = host_reputation(labelled.unionByName(unlabelled), suffixes)
    rows = pages.select(F.struct(*[F.col(c) for c in pages.columns]).alias("row"), host.alias("host"), path.alias("path"))
    joined = rows.join(reputation.select("host", "bad_at_least"), "host", "left")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("bad_at_least") > max_bad, "block").otherwise("allow")
    added = ("host", "path", "rule", "verdict")
    return joined.select(
        *[F.col("row")[c].alias(c) for c in pages.columns if c not in added],
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, own).alias("verdict"),
    )
