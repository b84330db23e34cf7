"""URL filtering by rules and, where none fits, by trust that spreads over links.

Hosts whose pages the rules mostly allow are trusted seeds, those whose pages
they mostly block distrusted ones. Trust runs along links as a personalised
PageRank: who a trusted host links to is likely fine. Distrust runs against
them: who links to a blocked host is suspect. A host is blocked when its
distrust outweighs its trust.

Host edges are the pages' links to other hosts. Hosts of one domain are also
tied to each other through the domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored

DAMPING = 0.85
LINKED_HOST = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A to Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null.

    A rule such as ``("block", "example.com/en/")`` fits its host and all
    subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts with their number: from, to, links. ``pages`` has host and html."""
    links = pages.select(F.col("host").alias("from"), F.explode(
        F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("to"))
    links = links.select("from", F.translate("to", _UPPER, _LOWER).alias("to"), F.lit(1).alias("links"))
    # a.b.example.org - b.example.org - example.org: each host and the domain above it.
    hosts = links.select(F.col("to").alias("host")).unionByName(pages.select("host")).distinct()
    labels = F.split("host", r"\.")
    ties = hosts.where(F.size(labels) > 2).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels) - 2), lambda i: F.struct(
            F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("below"),
            F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("above")))).alias("tie")).distinct()
    ties = ties.select(F.explode(F.array(
        F.struct(F.col("tie.below").alias("from"), F.col("tie.above").alias("to")),
        F.struct(F.col("tie.above").alias("from"), F.col("tie.below").alias("to")))).alias("edge"))
    return (links.unionByName(ties.select("edge.*", F.lit(1).alias("links")))
            .where("`from` <> `to` and `from` <> '' and `to` <> ''").groupBy("from", "to").agg(F.sum("links").alias("links")))


def propagate(edges: DataFrame, seeds: DataFrame, precision: float) -> DataFrame:
    """Trust and distrust of every reached host: host, trust, distrust.

    ``seeds`` has host, kind (``trust`` or ``distrust``) and weight. Both
    kinds run at once, distrust over the reversed edges, until a round reaches
    no new host and changes all ranks together by at most ``precision``.
    """
    both = edges.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("from").alias("host"), "to", "links"),
        F.struct(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("from").alias("to"), "links"),
    )).alias("edge")).select("edge.*")
    both = stored(both, "edges")
    out = stored(both.groupBy("kind", "host").agg(F.sum("links").alias("all_links")), "edges")
    edges = stored(both.join(out, ["kind", "host"]).select(
        "kind", "host", "to", (DAMPING * F.col("links") / F.col("all_links")).alias("share")), "edges")
    # One total for both kinds: a blocked seed weighs as much as a trusted one, however many each side has.
    total = seeds.agg(F.sum("weight")).first()[0] or 1.0
    start = stored(seeds.select("kind", "host", (F.col("weight") / total).alias("rank")), "ranks")
    ranks = start
    while True:
        moved = edges.join(ranks, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("share") * F.col("rank")).alias("rank"))
        kept = start.withColumn("rank", (1 - DAMPING) * F.col("rank"))
        new = moved.unionByName(kept).withColumn("before", F.lit(0.0))
        old = ranks.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("before"))
        ranks = stored(new.unionByName(old).groupBy("kind", "host").agg(
            F.sum("rank").alias("rank"), F.sum("before").alias("before")), "ranks")
        change, reached = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before"))), F.count_if(F.col("before") == 0)).first()
        if not reached and (change or 0) <= precision:
            break
        ranks = ranks.drop("before")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], precision: float = 1e-6,
               tolerance: float = 1.0) -> DataFrame:
    """Verdict on every page's url: page_id, host, path, rule, verdict, trust, distrust.

    The longest rule that fits decides. Without one, the page is blocked if
    its host's distrust exceeds ``tolerance`` times its trust. A null url, or
    one without ``://``, has an empty host and path, and is allowed. Rows that
    repeat are judged each; other columns are ignored.
    """
    seen = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = stored(seen.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)), "urls")
    edges = host_edges(pages.select(url_host(F.col("url")).alias("host"), "html"))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = (ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
             .select("host", F.expr("if(allowed > 0.5, 'trust', if(blocked > 0.5, 'distrust', null))").alias("kind"),
                     F.lit(1.0).alias("weight")).where("kind is not null"))
    trust = stored(propagate(edges, seeds, precision), "trust").withColumnRenamed("host", "of_host")
    suspect = F.coalesce(F.col("distrust") > tolerance * F.col("trust"), F.lit(False))
    return ruled.join(trust, F.col("host") == F.col("of_host"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
