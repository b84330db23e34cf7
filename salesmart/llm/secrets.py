"""Secrets in texts, told apart by how widely each one is copied.

A key that many owners have is an example from some manual. One that a single
owner has may open a door. So each candidate's hash is counted over distinct
repositories and owners of the whole corpus, and that decides what a
candidate is: ``copied`` or ``live``. Copies of one text count once, since a
copied document doesn't make its credentials examples. The same count admits further
candidates: long random-looking keys without a telling name beside them count
as secrets only where they are not widely copied. Names and numbers in web
addresses and file paths are not taken for such keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored

#: Kinds in the order in which spans that start together are listed: pattern, group with the value, least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
    "key": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 0, 24),
}
#: What every text with an assignment has; several times faster to look for than the whole pattern.
ASSIGN_HINT = r"[PpSsTtAa](?i:assword|asswd|ecret|oken|pi_?key)"
RANDOM_KEY = 3  # the kind that counts only where it is not widely copied
#: Addresses hold long names and numbers that are no secrets.
URL = r"""(?:[a-z][a-z0-9+.-]{1,10}://|www\.)[^\s"'<>]+"""
BLOCK_STEPS = 256
COPIED_OWNERS = 10
COPIED_REPOSITORIES = 15

_SPAN = "struct<start:int,kind:int,end:int,hash:string>"
SPANS = "array<struct<start:int,kind:string,end:int,copied:boolean,owners:bigint,repositories:bigint>>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost, non-overlapping matches with a value of at least ``least`` characters.

    Spark's functions return matches without their places. But the pieces
    between them come in the same order, so the lengths add up to the places.
    """
    regex = F.lit(pattern)
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))

    none = F.array().cast(f"array<{_SPAN}>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.sha2(x["value"].cast("binary"), 256).alias("hash"))
        fits = F.length(x["value"]) >= least
        if kind == RANDOM_KEY:
            fits = fits & _random_looking(x["value"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.when(fits, F.array(span)).otherwise(none)).alias("found"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda span: F.struct(
            (span["start"] + state["at"]).alias("start"), span["kind"].alias("kind"),
            (span["end"] + state["at"]).alias("end"), span["hash"].alias("hash")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    def walk(all_steps: Column) -> Column:
        # Adding to an array copies it, so places are first added up within short blocks.
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_steps) - 1) / BLOCK_STEPS).cast("int")), lambda i: F.aggregate(
            F.slice(all_steps, i * BLOCK_STEPS + 1, BLOCK_STEPS), F.struct(F.lit(0).alias("at"), none.alias("found")), step))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("found"))
        return F.flatten(F.aggregate(blocks, start, join)["found"])

    walked = F.transform(F.array(steps), walk)[0]  # so that the steps are worked out once
    hint = F.lit(ASSIGN_HINT) if kind == 0 else regex
    return F.when(F.regexp_like(text, hint), walked).otherwise(none)


def _random_looking(value: Column) -> Column:
    """Upper case, lower case and at least three digits, mixed as they are by chance.

    Cut into words, with or without a capital, and numbers, a random key has
    some 45 pieces in 100 characters. Names and paths have fewer than 30.
    """
    letters = F.regexp_replace(value, "[+/_-]", "")
    pieces = F.length(F.regexp_replace(letters, "[A-Z]?[a-z]+|[A-Z]+|[0-9]+", "x"))
    return value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("(?:[0-9].*){3}") & (pieces >= 0.3 * F.length(letters))


def candidates(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """row, doc_id, owner, repository and all candidate spans of every row, stored."""
    text = F.coalesce(F.col("text"), F.lit(""))
    named = F.concat(*(_spans(text, kind, *rule) for kind, rule in enumerate(list(PATTERNS.values())[:RANDOM_KEY])))
    rows = docs.select("doc_id", owner.alias("owner"), repository.alias("repository"),
                       F.xxhash64("text").alias("text_hash"), named.alias("named"), text.alias("text"),
                       _spans(text, RANDOM_KEY, *PATTERNS["key"]).alias("keys"))
    taken = F.concat("named", _spans(F.col("text"), RANDOM_KEY + 1, URL, 0, 1))
    apart = F.when(F.size("keys") > 0, F.filter("keys", lambda key: ~F.exists(
        taken, lambda span: (span["start"] < key["end"]) & (key["start"] < span["end"])))).otherwise(F.col("keys"))
    return stored(rows.select("doc_id", "owner", "repository", "text_hash", F.concat("named", apart).alias("spans"),
                              F.monotonically_increasing_id().alias("row")), "candidates")


def find_secrets(docs: DataFrame, owner: Column | None = None, repository: Column | None = None,
                 copied_owners: int = COPIED_OWNERS, copied_repositories: int = COPIED_REPOSITORIES) -> DataFrame:
    """The secrets of every row: doc_id, text_hash and spans, an array of
    (start, kind, end, copied, owners, repositories) by start, then kind.

    Places are code points, the end exclusive. ``copied`` marks values that at
    least ``copied_owners`` owners have, in ``copied_repositories``
    repositories or more. Both are counted over distinct texts, each with one
    of its owners. ``repository`` names one within its owner. By default a document's owner is its source, and its repository
    the source's part in one language. A null text has no secrets, and null
    owners count as one. Rows that repeat are returned each; other columns
    are ignored.
    """
    rows = candidates(docs, F.col("source") if owner is None else owner,
                      F.col("lang") if repository is None else repository)
    some = rows.where(F.size("spans") > 0).select(
        "row", "text_hash", "owner", "repository", F.explode("spans").alias("span"))
    # Each value once for every text, then for every repository, then for every owner: a value
    # that a third of all rows hold is spread over all tasks until only its repositories are left.
    spread = stored(
        some.groupBy(F.col("span.hash").alias("hash"), "text_hash")
        .agg(F.min(F.struct("owner", "repository")).alias("home"))
        .groupBy("hash", F.col("home.owner").alias("owner"), F.col("home.repository").alias("repository")).count()
        .groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")), "spread")
    copied = (F.col("owners") >= copied_owners) & (F.col("repositories") >= copied_repositories)
    names = F.array(*map(F.lit, PATTERNS))
    judged = (
        some.join(spread, F.col("span.hash") == F.col("hash"))
        .where((F.col("span.kind") < RANDOM_KEY) | ~copied)
        .select(F.col("row").alias("of_row"), F.struct("span.start", "span.kind", "span.end", copied.alias("copied"),
                                                       "owners", "repositories").alias("span"))
        .groupBy("of_row").agg(F.sort_array(F.collect_list("span")).alias("found"))
    )
    spans = F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), F.element_at(names, s["kind"] + 1).alias("kind"), s["end"].alias("end"),
        s["copied"].alias("copied"), s["owners"].alias("owners"), s["repositories"].alias("repositories")))
    return rows.join(judged, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "text_hash", F.coalesce(spans, F.array().cast(SPANS)).alias("spans"))


def redact(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each span; spans come by start and may overlap."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] >= state["at"], F.concat(state["pieces"], F.array(before, F.lit(mark)))
        ).otherwise(state["pieces"]).alias("pieces"))

    end = lambda state: F.concat(F.array_join(state["pieces"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.aggregate(spans, start, step, end)


def without_live_secrets(docs: DataFrame, mark: str = "[secret]", **options) -> DataFrame:
    """All rows and columns, with ``mark`` in place of secrets that are not widely copied.

    Takes the options of ``find_secrets``. Widely copied values are examples
    and stay. A null text stays null.
    """
    live = (find_secrets(docs, **options)
            .select(F.col("doc_id").alias("__doc_id"), F.col("text_hash").alias("__text_hash"),
                    F.filter("spans", lambda s: ~s["copied"]).alias("__live"))
            .where(F.size("__live") > 0).dropDuplicates(["__doc_id", "__text_hash"]))
    joined = docs.join(stored(live, "live"), F.col("doc_id").eqNullSafe(F.col("__doc_id"))
                       & (F.xxhash64("text") == F.col("__text_hash")), "left")
    clean = F.when(F.col("__live").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("__live"), mark))
    return joined.withColumn("text", clean).select(*(f"`{name}`" for name in docs.columns))
