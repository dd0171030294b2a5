"""Secrets in texts, told from copied examples by who owns them across the corpus.

Patterns find candidates of four kinds.  Three of them (an assignment to a
secret's name, an access key, a long hex run) always count.  The fourth, any long
token of mixed letters and digits, is too broad by itself.  It counts only when
the whole corpus shows it in few repositories and one owner has all of these.  A token
that owners have in repositories of their own, or that stands in many repositories of one
owner, is a copied example or a public identifier.  A copy of a repository with another
owner changes nothing.  Distinct repositories and owners are counted for each candidate's
hash, combined before they move, so a token in very many texts is no hot key.

All work is done by built-in functions.  Positions come from the lengths of
the pieces between matches, summed in order, and count code points.

Defined results: null counts as the empty text, which has no spans.  A null owner
or repository is one owner or repository of its own.  Repeated rows are scanned each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.llm.store import documents
from thermoload.session import saved

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds in their order: pattern, group that holds the value, and the least length of that value.
KINDS = {
    "assign": (ASSIGN, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "token": (r"(?<![A-Za-z0-9_+=-])(?=[A-Za-z_+=-]*[0-9])(?=[0-9a-z_+=-]*[A-Z])[A-Za-z0-9_+=-]{20,}", 0, 20),
}

#: The kind that counts only in few repositories, all of one owner.
BROAD = "token"

#: Repositories that a live credential of the broad kind is in at most.
MOST_REPOSITORIES = 10


def _hits(text: Column, kind: str) -> Column:
    """An array with, for each match in order: the characters since the match before, its length, its value's hash."""
    pattern, group, least = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))

    def hit(gap: Column, match: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            F.lit(kind).alias("kind"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            F.when(F.length(value) >= least, F.xxhash64(value)).alias("value"),
        )

    found = F.zip_with(gaps, matches, hit)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<kind:string,gap:int,length:int,value:bigint>>"))


def find_secrets(docs: DataFrame, key: str, text: str, repository: str, owner: str) -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``spans``, an array of (start, kind_order, kind, end, owners, repositories)."""
    rows = docs.select(F.col(key).alias("key"), F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    hits = F.concat(*[_hits(F.col("text"), kind) for kind in KINDS])
    scanned = saved(rows.select("key", "repository", "owner", hits.alias("hits"), F.monotonically_increasing_id().alias("row")), "secret-hits")

    each = scanned.where(F.size("hits") > 0).select("row", "key", "repository", "owner", F.posexplode("hits").alias("place", "hit")).select("*", "hit.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    spans = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where(F.col("value").isNotNull())

    held = each.where(F.col("value").isNotNull()).select("value", "repository", "owner").distinct()
    each_owner = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    by_owner = each_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.max("n").alias("most_of_one"))
    by_repository = held.select("value", "repository").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("repositories"))
    own = (F.col("most_of_one") == F.col("repositories")) & (F.col("repositories") <= MOST_REPOSITORIES)
    live = spans.join(by_owner.join(by_repository, "value"), "value").where((F.col("kind") != BROAD) | own)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", order.alias("kind_order"), "kind", "end", "owners", "repositories")
    found = live.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.slice(F.array(F.struct(*[F.lit(None).cast(t).alias(n) for n, t in _SPAN])), 1, 0)
    return scanned.select("row", "key").join(found, "row", "left").select("key", F.coalesce("spans", none).alias("spans"))


_SPAN = (("start", "long"), ("kind_order", "int"), ("kind", "string"), ("end", "long"), ("owners", "long"), ("repositories", "long"))


def _listed(spans: Column) -> Column:
    """The spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with the sources as owners; all copies of one text are one repository."""
    docs = documents(spark, folder).select("doc_id", "text", "source", F.xxhash64("text").alias("content"))
    found = find_secrets(docs, "doc_id", "text", "content", "source")
    spans, certain = F.col("spans"), F.filter("spans", lambda s: s["kind"] != BROAD)

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("key").alias("doc_id"),
        *map(count, KINDS),
        F.sha2(_listed(certain), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
