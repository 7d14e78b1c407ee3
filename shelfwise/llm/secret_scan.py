"""Secrets in texts, judged by who else has them.

Fixed patterns find assigned passwords and tokens, access keys and long hexadecimal strings.
Other opaque strings could be anything, so their ownership over the whole corpus decides:
a string that several owners have is a copied example, one that a single owner has looks
like a live credential. Everything is done with built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import stored

ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Pattern per kind, in the order in which spans with equal starts are listed.
KINDS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
    # At least 24 letters and digits, both of them, such as keys with a provider's prefix.
    "opaque": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,}",
}
BASE = ["assign", "access", "hex"]
MASK = "[secret]"


def spans_of(text: Column, kind: str) -> Column:
    """Array of (start, place, kind, end, value): the matches of a kind from left to right,
    counted in characters, the end exclusive; place is the kind's place in KINDS."""
    pattern = F.lit(KINDS[kind])
    # Places follow from the lengths of the matches and of what lies between them.
    steps = F.arrays_zip(F.split(text, KINDS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int,value:string>>")

    def add(at: Column, step: Column) -> Column:
        start = at.end + F.length(step.gap)
        end = start + F.length(step.found)
        span = F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("place"), F.lit(kind).alias("kind"),
                        end.alias("end"), step.found.alias("value"))
        return F.struct(end.alias("end"), F.concat(at.spans, F.array(span)).alias("spans"))

    found = F.aggregate(F.filter(steps, lambda s: s.found.isNotNull()),
                        F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda at: at.spans)
    if kind == "assign":
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s.value, ASSIGN, 2)) >= 8)
    return F.when(text.rlike(KINDS[kind]), found).otherwise(none)


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", owner: str = "source",
                 repository: str = "doc_id", copied: int = 3) -> DataFrame:
    """Per row of `docs`: `key`, digest (a hash of the text) and spans, sorted by start and kind.

    A span has start, kind, end, owners and repositories (how many of each hold the value), and live
    (fewer than `copied` owners hold it). Spans of the fixed kinds are always returned, opaque ones
    only where live. Null texts count as empty; a null owner or repository counts as one of its own.
    Values are compared by hash. A value that very many rows hold is first counted per owner.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(docs[key].alias("key"), docs[owner].cast("string").alias("owner"),
                       docs[repository].cast("string").alias("repository"), docs[text].alias("text"))
    rows = rows.select("key", "owner", "repository", F.xxhash64("text").alias("digest"),
                       F.concat(*[spans_of(whole, kind) for kind in BASE]).alias("base"), spans_of(whole, "opaque").alias("opaque"))
    apart = F.filter("opaque", lambda o: ~F.exists("base", lambda b: (b.start < o.end) & (o.start < b.end)))
    spans = F.transform(F.concat("base", apart), lambda s: F.struct(
        s.start.alias("start"), s.place.alias("place"), s.kind.alias("kind"), s.end.alias("end"), F.xxhash64(s.value).alias("value")))
    # The number is stored with the row, so it stays the same when a later step is repeated.
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "key", "owner", "repository", "digest",
                              spans.alias("spans")), "secret-candidates")
    found = rows.select("row", "owner", "repository", F.explode("spans").alias("span")).select("*", "span.value")
    usage = (found.select("value", "owner", "repository").distinct()
             .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
             .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    live = F.col("owners") < copied
    judged = (found.join(usage, "value").where(live | F.col("span.kind").isin(BASE)).groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("span.start", "span.place", "span.kind", "span.end", "owners", "repositories", live.alias("live")))).alias("spans")))
    empty = F.array().cast(judged.schema["spans"].dataType)
    return rows.drop("spans").join(judged, "row", "left").select(
        F.col("key").alias(key), "digest", F.coalesce("spans", empty).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """`docs` (all rows and columns) with every secret in `text` replaced by MASK, and n_chars, where there is one, corrected.

    Values that several owners hold are masked too when a fixed pattern finds them.
    """
    found = find_secrets(docs).where(F.size("spans") > 0).groupBy(F.col("digest").alias("_found")).agg(F.first("spans").alias("_spans"))

    def replace(at: Column, span: Column) -> Column:
        fresh = span.start >= at.end
        return F.struct(F.when(fresh, F.concat(at.out, F.substring("text", at.end + 1, span.start - at.end), F.lit(MASK)))
                        .otherwise(at.out).alias("out"), F.greatest(at.end, span.end).alias("end"))

    masked = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("end")), replace,
                         lambda at: F.concat(at.out, F.substring("text", at.end + 1, F.length("text"))))
    changed = F.col("_spans").isNotNull()
    rows = docs.withColumn("_digest", F.xxhash64("text")).join(found, F.col("_digest") == F.col("_found"), "left")
    rows = rows.withColumn("text", F.when(changed, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        rows = rows.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])
