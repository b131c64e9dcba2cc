"""Secret scanning with corpus-wide ownership counts, in DataFrame functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.arrow import checkpointed
from quiver.llm.shingles import text_digest


@dataclass(frozen=True)
class Kind:
    """A kind of secret. ``group`` of the pattern is the secret itself and ends the match.

    Matches whose secret is shorter than ``least`` characters don't count. A match of a kind that
    isn't ``certain`` counts only if the secret also looks random and belongs to few owners.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    certain: bool = True


KINDS = (
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
    Kind("mixed", r"[A-Za-z0-9_-]{24,}", certain=False),
)
RANDOM = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
LIST = 200
PLACE = "start: int, place: int, end: int, size: int"


def kind_spans(text: Column, kind: Kind, place: int) -> Column:
    """The kind's matches from left to right as structs; ``secret`` is a hash, ``size`` its length.

    Positions are sums of the lengths of the matches and of the text between them. Spans are
    gathered in lists of up to ``LIST``, as a list is copied whenever it grows.
    """
    whole, secret = (F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(g)) for g in (0, kind.group))
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), whole.alias("whole"), secret.alias("secret"))

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), end.alias("end"),
            F.length(part["secret"]).alias("size"), F.xxhash64(part["secret"]).alias("secret"),
        )
        counts = F.length(part["secret"]) >= kind.least
        if not kind.certain:
            counts = counts & part["secret"].rlike(RANDOM)
        spans = F.when(counts, F.concat(found["spans"], F.array(span))).otherwise(found["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.expr(f"cast(array() as array<struct<{PLACE}, secret: bigint>>)")

    def fold(parts: Column) -> Column:
        def add_list(found: Column, first: Column) -> Column:
            start = F.struct(found["at"].alias("at"), none.alias("spans"))
            added = F.array(F.aggregate(F.slice(parts, first, LIST), start, add))
            return F.transform(added, lambda x: F.struct(x["at"].alias("at"), F.concat(found["lists"], F.array(x["spans"])).alias("lists")))[0]

        start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<array<struct<{PLACE}, secret: bigint>>>)").alias("lists"))
        return F.aggregate(F.sequence(F.lit(1), F.size(parts), F.lit(LIST)), start, add_list, lambda x: F.flatten(x["lists"]))

    folded = F.transform(F.array(parts), fold)[0]  # the parts are found once
    return F.when(text.rlike(kind.pattern), folded).otherwise(none)


def candidate_spans(text: Column) -> Column:
    """All kinds' matches, by start and then by kind as listed."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(kind_spans(text, kind, i) for i, kind in enumerate(KINDS))))


def ownership(spans: DataFrame, owners: int, repositories: int) -> DataFrame:
    """``secret``, ``example``: whether many owners and repositories have it.

    Counted over distinct pairs, which are combined before the shuffle: a secret copied into a
    third of all documents is one row per task.
    """
    pairs = spans.groupBy("secret", "owner", "repository").agg(F.count("*").alias("n"))
    counts = pairs.groupBy("secret").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    example = (F.col("owners") >= owners) & (F.col("repositories") >= repositories)
    return counts.select("secret", example.alias("example"))


def scan(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", owners: int = 3, repositories: int = 5,
    identity: str = "doc_id",
) -> DataFrame:
    """``doc_id`` (the column ``identity``) and ``spans`` of every document: the secrets in its whole text, live or examples.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``size`` (characters of
    the secret, which ends the match), ``certain`` and ``example``. A secret that at least
    ``owners`` different owners have in at least ``repositories`` different repositories is a
    widely copied example; any other looks live. Matches of uncertain kinds are kept only if they
    look live. Unknown (null) owners and repositories are not counted. Null and empty texts have no
    spans; repeated rows are each answered, and count once for ownership.
    """
    found = docs.select(
        F.col(identity).alias("doc_id"), F.col(repository).alias("repository"), F.col(owner).alias("owner"),
        candidate_spans(F.col("text")).alias("spans"),
    )
    found = checkpointed(found).withColumn("row", F.monotonically_increasing_id())
    spans = found.select("row", "repository", "owner", F.inline("spans"))
    judged = spans.join(ownership(spans, owners, repositories), "secret")
    names, certain = (F.array(*(F.lit(x) for x in xs)) for xs in ([k.name for k in KINDS], [k.certain for k in KINDS]))
    judged = judged.withColumn("kind", names[F.col("place")]).withColumn("certain", certain[F.col("place")])
    judged = judged.where("certain or not example").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "place", "end", "size", "kind", "certain", "example"))).alias("kept")
    )
    none = F.expr(f"cast(array() as array<struct<{PLACE}, kind: string, certain: boolean, example: boolean>>)")
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("kept", none).alias("spans"))


def redact(docs: DataFrame, mark: str = "<secret>", **limits: int) -> DataFrame:
    """The documents with every live-looking secret replaced by ``mark``; examples stay.

    ``n_chars``, if there is such a column, is the new length of changed texts. Texts without a live
    secret, null ones among them, don't change. Secrets are looked up by text, so ids may be
    missing or repeated.
    """
    digest = text_digest(F.col("text"))
    live = scan(docs.withColumn("__digest", digest), identity="__digest", **limits).select(
        F.col("doc_id").alias("live_id"), F.filter("spans", lambda s: ~s["example"]).alias("live")
    ).where(F.size("live") > 0)
    live = live.select("live_id", F.explode("live").alias("s"))
    live = live.select("live_id", (F.col("s.end") - F.col("s.size")).alias("start"), "s.end").distinct()
    earlier = Window.partitionBy("live_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)  # one text's spans
    live = live.withColumn("before", F.coalesce(F.max("end").over(earlier), F.lit(0))).where("end > before")
    live = live.groupBy("live_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "before"))).alias("live"))
    # the documents' own columns stay apart from those that are joined, whatever their names
    rows = docs.select(F.struct("*").alias("doc"), digest.alias("id"))
    joined = rows.join(live, F.col("id") == F.col("live_id"), "left")
    untouched = F.col("live").isNull()
    changed = joined.withColumn("text", F.when(untouched, F.col("doc.text")).otherwise(without_spans(F.col("doc.text"), F.col("live"), mark)))
    new = {"text": F.col("text"), "n_chars": F.when(untouched, F.col("doc.n_chars")).otherwise(F.length("text")) if "n_chars" in docs.columns else None}
    return changed.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def without_spans(text: Column, spans: Column, mark: str) -> Column:
    """The text with ``mark`` for every span of ``start``, ``end`` and ``before``, the end of what was cut out before it.

    Pieces are cut from a copy with four bytes a character, where each lies at a known place; the
    time grows with the text and the number of spans, not with their product.
    """
    def cut(wide: Column) -> Column:
        def part(start: Column, size: Column) -> Column:
            return F.decode(F.substring(wide, 4 * start + 1, 4 * size), "UTF-32")

        pieces = F.transform(spans, lambda s: F.concat(part(s["before"], F.greatest(s["start"] - s["before"], F.lit(0))), F.lit(mark)))
        last = F.element_at(spans, -1)["end"]
        return F.concat(F.array_join(pieces, ""), part(last, F.length(wide)))

    return F.transform(F.array(F.encode(text, "UTF-32")), cut)[0]  # the copy is made once
