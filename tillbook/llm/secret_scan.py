"""Finding credentials in texts and telling live ones from copied examples.

Patterns find candidates in each text. A corpus-wide count then says how many
documents and how many owners each candidate occurs with. A credential that
many owners share is an example somebody copied; one that a single owner has is
likely to be live. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.tables import shared_dir

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"(AKIA)([A-Z0-9]{16,})"
HEX = r"()([0-9a-f]{24,})"
# A long mixed token that no fixed pattern covers, such as a bearer token.
MIXED = (r"(?<![A-Za-z0-9_-])()((?=[a-z_-]*[A-Z0-9])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])"
         r"(?=[a-z0-9_-]*[A-Z])[A-Za-z0-9_-]{20,})")
# Kind, pattern and the fewest characters of its second group.
KINDS = (("assign", ASSIGN, 6), ("access", ACCESS, 16), ("hex", HEX, 24), ("mixed", MIXED, 20))
BASE_KINDS = 3  # the kinds before this one are reported whoever owns them

_SPANS = "array<struct<start:int,kind:int,end:int,secret:binary>>"


def _matches(text: Column, kind: int) -> Column:
    """Spans of one kind, with a digest of the secret part of each."""
    _, pattern, least = KINDS[kind]
    regex = F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    # The text between matches gives their places: split keeps every part.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"),
                         F.regexp_extract_all(text, regex, F.lit(2)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.unhex(F.md5(part["value"])).alias("secret"))
        spans = F.when(F.char_length(part["value"]) >= least,
                       F.concat(state["spans"], F.array(span).cast(_SPANS))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def scan(docs: DataFrame, text: str = "text", owner: str = "source", out: str = "secrets",
         keep: tuple[str, ...] = ("doc_id",), live_owners: int = 1, repository: str | None = None,
         live_repositories: int = 3) -> DataFrame:
    """Columns ``keep`` of every row, with the secrets of its whole text.

    ``out`` is an array of ``start``, ``end`` (code points, end exclusive),
    ``kind``, ``documents`` and ``owners`` that hold the same secret, and
    ``live``: at most ``live_owners`` owners do. Where a column ``repository`` is
    named, a live secret is also in at most ``live_repositories`` of them, since
    an owner may copy an example to many. The array is sorted by start, then by
    kind in the order of ``KINDS``. Spans of kind ``mixed`` are reported only if
    live and clear of the other kinds' spans; all others always are.

    A null or empty text has no secrets. Rows without an owner count as one
    owner, and likewise for repositories. Repeated rows each count as a document
    and are each returned. An older column ``out`` is replaced. An empty table
    gives no rows.
    """
    keep = tuple(c for c in keep if c != out)
    place = F.coalesce(F.col(repository).cast("string"), F.lit("")) if repository else F.lit("")
    shared_dir(docs.sparkSession)
    value = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*[_matches(value, k) for k in range(len(KINDS))])
    rows = (docs.select(F.struct(*[F.col(c) for c in keep]).alias("kept"),
                        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), place.alias("place"), found.alias("spans"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    holders = (rows.select("owner", "place", F.explode(F.array_distinct(F.col("spans.secret"))).alias("secret"))
               .groupBy("secret", "owner", "place").agg(F.count("*").alias("documents"))
               .groupBy("secret", "owner").agg(F.sum("documents").alias("documents"), F.count("*").alias("places"))
               .groupBy("secret").agg(F.sum("documents").alias("documents"), F.count("*").alias("owners"),
                                      F.sum("places").alias("places")))
    owned = (rows.select("row", F.explode("spans").alias("span"))
             .select("row", "span.*").join(holders, "secret")
             .withColumn("live", (F.col("owners") <= live_owners) & (F.col("places") <= max(live_repositories, live_owners)))
             .where((F.col("kind") < BASE_KINDS) | F.col("live"))
             .groupBy("row").agg(F.array_sort(F.collect_list(
                 F.struct("start", "kind", "end", "documents", "owners", "live"))).alias("spans")))
    names = F.array(*[F.lit(name) for name, _, _ in KINDS])
    base = F.filter("spans", lambda s: s["kind"] < BASE_KINDS)
    clear = F.filter("spans", lambda s: (s["kind"] < BASE_KINDS) | ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    listed = F.transform(clear, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), names[s["kind"]].alias("kind"),
        s["documents"].alias("documents"), s["owners"].alias("owners"), s["live"].alias("live")))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,documents:bigint,owners:bigint,live:boolean>>")
    return (rows.select("row", "kept").join(owned, "row", "left")
            .select(F.col("kept").withField(out, F.coalesce(listed, none)).alias("kept")).select("kept.*"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, overlapping ones as one, replaced by ``mark``."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = (span["start"] >= state["at"]) & (span["end"] > state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text)
