"""Secret scans that tell copied examples from live credentials, with DataFrame operations only.

Patterns find candidate credentials.  The corpus then says how each value is used: the number
of distinct documents and of distinct owners holding it.  A value that several owners hold is
a copied example; one that a single owner holds looks live.  Opaque strings that match no
credential pattern are noise in general, and become findings only if a single owner has them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.session import reliable_checkpoint


@dataclass(frozen=True)
class Pattern:
    """A kind of credential: ``group`` holds the value, which needs ``least`` characters."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


CREDENTIALS = (
    Pattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        group=2, least=6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)
#: Long strings of mixed case and digits: keys of unknown services, but also ids and encoded data.
OPAQUE = Pattern("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}")
_PART = 256
_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def find_spans(text: Column, pattern: Pattern, order: int) -> Column:
    """Leftmost non-overlapping matches as structs of start, kind, end (exclusive) and value.

    Positions count code points.  The texts between matches give them: matches and gaps
    alternate, so running sums of both lengths are the bounds.
    """
    gaps, matches = F.split(text, pattern.regex, -1), F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.group)) if pattern.group else matches
    steps = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))
    steps = F.filter(steps, lambda s: s.match.isNotNull())
    nothing = F.array().cast(_SPAN)

    def add(found: Column, step: Column) -> Column:
        start = found.at + F.length(step.gap)
        end = start + F.length(step.match)
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), step.value.alias("value"))
        return F.struct(end.alias("at"), F.concat(found.spans, F.array(span)).alias("spans"))

    def add_part(found: Column, first: Column) -> Column:
        own = F.aggregate(F.slice(steps, first, _PART), F.struct(found.at.alias("at"), nothing.alias("spans")), add)
        return F.element_at(F.transform(F.array(own), lambda part: F.struct(
            part.at.alias("at"), F.concat(found.parts, F.array(part.spans)).alias("parts"))), 1)

    # A growing array is copied at every step, so many matches are added up in parts.
    found = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(_PART)),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("parts")), add_part, lambda found: F.flatten(found.parts))
    found = F.filter(found, lambda s: F.length(s.value) >= pattern.least)
    return F.when(text.rlike(pattern.regex), found).otherwise(nothing)


def _written(spans: Column, kinds: list[str]) -> Column:
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")


def scan_secrets(documents: DataFrame, owner: str = "source", example_owners: int = 2) -> DataFrame:
    """Find credentials in every text and judge them by who else holds them.

    Returns ``doc_id``, ``base_spans`` (matches of ``CREDENTIALS``), ``spans`` (those and the
    opaque strings of a single owner), and the counts ``n_live`` and ``n_example`` of values held
    by fewer than ``example_owners`` distinct owners, or by as many, and ``most_documents``, how many
    documents hold the most copied of its values (0 without a value).

    A null text counts as empty, and documents without an owner count as one owner.  Each row is
    a document, repeated ones too.  An empty table gives no rows.
    """
    patterns = [*CREDENTIALS, OPAQUE]
    text = F.coalesce("text", F.lit(""))
    # The candidates are few and small: storing them spares a second scan of the texts, and fixes the row numbers.
    found = reliable_checkpoint(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.concat(*(find_spans(text, p, i) for i, p in enumerate(CREDENTIALS))).alias("base"),
        find_spans(text, OPAQUE, len(CREDENTIALS)).alias("opaque"),
    ))
    held = found.select("row", "owner", F.explode(F.concat("base", "opaque")).alias("span")).select(
        "row", "owner", "span", F.sha2("span.value", 256).alias("secret"))
    # A document has one owner, so the documents of all owners add up.
    owners = (
        held.groupBy("secret", "owner", "row").agg(F.lit(1).alias("one"))
        .groupBy("secret", "owner").agg(F.count("one").alias("documents"))
        .groupBy("secret").agg(F.count("documents").alias("owners"), F.sum("documents").alias("documents"))
    )
    example = F.col("owners") >= example_owners
    base = F.col("span.kind") < len(CREDENTIALS)
    judged = held.join(owners, "secret").groupBy("row").agg(
        F.collect_list(F.when(~base & ~example, F.col("span"))).alias("added"),
        F.count_if(~example).alias("n_live"),
        F.count_if(example & base).alias("n_example"),
        F.max("documents").alias("most_documents"),
    )
    return found.join(judged, "row", "left").select(
        "doc_id",
        F.col("base").alias("base_spans"),
        F.concat("base", F.coalesce("added", F.array().cast(_SPAN))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"),
        F.coalesce("most_documents", F.lit(0)).alias("most_documents"),
    )


def report_secrets(documents: DataFrame) -> DataFrame:
    """Counts and written positions of the findings of every document."""
    kinds = [p.kind for p in (*CREDENTIALS, OPAQUE)]
    def count(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long")

    return scan_secrets(documents).select(
        "doc_id", *(count(i).alias(f"n_{p.kind}") for i, p in enumerate(CREDENTIALS)),
        F.sha2(_written(F.col("base_spans"), kinds), 256).alias("base_sha256"),
        _written(F.col("spans"), kinds).alias("spans"),
        "n_live", "n_example", "most_documents",
    )
