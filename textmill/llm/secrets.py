"""Find credentials in texts and tell live-looking ones from copied examples.

Patterns find candidates.  A credential of someone's own turns up with one
owner; an example from a manual turns up with many, or in very many repositories
of a few large ones.  So every candidate's hash is counted over the whole corpus
by distinct owners and repositories, and either count can make it an example.  Long
mixed strings that no pattern for credentials covers are reported only where
that count says they are no copied example.  Texts are often copied as a whole,
so a second owner alone makes no example.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.session import materialize

# Kind: pattern, group that holds the credential, and its least length.
# Only "token" depends on the corpus; the others always count.
_OPAQUE = r"A-Za-z0-9+/_=-"
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "token": (rf"(?<![{_OPAQUE}])(?=[{_OPAQUE}]*[0-9])(?=[{_OPAQUE}]*[a-z])(?=[{_OPAQUE}]*[A-Z])[{_OPAQUE}]{{24,}}", 0, 24),
}
BASE_KINDS = ("assign", "access", "hex")
SPAN_COLUMNS = ("base_spans", "spans", "live_spans")
# A value found with at least so many owners is a copied example.
EXAMPLE_OWNERS = 5
# So is one in so many repositories and different texts, whoever owns them.
EXAMPLE_REPOSITORIES = 1000
_CHUNK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _running_sums(numbers: Column) -> Column:
    """Sums of an array's first 1, 2, 3, ... numbers, built in chunks so that long arrays stay cheap."""

    def extend(state: Column, number: Column) -> Column:
        total = state["total"] + number
        return F.struct(total.alias("total"), F.concat(state["sums"], F.array(total)).alias("sums"))

    def start(total: Column) -> Column:
        return F.struct(total.alias("total"), F.array().cast("array<bigint>").alias("sums"))

    def chunk(state: Column, part: Column) -> Column:
        own = F.aggregate(part, start(state["total"]), extend)
        return _let(own, lambda o: F.struct(o["total"].alias("total"), F.concat(state["parts"], F.array(o["sums"])).alias("parts")))

    def whole(n: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(n) - 1) / _CHUNK).cast("int")), lambda i: F.slice(n, i * _CHUNK + 1, _CHUNK))
        empty = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<array<bigint>>").alias("parts"))
        return F.flatten(F.aggregate(parts, empty, chunk)["parts"])

    return _let(numbers, whole)


def _spans(text: Column, kind: str) -> Column:
    """All matches of one kind: ``start, kind, end, value``, counted in characters."""
    pattern, group, least = KINDS[kind]
    number = list(KINDS).index(kind)

    def locate(matches: Column) -> Column:
        # The text between matches and the matches before it add up to each start.
        between = F.split(text, pattern, -1)
        steps = F.zip_with(between, F.concat(F.array(F.lit("")), matches), lambda b, m: (F.length(b) + F.length(m)).cast("bigint"))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
        found = F.zip_with(
            F.slice(_running_sums(steps), 1, F.size(matches)),
            F.arrays_zip(matches.alias("whole"), values.alias("value")),
            lambda start, m: F.struct(
                start.alias("start"), F.lit(number).alias("kind"), (start + F.length(m["whole"])).alias("end"), m["value"].alias("value")
            ),
        )
        return F.filter(found, lambda s: F.length(s["value"]) >= least)

    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, locate(m)).otherwise(none))


def render_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """``docs`` without its texts, with ``base_spans``, ``spans`` and ``live_spans`` for every row.

    ``base_spans`` follows from the text alone.  A credential is a copied
    example if ``example_owners`` owners have it, or if it is in
    ``example_repositories`` repositories and as many different texts; copies
    of one text alone don't make it one.  ``spans`` adds opaque tokens that are
    no examples, and ``live_spans`` are those of ``spans`` that are none.  Both
    give the credential's ``owners`` and ``repositories``.  Owners and
    repositories that are null count as one more owner and repository.  Null
    and empty texts hold nothing; repeated rows are kept.  Columns of ``docs``
    with one of the three names are replaced.
    """
    kept = [c for c in docs.columns if c != text_col]
    found = _found(docs, kept, text_col, owner_col, repository_col, example_owners, example_repositories)
    return found.select(*[_own(c) for c in kept if c.lower() not in SPAN_COLUMNS], *SPAN_COLUMNS)


def _own(name: str) -> Column:
    """A column of the documents in the result of ``_found``."""
    return F.col(f"document.`{name}`").alias(name)


def _found(
    docs: DataFrame,
    kept: Sequence[str],
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """The finds of ``find_secrets`` beside one column ``document``, which holds the columns ``kept`` whatever their names."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*[_spans(text, kind) for kind in BASE_KINDS])
    # What a credential is counted by: each distinct value of these counts once.
    counted = {"owners": F.col(owner_col), "repositories": F.col(repository_col), "texts": text}
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"),
        F.monotonically_increasing_id().alias("row"),
        F.array(*[F.coalesce(F.xxhash64(c), F.lit(0)) for c in counted.values()]).alias("holders"),
        base.alias("base_spans"),
        _spans(text, "token").alias("tokens"),
    )
    # An opaque token inside another credential is no find of its own.
    alone = F.filter("tokens", lambda t: ~F.exists("base_spans", lambda b: (b["start"] <= t["start"]) & (t["end"] <= b["end"])))
    found = found.withColumn("candidates", F.concat("base_spans", alone))
    # Written once, so the row numbers stay the same for both uses below.
    found = materialize(found, "secret-candidates")

    single = found.filter(F.size("candidates") > 0).select("row", "holders", F.explode("candidates").alias("span"))
    single = single.withColumn("hash", F.xxhash64("span.value"))
    holders = single.select("hash", F.posexplode("holders").alias("sort", "holder")).distinct()
    counts = holders.groupBy("hash").agg(*[F.count_if(F.col("sort") == i).alias(name) for i, name in enumerate(counted)])
    judged = single.join(counts, "hash")
    fixed = F.col("span.kind") != list(KINDS).index("token")
    widespread = F.least("repositories", "texts") >= example_repositories
    live = (F.col("owners") < example_owners) & ~widespread
    span = F.struct("span.*", "owners", "repositories")
    by_row = judged.groupBy("row").agg(
        F.collect_list(F.when(fixed | live, span)).alias("spans"),
        F.collect_list(F.when(live, span)).alias("live_spans"),
    )
    joined = found.join(_broadcast_if_small(by_row), "row", "left")
    none = F.array().cast(by_row.schema["spans"].dataType)
    return joined.select("document", "base_spans", *[F.coalesce(c, none).alias(c) for c in ("spans", "live_spans")])


def render_counts(spans: Column) -> Column:
    """Each span's ``owners:repositories``, in the order of ``render_spans``."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["owners"], s["repositories"])), ",")


def _broadcast_if_small(by_row: DataFrame, most: int = 32 << 20) -> DataFrame:
    """Mark the finds for broadcast if they are measured to fit, so that texts needn't be shuffled."""
    stored = materialize(by_row, "secret-finds")
    values = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + F.octet_length(s["value"]) + 80)
    return F.broadcast(stored) if (stored.agg(F.sum(2 * values + 64)).first()[0] or 0) <= most else stored


def redact_live_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None, marker: str = "[secret]", **columns: str) -> DataFrame:
    """``docs`` with ``marker`` in place of every live-looking credential.

    Copied examples stay, and so do all other texts.  ``length_col`` is set
    to the new length where a text changes.  ``columns`` are those that
    ``find_secrets`` takes.
    """
    text = F.col(f"document.`{text_col}`")

    def replace(state: Column, span: Column) -> Column:
        start = span["end"] - F.length(span["value"])
        before = F.substring(text, (state["at"] + 1).cast("int"), (start - state["at"]).cast("int"))
        done = F.when(start >= state["at"], F.concat(state["text"], before, F.lit(marker))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("text"))

    found = _found(docs, docs.columns, text_col, **columns)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    # By where each credential begins, not the words before it.
    ordered = F.array_sort("live_spans", lambda a, b: ((a["end"] - F.length(a["value"])) - (b["end"] - F.length(b["value"]))).cast("int"))
    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    changed = F.size("live_spans") > 0
    found = found.withColumn("clean", F.when(changed, F.aggregate(ordered, start, replace, rest)).otherwise(text))
    result = {text_col: F.col("clean").alias(text_col)}
    if length_col:
        length = F.when(changed, F.length("clean")).otherwise(_own(length_col))
        result[length_col] = length.cast(docs.schema[length_col].dataType).alias(length_col)
    return found.select(*[result.get(c, _own(c)) for c in docs.columns])
