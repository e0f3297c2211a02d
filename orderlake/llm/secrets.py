"""Credentials in texts: strong patterns, and weak parts that prove each other.

A key assignment, a cloud access key or a long hexadecimal run is reported
wherever it stands.  A user name, a bare token or an endpoint
means little alone.  Such parts are joined by their intervals: each is
reported only where its complements lie within the same scope.  Everything
here is Spark SQL expressions on the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE = 300
#: Characters that are searched together when a text is cut at given places.
PAGE = 1024
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
IDENTIFIER = r"""(?i)\b(?:user(?:name)?|login|client_id|access_key_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
#: 40 characters of any kind, or 20 and more with a digit, a capital and a small letter, which paths and long words seldom have.
BARE_SECRET = (
    r"(?<![A-Za-z0-9/+])(?:[A-Za-z0-9/+]{40}|(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])[A-Za-z0-9/+]{20,}+={0,2})(?![A-Za-z0-9/+=])"
)
ENDPOINT = r"""(?i)\b(?:https?|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+"""
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
_SPAN = "array<struct<start:int,nth:int,end:int,kind:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once a row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(items: Column) -> Column:
    """An array cut into about as many blocks as a block has items.

    Adding items to an array copies it, and searching it reads all of it.  Over
    blocks, both cost far less for texts with very many findings.
    """
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(items))).cast("int"))
    cut = lambda n: F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / n).cast("int")), lambda i: F.slice(items, i * n + 1, n))
    return F.when(F.size(items) > 0, _once(width, cut)).otherwise(F.array())


def _swept(items: Column, none: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Fold items from front to back into a struct of `at`, a position, and `out`, a list."""

    def add_block(state: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("out")), add)
        return _once(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["out"], o["out"]).alias("out")))

    return F.aggregate(_once(items, _blocks), F.struct(F.lit(0).alias("at"), none.alias("out")), add_block)


def _spans(text: Column, pattern: str, kind: str, least: tuple[int, int] | None = None) -> Column:
    """Intervals of the leftmost matches that do not overlap, in characters.

    The matches and the stretches between them add up to the text, which gives
    the places.  `least` is a group's number and its least length; matches
    with less are dropped after the search.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    group = F.regexp_extract_all(text, F.lit(pattern), F.lit(least[0])) if least else found
    lengths = lambda texts: F.transform(texts, lambda t: F.length(t))
    parts = F.arrays_zip(lengths(found).alias("found"), lengths(between).alias("before"), lengths(group).alias("group"))
    none = F.array().cast(_SPAN)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["before"]
        end = start + part["found"]
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("nth"), end.alias("end"), F.lit(kind).alias("kind")))
        kept = part["group"] >= F.lit(least[1] if least else 0)
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["out"], span)).otherwise(state["out"]).alias("out"))

    # The stretch after the last match has no match of its own.
    matches = _once(parts, lambda p: F.slice(p, 1, F.size(p) - 1))
    return F.when(F.regexp_like(text, F.lit(pattern)), _swept(matches, none, add)["out"]).otherwise(none)


def _ordered(spans: Column) -> Column:
    """Blocks of intervals in order of their starts, each with the stretch that it covers."""
    cover = lambda b: F.struct(b[0]["start"].alias("start"), F.array_max(F.transform(b, lambda s: s["end"])).alias("end"), b.alias("spans"))
    return F.transform(_once(F.array_sort(spans), _blocks), cover)


def _meets(part: Column, ordered: Column, reach: int = 0) -> Column:
    """Whether an interval comes within `reach` characters of one of the ordered ones."""
    over = lambda s: (s["start"] < part["end"] + reach) & (s["end"] > part["start"] - reach)
    return F.exists(ordered, lambda block: over(block) & F.exists(block["spans"], over))


def _linked(parts: Column, strong: Column, *complements: Column) -> Column:
    """Those parts that overlap no strong match and have each complement within the scope."""

    def choose(known: Column) -> Column:
        def fits(part: Column) -> Column:
            near = ~_meets(part, known["strong"])
            for i in range(len(complements)):
                near = near & _meets(part, known[f"c{i}"], SCOPE)
            return near

        return F.filter(parts, fits)

    known = F.struct(_ordered(strong).alias("strong"), *[_ordered(c).alias(f"c{i}") for i, c in enumerate(complements)])
    return F.when(F.size(parts) > 0, _once(known, choose)).otherwise(parts)


def with_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `secrets`, the found intervals ordered by start and kind; a column of that name is replaced.

    Each has start, end (exclusive, both in characters) and kind.  `assign`,
    `access` and `hex` are always reported.  `identifier` needs a secret in
    scope, `secret` an identifier or access key, `endpoint` both.  Weak parts
    that overlap a strong match are not repeated.  NULL and empty texts have
    an empty list.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    strong = docs.drop("secrets").withColumns(
        {
            "_assign": _spans(text, ASSIGN, "assign", (2, 8)),
            "_access": _spans(text, ACCESS, "access"),
            "_hex": _spans(text, HEX, "hex"),
            "_identifier": _spans(text, IDENTIFIER, "identifier"),
            "_secret": _spans(text, BARE_SECRET, "secret"),
            "_endpoint": _spans(text, ENDPOINT, "endpoint"),
        }
    )
    base = F.concat("_assign", "_access", "_hex")
    secrets, identifiers = F.concat("_assign", "_secret"), F.concat("_access", "_identifier")
    linked = F.concat(
        _linked(F.col("_identifier"), base, secrets), _linked(F.col("_secret"), base, identifiers), _linked(F.col("_endpoint"), base, secrets, identifiers)
    )
    return strong.withColumn("secrets", F.array_sort(F.concat(base, linked))).drop("_assign", "_access", "_hex", "_identifier", "_secret", "_endpoint")


def listed(spans: Column) -> Column:
    """`kind:start:end` of each interval, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each stretch of found credentials replaced by `mask`; `spans` are ordered by start."""

    def add(state: Column, span: Column) -> Column:
        before = F.array(F.struct(state["at"].alias("start"), span["start"].alias("end")))
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(state["out"], before)).otherwise(state["out"]).alias("out"))

    def stretch(pages: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PAGE).cast("int")
        within = F.slice(pages, first + 1, F.floor((end - 1) / PAGE).cast("int") - first + 1)
        return F.when(end > start, F.substring(F.array_join(within, ""), start % PAGE + 1, end - start)).otherwise("")

    def join(known: Column) -> Column:
        kept = F.transform(known["cuts"]["out"], lambda c: F.concat(stretch(known["pages"], c["start"], c["end"]), F.lit(mask)))
        return F.concat(F.array_join(kept, ""), stretch(known["pages"], known["cuts"]["at"], F.length(text)))

    # Places in a string are found by reading it from its start, so a long text is cut into pages first.
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    cuts = _swept(spans, F.array().cast("array<struct<start:int,end:int>>"), add)
    return F.when(F.size(spans) > 0, _once(F.struct(pages.alias("pages"), cuts.alias("cuts")), join)).otherwise(text)
