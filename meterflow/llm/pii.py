"""Personal data: exact patterns as seeds, and contexts learned from them that reveal further identifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.support import small
from meterflow.session import settle

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Exact patterns, in the order in which kinds are listed. Each starts only where a run of its characters
#: starts (or the last match ended) and never gives characters back, so long runs cost one pass.
SEEDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+(?=[0-9])(?:[ ().-]*+[0-9]){10,15}+(?![ ().-]*+[0-9])",
}
#: What else may be an identifier of the kind if its context says so.
LOOSE = {
    "email": r"(?<!\S)[^\s@]++@[^\s@]++",
    "ip": r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}+[0-9A-Fa-f]{1,4}(?![\w:])",
    "card": r"(?<![\w+])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9]|\w)",
    "phone": r"(?<![\w+.-])\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,12}+(?![ ().-]*+[0-9]|\w)",
}
#: What a text must contain for the kind to occur.
_HINTS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
_MARK, _OTHER = "\x01", "\x02"
_SPAN = "struct<start:int,rank:int,end:int,kind:string>"
#: A match with what learning needs: whether it is exact, the words before it and a hash of the identifier.
_FOUND = "struct<start:int,rank:int,end:int,kind:string,seed:boolean,context:string,instance:bigint>"
_CONTEXT_CHARS = 60
#: Arrays are worked through in blocks of this many elements, so that thousands of matches in a text stay cheap.
_BLOCK = 200


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(items: Column) -> Column:
    last = lambda bound: F.floor(F.greatest(F.size(bound) - 1, F.lit(0)) / _BLOCK).cast("int")
    return _let(items, lambda bound: F.transform(F.sequence(F.lit(0), last(bound)), lambda i: F.slice(bound, i * _BLOCK + 1, F.lit(_BLOCK))))


def _scan(items: Column, carry: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Walk over ``items``: ``step(carry, item)`` gives the next carry and an array of what the item adds."""
    nothing = F.array().cast(f"array<{kind}>")

    def one(state: Column, item: Column) -> Column:
        after, added = step(state["carry"], item)
        return F.struct(after.alias("carry"), F.concat(state["out"], added).alias("out"))

    def block(state: Column, part: Column) -> Column:
        walked = F.aggregate(part, F.struct(state["carry"].alias("carry"), nothing.alias("out")), one)
        return _let(walked, lambda w: F.struct(w["carry"].alias("carry"), F.concat(state["out"], F.array(w["out"])).alias("out")))

    start = F.struct(carry.alias("carry"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.aggregate(_blocks(items), start, block, lambda state: F.flatten(state["out"]))


def _context(before: Column) -> Column:
    """The last two words and what follows them, with A-Z in lower case and digits as 0."""
    words = F.regexp_extract(before, r"(\S+\s+\S+\s*|^\s*\S+\s*)$", 1)
    return F.regexp_replace(F.lower(words), "[0-9]", "0")


def _matches(text: Column, kind: str, pattern: str, seed: bool) -> Column:
    """All matches, in order: they are marked, the text is split there and lengths are added up."""
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER), pattern, f"{_MARK}$0{_MARK}")
    nothing = F.array().cast(f"array<{_FOUND}>")

    def step(state: Column, piece: Column) -> tuple[Column, Column]:
        end = state["at"] + F.length(piece)
        valid = state["inside"]
        if pattern == SEEDS["ip"]:
            valid = valid & piece.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
        elif pattern == SEEDS["card"]:
            valid = valid & F.call_function("luhn_check", F.translate(piece, " -", ""))
        # Numbers are the same however they are grouped.
        plain = F.translate(piece, " ().+-", "") if kind in ("card", "phone") else F.lower(piece)
        found = F.struct(
            state["at"].alias("start"), F.lit(list(SEEDS).index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            F.lit(seed).alias("seed"), _context(state["before"]).alias("context"), F.xxhash64(plain).alias("instance"),
        )
        before = F.right(F.concat(state["before"], F.right(piece, F.lit(_CONTEXT_CHARS))), F.lit(_CONTEXT_CHARS))
        after = F.struct(end.alias("at"), (~state["inside"]).alias("inside"), before.alias("before"))
        return after, F.when(valid, F.array(found)).otherwise(nothing)

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"))
    found = _scan(F.split(marked, _MARK), start, step, _FOUND)
    return F.when(text.rlike(_HINTS[kind]) & text.rlike(pattern), found).otherwise(nothing)


def _exact_matches(text: Column) -> list[Column]:
    return [_matches(text, kind, pattern, True) for kind, pattern in SEEDS.items()]


def _all_matches(text: str) -> Column:
    """Every exact match, and the loose ones that touch none of them, in order of start."""
    whole = F.coalesce(F.col(text), F.lit(""))
    exact = _exact_matches(whole)
    loose = [_matches(whole, kind, pattern, False) for kind, pattern in LOOSE.items()]
    keep = lambda found, free: F.when(found["seed"] | free, F.array(found)).otherwise(F.array().cast(f"array<{_FOUND}>"))

    def after_seeds(reach: Column, found: Column) -> tuple[Column, Column]:
        return F.when(found["seed"], F.greatest(reach, found["end"])).otherwise(reach), keep(found, found["start"] >= reach)

    def before_seeds(following: Column, found: Column) -> tuple[Column, Column]:
        return F.when(found["seed"], found["start"]).otherwise(following), keep(found, found["end"] <= following)

    def free(found: Column) -> Column:
        forward = _scan(F.array_sort(found), F.lit(0), after_seeds, _FOUND)
        return F.reverse(_scan(F.reverse(forward), F.lit(2**31 - 1), before_seeds, _FOUND))

    return _let(F.concat(*exact, *loose), lambda found: F.when(F.size(found) > 0, free(found)).otherwise(found))


def learn_patterns(found: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 3, doubt: float = 0.25) -> DataFrame:
    """Contexts (``kind``, ``context``) that announce personal data, learned from all matches in ``found``.

    Identifiers and the contexts in which they stand form a graph, scored in ``rounds``. An exact match scores
    1 in all its contexts. A loose one scores, in each context, the share of its other contexts that the round
    before kept, so no context gains from its own matches. A context is kept if its different identifiers'
    scores add up to ``support`` and make up ``confidence`` of their weights. Identifiers without any score
    weigh ``doubt``, but 1 if they fail the check digit of their kind. So contexts spread from exact matches
    to identifiers that no pattern describes, and from these to contexts without exact matches.
    ``found`` needs ``kind``, ``context``, ``instance`` and ``seed``.
    """
    sightings = settle(found.where("context <> ''").groupBy("kind", "context", "instance").agg(F.max("seed").alias("seed")))
    known = sightings.groupBy("kind", "instance").agg(F.max("seed").alias("known"), F.count("*").alias("n"))
    sightings = settle(sightings.join(known, ["kind", "instance"]))
    scored = sightings.withColumn("score", F.col("known").cast("double"))
    least = F.when(F.col("kind") == "card", 1.0).otherwise(doubt)
    for _ in range(rounds):
        total = F.sum("score")
        kept = (total >= support - 1e-9) & (total >= (confidence - 1e-9) * F.sum(F.col("score") + least * (1 - F.col("score"))))
        contexts = settle(scored.groupBy("kind", "context").agg(kept.cast("int").alias("kept")))
        seen = sightings.join(contexts, ["kind", "context"])
        shared = seen.where("not known and n > 1").groupBy("kind", "instance").agg(F.sum("kept").alias("all_kept"))
        others = (F.coalesce("all_kept", F.lit(0)) - F.col("kept")) / (F.col("n") - 1)
        score = F.when(F.col("known"), 1.0).when(F.col("n") > 1, others).otherwise(0.0)
        scored = seen.join(shared, ["kind", "instance"], "left").withColumn("score", score)
    return contexts.where("kept = 1").select("kind", "context")


def find_personal_data(docs: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 3, doubt: float = 0.25) -> DataFrame:
    """Add ``seed_spans`` and ``spans``: where each text has an e-mail address, IP address, card or phone number.

    Spans are arrays of ``start``, ``rank``, ``end``, ``kind`` in order of start (code points, end exclusive).
    Seed spans match the kind's exact pattern and check. ``spans`` also has looser matches that stand in
    contexts which, over all documents, nearly always announce such data, and that touch no seed.
    ``learn_patterns`` describes how contexts are learned and what the parameters do.

    Null and empty texts have no spans. Equal texts have equal spans. Without seeds nothing is learned.
    Time grows with a text's length and matches, so texts with thousands of matches are no special case.
    Input columns with the names of added ones are replaced.
    """
    named = _let(F.md5("text"), lambda name: F.transform(_all_matches("text"), lambda found: F.struct(name.alias("text"), found.alias("found"))))
    # An outer explode keeps the search from being repeated in a filter on its result.
    rows = docs.select(F.explode_outer(named).alias("row")).where("row is not null")
    sightings = settle(rows.select(F.col("row.text").alias("_text"), "row.found.*"))
    patterns = settle(learn_patterns(sightings, rounds, confidence, support, doubt))
    further = (
        sightings.where("not seed")
        .join(small(patterns), ["kind", "context"])
        .groupBy("_text")
        .agg(F.collect_set(F.struct("start", "rank", "end", "kind")).alias("_further"))
    )
    exact = F.array_sort(F.concat(*_exact_matches(F.coalesce("text", F.lit("")))))
    short = F.transform(exact, lambda found: F.struct(*(found[name].alias(name) for name in ("start", "rank", "end", "kind"))))
    return (
        docs.withColumn("seed_spans", short)
        .join(small(settle(further)), F.md5("text") == F.col("_text"), "left")
        .withColumn("spans", F.array_sort(F.concat("seed_spans", F.coalesce("_further", F.array().cast(f"array<{_SPAN}>")))))
        .drop("_text", "_further")
    )


def redact(text: str = "text", spans: str = "spans") -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans one replacement stays."""
    gap = "struct<start:int,end:int,kind:string>"

    def step(reach: Column, span: Column) -> tuple[Column, Column]:
        before = F.array(F.struct(reach.alias("start"), span["start"].alias("end"), span["kind"].alias("kind")))
        return F.greatest(reach, span["end"]), F.when(span["start"] >= reach, before).otherwise(F.array().cast(f"array<{gap}>"))

    def write(gaps: Column) -> Column:
        first = gaps[0]["start"]
        stretch = F.substring(text, first + 1, F.element_at(gaps, -1)["end"] - first)
        piece = lambda part, g: F.concat(F.substring(part, g["start"] - first + 1, g["end"] - g["start"]), F.lit("<"), g["kind"], F.lit(">"))
        return _let(stretch, lambda part: F.array_join(F.transform(gaps, lambda g: piece(part, g)), ""))

    written = F.array_join(F.transform(_blocks(_scan(F.col(spans), F.lit(0), step, gap)), write), "")
    rest = F.substring(text, F.array_max(F.transform(spans, lambda span: span["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(written, rest)).otherwise(F.col(text))
