"""Personal data in texts: exact patterns first, then identifiers found by their context.

Four kinds have exact patterns.  Their matches are seeds for a bootstrapped extraction: the
two words in front of a match form a lexical pattern, patterns and instances form a graph,
and a few rounds of scoring over it find the patterns that nearly always introduce one
kind.  Identifier-like strings behind such a pattern are then personal data as well, though
they miss the exact form.  Everything runs as native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodring.llm.storage import stored, unused

KINDS = ["email", "ip", "card", "phone"]

#: What each kind looks like.  Possessive quantifiers and the look-behinds change no match;
#: they keep the search linear and off the stack on very long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_CARD, _IP = r"[0-9](?:[\x20-]?[0-9]){11,}+", r"[0-9]++(?:\.[0-9]++){3}"
_START = r"(?<![A-Za-z0-9@._%+-])"
#: A string of digits, dots and hyphens alone that is no IP address.
_NUMBER = rf"(?!{_IP})[0-9]++(?:[.-]++[0-9]++)*+(?![@._%+-]*+[A-Za-z0-9]|@)"
#: Brackets around a few digits of a longer number.  A card number beside them stays apart.
_OPEN = rf"\((?=\+?[0-9]{{1,5}}\)[\x20.-]?(?!{_CARD}){_NUMBER})"
_CLOSE = rf"(?<=\([+0-9]{{1,6}})\)[\x20.-]?(?!{_CARD})(?={_NUMBER})"

#: Identifier-like strings: at least five digits, also in groups, or an at sign.
CANDIDATE = (rf"{_START}{_CARD}(?=\x20?\()"
             rf"|(?:{_OPEN}\+?|{_START}\+?(?={_NUMBER}))[0-9](?:(?:[.-]*+|\x20(?={_NUMBER})|\x20?{_OPEN}|{_CLOSE})[0-9]){{4,}}+"
             rf"|{_START}(?=(?:[A-Za-z@._%+-]*+[0-9]){{5}}|[A-Za-z0-9._%+-]*+@)[A-Za-z0-9+](?:[@._%+-]*+[A-Za-z0-9])*+")

BLOCK = 256  # matches whose places are summed up together
LONG_WORD = 60  # characters from which a word of a context is kept as its digest
CARRIED = 256  # characters of words carried from match to match before long ones become digests

#: The start of a text read backwards: two words, each after at most one space that is kept.
_LAST_WORDS = (r"^([\x20\x09-\x0D]?)[\x20\x09-\x0D]*+([^\x20\x09-\x0D]*+)"
               r"([\x20\x09-\x0D]?)[\x20\x09-\x0D]*+([^\x20\x09-\x0D]*+)(?s:.*+)$")

SPAN = "array<struct<start:int,kind:int,end:int,value:string,context:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _digested(back: Column, limit: int) -> Column:
    """``back`` with digests of the whole of its long words, digits taken as alike, if it has more than ``limit`` characters."""
    short = lambda word: F.when(F.length(word) > LONG_WORD, F.md5(F.regexp_replace(F.lower(word), "[0-9]", "0").cast("binary"))).otherwise(word)
    return F.when(F.length(back) > limit, F.array_join(F.transform(F.split(back, r"[\x20\x09-\x0D]", -1), short), " ")).otherwise(back)


def _read_on(back: Column, piece: Column) -> Column:
    """The last two words read, backwards, after ``piece`` follows."""
    return F.regexp_replace(F.concat(F.reverse(piece), _digested(back, CARRIED)), _LAST_WORDS, "$1$2$3$4")


def _context(back: Column) -> Column:
    """The two words of ``back`` forwards, lower-cased, with digits alike; empty if there are fewer."""
    words = F.regexp_extract(_digested(back, LONG_WORD), r"([^\x20\x09-\x0D]++[\x20\x09-\x0D][^\x20\x09-\x0D]++)", 1)
    return F.regexp_replace(F.lower(F.reverse(F.regexp_replace(words, r"[\x09-\x0D]", " "))), "[0-9]", "0")


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches with their places in code points: text pieces between them give the offsets.

    ``context`` holds the two words before a match, backwards and as written.  The words read
    last are carried along, so it may reach over earlier matches.
    Matches are gathered in blocks, since appending to one long array match by match would
    copy it each time.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["before"])
        end = start + F.length(p["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        p["value"].alias("value"), _read_on(state["back"], p["before"]).alias("context"))
        return F.struct(end.alias("at"), _read_on(state["back"], F.concat(p["before"], p["value"])).alias("back"),
                        F.concat(state["found"], F.array(span)).alias("found"))

    def located(all_pairs: Column) -> Column:
        def add_block(state: Column, first: Column) -> Column:
            fresh = F.struct(state["at"].alias("at"), state["back"].alias("back"), F.array().cast(SPAN).alias("found"))
            return F.aggregate(F.slice(all_pairs, first, BLOCK), fresh, add, lambda block: F.struct(
                block["at"].alias("at"), block["back"].alias("back"), F.concat(state["blocks"], F.array(block["found"])).alias("blocks")))

        none = F.struct(F.lit(0).alias("at"), F.lit("").alias("back"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_pairs), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(firsts, none, add_block, lambda state: F.flatten(state["blocks"]))

    return F.get(F.transform(F.array(pairs), located), F.lit(0))  # as a lambda's argument the matches are found once


def exact_spans(text: Column) -> Column:
    """Validated matches of the four patterns, leftmost and non-overlapping per kind, by start and kind."""
    needed = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"),
              "card": text.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9]"), "phone": text.contains("+")}
    none = F.array().cast(SPAN)
    valid = lambda kind: lambda span: _valid(kind, span["value"])
    found = [F.when(needed[kind], F.filter(_matches(text, PATTERNS[kind], i), valid(kind))).otherwise(none)
             for i, kind in enumerate(KINDS)]
    return F.sort_array(F.concat(*found))


def _candidates(text: Column) -> Column:
    return F.when(text.rlike("[0-9@]"), _matches(text, CANDIDATE, -1)).otherwise(F.array().cast(SPAN))


def learn_patterns(seen: DataFrame, rounds: int = 3, min_instances: int = 5, min_score: float = 0.8) -> DataFrame:
    """Contexts that nearly always introduce one kind: ``context``, ``kind``, ``score``.

    ``seen`` has one row per occurrence: ``context``, ``value`` and ``kind`` (-1: not known).
    A pattern's score for a kind is the share of its distinct instances believed to be of
    that kind, with one doubter added.  An instance is believed as much as its best accepted
    pattern; seeds are certain.  Contexts are counted over all texts, and copies of a text
    add nothing, as only distinct instances count.
    """
    edges = stored(seen.where(F.col("context") != "").groupBy("context", "value").agg(F.max("kind").alias("kind")), "pii-graph")
    belief = edges.where("kind >= 0").select("value", F.col("kind").alias("as_kind"), F.lit(1.0).alias("belief")).distinct()
    totals = edges.groupBy("context").agg(F.count("*").alias("total")).where(F.col("total") >= min_instances)
    patterns = None
    for _ in range(rounds):
        patterns = stored(
            edges.join(belief, "value").groupBy("context", "as_kind").agg(F.sum("belief").alias("mass"))
            .where(F.col("mass") >= min_instances * min_score)
            .join(totals, "context")
            .select("context", F.col("as_kind").alias("kind"), (F.col("mass") / (F.col("total") + 1)).alias("score"))
            .where(F.col("score") >= min_score), "pii-patterns")
        learned = (edges.where("kind < 0").drop("kind").join(patterns, "context")
                   .select("value", F.col("kind").alias("as_kind"), F.col("score").alias("belief")))
        seeds = edges.where("kind >= 0").select("value", F.col("kind").alias("as_kind"), F.lit(1.0).alias("belief"))
        belief = seeds.unionByName(learned).groupBy("value", "as_kind").agg(F.max("belief").alias("belief"))
    return patterns


def find_personal_data(docs: DataFrame, text: str = "text", **learning: float) -> DataFrame:
    """Add ``exact`` and ``spans``: arrays of (start, kind, end), by start and kind.

    ``start`` and ``end`` count code points, end exclusive; ``kind`` indexes ``KINDS``.
    ``spans`` holds the exact matches and those found by context.  Null and empty texts get
    empty arrays.  Equal texts get equal spans.  All rows of ``docs`` stay, and all columns but
    earlier ones of these two names.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    digest = F.md5(value.cast("binary"))
    scanned = docs.where(value.rlike("[0-9@]")).select(digest.alias("_digest"), exact_spans(value).alias("exact"), _candidates(value).alias("others"))
    scanned = stored(scanned.where("size(exact) + size(others) > 0"), "pii-scan")
    places = Window.partitionBy("_row_id").orderBy("start", F.desc("kind"))
    known = F.col("kind") >= 0
    reached = F.max(F.when(known, F.col("end"))).over(places.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ahead = F.lead(F.when(known, F.col("start")), 1).over(places)
    seen = (
        scanned.withColumn("_row_id", F.monotonically_increasing_id()).select("_digest", "_row_id", F.explode(F.concat("exact", "others")).alias("s"))
        .select("_digest", "_row_id", "s.*").withColumns({"_reached": reached, "_ahead": ahead})
        .where(known | (F.coalesce(F.col("_reached") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("_ahead") >= F.col("end"), F.lit(True))))
        .select("_digest", "start", "kind", "end", "value", _context(F.col("context")).alias("context"))
    )
    seen = stored(seen, "pii-seen")
    patterns = learn_patterns(seen, **learning)
    best = patterns.groupBy("context").agg(F.max_by("kind", "score").alias("kind"))
    found = (
        seen.where("kind < 0").drop("kind").join(best, "context")
        .groupBy("_digest").agg(F.collect_set(F.struct("start", "kind", "end")).alias("_found"))
    )
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    exact = F.when(value.rlike("[0-9@]"), F.transform(exact_spans(value), place)).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    key, more = unused(docs, "_digest", "_found")
    found = stored(found, "pii-found").withColumnsRenamed({"_digest": key, "_found": more})
    return (
        docs.withColumns({"exact": exact, key: digest}).join(found, key, "left")
        .withColumn("spans", F.when(F.col(more).isNull(), F.col("exact")).otherwise(F.sort_array(F.concat("exact", more))))
        .drop(key, more)
    )


def spans_text(spans: str | Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; an overlapping later span is absorbed."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    names = F.array(*map(F.lit, KINDS))

    def add(state: Column, s: Column) -> Column:
        fresh = F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.concat(F.lit("["), F.get(names, s["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["parts"], F.when(s["start"] >= state["at"], fresh).otherwise(F.array().cast("array<string>"))).alias("parts"))

    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, empty, add, rest)).otherwise(text)
