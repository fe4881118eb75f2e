"""Personal data in texts: by pattern, and by the words that introduce it.

E-mail addresses, IP addresses, card and phone numbers are found by their
form.  They are also seeds: the word before a seed is a lexical pattern,
and a pattern that introduces identifiers nearly always it occurs is
trusted, so that what else it introduces is taken for personal data too,
such as a phone number without its prefix after "phone:".  What is found so
makes further patterns trusted, those that introduce the same values
elsewhere.  Patterns and values form a graph, on which trust spreads for a
fixed number of turns.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.llm.tables import spread_join, stored, text_hash

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Each form is matched leftmost first without overlaps.  A run that has
#: failed from its start isn't tried again from within, and repetitions keep
#: what they took, so time grows with the text's length only.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Four numbers of at most 255.
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
#: Marks that surround a word without being part of it.
OUTER = "\"'()[]{}<>.,;:!?"
#: A word of digit groups joined by brackets, dots or hyphens.
NUMBER = r"\(?[0-9][0-9().-]*+(?=[\"'()\[\]{}<>.,;:!?]*+(?!\S))"
#: What could be an identifier: numbers joined by single spaces, or one word.
CANDIDATE = rf"(?<!\S)(?:{NUMBER}(?: {NUMBER})++|(?=\S{{6}})(?=\S*@|(?:[^\s0-9]*+[0-9]){{4}})\S++)"
#: Candidates have at least six characters, with four digits or an at sign.
ENOUGH = r"(?s)^(?=.{6})(?:[^@]*+@|(?:[^0-9]*+[0-9]){4})"
#: A number that starts with a group in brackets, which belong to it.
BRACKETED = r"^\([0-9]+\)[ .-]?\(?[0-9]"
#: Characters before a span in which its pattern, the word that precedes it, is looked for.
CONTEXT = 60


def matches(text: Column, form: str, kind: int) -> Column:
    """All matches of ``form``: kind, place in order, value, and how long what lies before it is and ends."""
    values = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    pairs = F.arrays_zip(values.alias("value"), F.slice(F.split(text, form, -1), 1, F.size(values)).alias("gap"))
    found = F.transform(
        pairs,
        lambda p, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), p["value"].alias("value"), F.length(p["gap"]).alias("gap"), F.substring(p["gap"], -CONTEXT, CONTEXT).alias("before")
        ),
    )
    return F.when(F.regexp_like(text, F.lit(form)), found).otherwise(F.array().cast("array<struct<kind:int,nth:int,value:string,gap:int,before:string>>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right is doubled."""
    figures = F.transform(F.split(F.reverse(number), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(figures, F.lit(0), lambda s, d: s + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits(value)).between(14, 19), luhn(digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def pattern(before: Column) -> Column:
    """The word before a span, in lower case; null if there is none or it touches the span."""
    word = F.regexp_extract(before, r"(?:^|\s)(\S+)\s+$", 1)
    return F.when(word != "", F.lower(word))


def mentions(texts: DataFrame) -> DataFrame:
    """Spans of all kinds, and words and spaced numbers that could be identifiers outside of them (kind null).

    A match starts where all earlier matches and what lies between them end.
    Positions are summed over rows of matches rather than within the text's
    row, so a log file with very many addresses takes no longer than others.
    """
    other = len(KINDS)
    found = F.concat(*(matches(F.col("text"), form, i) for i, form in enumerate([*map(FORMS.get, KINDS), CANDIDATE])))
    rows = texts.select("doc", "text_hash", F.explode(found).alias("m")).select("doc", "text_hash", "m.*").distinct()
    size = F.length("value")
    stop = F.sum(F.col("gap") + size).over(Window.partitionBy("doc", "text_hash", "kind").orderBy("nth")).cast("int")
    rows = rows.withColumn("stop", stop).withColumn("start", F.col("stop") - size)
    wanted = (F.col("kind") == other) & F.col("value").rlike(ENOUGH)
    for i, kind in enumerate(KINDS):
        wanted = F.when(F.col("kind") == i, valid(kind, F.col("value"))).otherwise(wanted)
    rows = rows.where(wanted)
    in_order = Window.partitionBy("doc", "text_hash").orderBy("start", "kind")
    formed = F.col("kind") != other
    reached = F.max(F.when(formed, F.col("stop"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(formed, F.col("start"))).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(ahead, F.col("stop")) >= F.col("stop"))
    rows = rows.withColumn("free", free).where(formed | F.col("free"))
    outer = F.lit(OUTER)
    whole = F.when(formed | F.col("value").rlike(BRACKETED), F.col("value")).otherwise(F.ltrim("value", outer))
    bare = F.when(formed, F.col("value")).otherwise(F.rtrim(whole, outer))
    start = F.col("start") + size - F.length(whole)
    return rows.select(
        "doc", "text_hash", start.alias("start"), (start + F.length(bare)).alias("stop"), F.when(formed, F.col("kind")).alias("kind"), bare.alias("value"), pattern(F.col("before")).alias("pattern")
    ).where("value <> ''")


def trusted_patterns(mentioned: DataFrame, texts: DataFrame, min_trust: float, min_values: int, turns: int) -> DataFrame:
    """(pattern, as_kind) of the words that introduce identifiers in at least ``min_trust`` of their occurrences.

    An occurrence counts as far as its value is trusted: 1 for values found
    by form, and for others the trust of the best trusted pattern that
    introduces them anywhere.  So what one turn reveals lets the next turn
    trust patterns that never stand before a value found by form.  A pattern
    must introduce ``min_values`` different trusted values, and takes the
    kind of most of them.
    """
    edges = mentioned.where("pattern is not null").groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("kind").alias("seed"))
    edges = stored(edges, "pattern_values")
    words = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).select(F.xxhash64("word").alias("word")).groupBy("word").count()
    totals = edges.groupBy("pattern").agg(F.sum("n").alias("before"), F.count("*").alias("values")).where(F.col("values") >= min_values)
    totals = totals.withColumn("word", F.xxhash64("pattern")).join(words, "word").withColumnRenamed("count", "all")
    # even with all its values trusted, no other pattern could be
    able = stored(totals.where(F.col("before") >= min_trust * F.col("all")).select("pattern", "all"), "patterns")
    edges = stored(spread_join(edges, able, ["pattern"]), "pattern_graph")
    seeds = edges.where("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("trust"))
    sure, trusted = seeds, None
    for _ in range(turns):
        best = sure.groupBy("value").agg(F.max(F.struct("trust", (-F.col("kind")).alias("kind"))).alias("best"))
        known = spread_join(edges, best, ["value"]).select("pattern", "all", "n", F.col("best.trust").alias("trust"), (-F.col("best.kind")).alias("kind"))
        kinds = known.groupBy("pattern", "kind").agg(F.count("*").alias("values"), F.sum(F.col("n") * F.col("trust")).alias("sure"), F.max("all").alias("all"))
        patterns = kinds.groupBy("pattern").agg(
            F.max_by("kind", F.struct("values", -F.col("kind"))).alias("kind"), F.sum("values").alias("values"), (F.sum("sure") / F.max("all")).alias("trust")
        )
        trusted = stored(patterns.where((F.col("values") >= min_values) & (F.col("trust") >= min_trust)).select("pattern", "kind", "trust"), "trusted_patterns")
        sure = seeds.union(spread_join(edges.where("seed is null").select("pattern", "value"), trusted, ["pattern"]).select("value", "kind", "trust"))
    return trusted.select("pattern", F.col("kind").alias("as_kind"))


def find_personal_data(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_trust: float = 0.6, min_values: int = 5, turns: int = 3
) -> DataFrame:
    """(doc_id, formed, spans) of each document.

    Both are arrays of (start, kind, stop), sorted, with positions in code
    points and kinds as places in KINDS.  ``formed`` has the spans that a
    form finds; ``spans`` also those that trusted patterns introduce.  Null
    texts count as empty.
    """
    texts = docs.select(F.col(doc_id).alias("doc"), text_hash(F.col(text)).alias("text_hash"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    mentioned = stored(mentions(texts), "mentions")
    patterns = trusted_patterns(mentioned, texts, min_trust, min_values, turns)
    more = spread_join(mentioned.where("kind is null and pattern is not null"), patterns, ["pattern"]).withColumn("kind", F.col("as_kind")).withColumn("formed", F.lit(False))
    every = mentioned.where("kind is not null").withColumn("formed", F.lit(True)).select("doc", "text_hash", "start", "kind", "stop", "formed")
    every = every.union(more.select("doc", "text_hash", "start", "kind", "stop", "formed"))
    lists = every.groupBy("doc", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "kind", "stop", "formed"))).alias("all"))
    same = F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("text_hash"))
    rows = texts.select(F.col("doc").alias("id"), F.col("text_hash").alias("hash")).join(lists, same, "left")
    spans_of = lambda which: F.transform(which, lambda s: F.struct(s["start"], s["kind"], s["stop"]))
    every = F.coalesce("all", F.array().cast("array<struct<start:int,kind:int,stop:int,formed:boolean>>"))
    return rows.select(F.col("id").alias("doc_id"), spans_of(F.filter(every, lambda s: s["formed"])).alias("formed"), spans_of(every).alias("spans"))


def span_list(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["stop"])), ",")
