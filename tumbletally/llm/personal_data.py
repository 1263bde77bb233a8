"""Personal data in texts, and terms that give it away.

Patterns with checks find e-mail and IP addresses, payment cards and phone
numbers; another finds secrets by the names they are given to. Information-theoretic sanitisation then looks at the words around
them: when a word's pointwise mutual information with an entity, over the whole
corpus, reaches most of the entity's own information, the word reveals the
entity and is masked wherever it stands, also in texts that do not name the
entity. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbletally.llm.common import stored

# Each kind with its pattern. Repetitions never give back characters, and a match starts where a
# run of its characters starts or the previous match ended, so long runs are read once.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match of the kind holds.
MARKS = {"email": "@", "ip": ".", "phone": "+"}
KINDS = tuple(PATTERNS)
#: A value given to a name that keeps secrets.
SECRET = (r"(?i)(?<![a-z0-9])(?:api[_-]?key|access[_-]?key|secret(?:[_-]?key)?|(?:auth[_-]?)?token|password|passwd)"
          r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?[a-z0-9+/_.=-]{8,}+")
#: Matches whose positions are added up at once; blocks keep the work in proportion to their number.
BLOCK = 256
#: Characters on either side of an entity in which words count as its company.
WINDOW = 60
#: Share of an entity's information that a term may carry.
DISCLOSURE = 0.8
#: Different surroundings in which a term must accompany an entity before it counts.
LEAST_CONTEXTS = 3
SPAN = "array<struct<start:int,end:int,value:string>>"
WORD = r"(?<!\p{L})\p{L}{3,}+"


def matches(text: Column, pattern: Column) -> Column:
    """Start, end (exclusive) and value of every match, in code points.

    The pieces between the matches and the matches themselves alternate, so
    their lengths add up to the positions.
    """
    steps = F.filter(F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit"))), lambda s: s["hit"].isNotNull())

    def place(acc: Column, s: Column) -> Column:
        start = acc["at"] + s["gap"]
        end = start + F.length(s["hit"])
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), s["hit"].alias("value")))).alias("found"))

    def place_block(acc: Column, block: Column) -> Column:
        inside = F.aggregate(block, F.struct(acc["at"].alias("at"), F.array().cast(SPAN).alias("found")), place, lambda a: a["found"])
        length = F.aggregate(block, F.lit(0), lambda n, s: n + s["gap"] + F.length(s["hit"]))
        return F.struct((acc["at"] + length).alias("at"), F.concat(acc["found"], F.array(inside)).alias("found"))

    blocks = F.transform(F.array(steps), lambda all_steps: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_steps) / BLOCK).cast("int")),
        lambda k: F.slice(all_steps, k * BLOCK + 1, F.lit(BLOCK))))[0]
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.aggregate(blocks, start, place_block, lambda acc: F.flatten(acc["found"]))


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") * 2 / 10)).otherwise(c.cast("int")).cast("int"))
    return F.aggregate(doubled, F.lit(0), lambda s, x: s + x) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern passes the kind's check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+(?=[0-9])", "")).between(1, 3)
                        & (F.coalesce(p.try_cast("decimal(38,0)"), F.lit(0)) <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _valid(found: Column, kind: str) -> Column:
    return F.filter(found, lambda s: is_valid(kind, s["value"]))


def _named(found: str, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def count_kind(spans: str, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_entities(documents: DataFrame) -> DataFrame:
    """Every document with one column of checked matches for each kind; null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = []
    for kind, pattern in PATTERNS.items():
        every = matches(text, F.lit(pattern))
        if kind in MARKS:
            every = F.when(F.contains(text, F.lit(MARKS[kind])), every).otherwise(F.array().cast(SPAN))
        found.append(_valid(every, kind).alias(f"_{kind}"))
    return documents.select("*", *found)


def revealing_terms(found: DataFrame, disclosure: float = DISCLOSURE, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """``term``: the lower-case words that reveal an entity, each once.

    ``found`` comes from ``find_entities``. With N words in the corpus, a term t
    that occurs n(t) times and an entity e that is mentioned n(e) times, the
    information of e is log(N / n(e)) and that which t gives about e is
    log(N n(t, e) / (n(t) n(e))). The term is returned where the second reaches
    ``disclosure`` of the first, if they meet in ``least_contexts`` different
    surroundings, so that copies of one text prove nothing.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    entity = F.explode(F.concat(*(F.col(f"_{k}") for k in KINDS))).alias("entity")
    near = (found.where(" or ".join(f"size(_{k}) > 0" for k in KINDS))
            .select(text.alias("text"), entity)
            .withColumn("from", F.greatest(F.lit(0), F.col("entity.start") - WINDOW))
            .select(F.lower("entity.value").alias("value"), F.explode(F.array(
                F.substring("text", F.col("from") + 1, F.col("entity.start") - F.col("from")),
                F.substring("text", F.col("entity.end") + 1, F.lit(WINDOW)))).alias("side")))
    # A word cut by the edge of the window is left out.
    words = near.select("value", F.xxhash64("side").alias("context"), F.explode(F.regexp_extract_all(
        "side", F.lit(rf"(?<!^){WORD}(?!$)"), F.lit(0))).alias("word")).withColumn("term", F.lower("word"))
    pairs = stored(words.groupBy("value", "term", "context").agg(F.count("*").alias("n"))
                   .groupBy("value", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
                   .where(F.col("contexts") >= least_contexts))
    split = F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")
    tokens = found.select(F.explode(split).alias("term"))
    used = tokens.join(pairs.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("uses"))
    mentions = (found.select(entity).groupBy(F.lower("entity.value").alias("value")).agg(F.count("*").alias("mentions")))
    total = found.select(F.sum(F.size(split)).alias("total"))
    return (pairs.join(used, "term").join(mentions, "value").crossJoin(F.broadcast(total))
            .where(F.log(F.col("total") * F.col("together") / (F.col("uses") * F.col("mentions")))
                   >= disclosure * F.log(F.col("total") / F.col("mentions")))
            .select("term").distinct())


def words_to_mask(found: DataFrame, terms: DataFrame) -> DataFrame:
    """``(doc_id, text_key, words)``: the words of each text, as written, that are among ``terms``.

    Texts without any are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    written = found.select("doc_id", F.xxhash64(text).alias("text_key"), F.explode(F.array_distinct(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))).alias("word")).withColumn("term", F.lower("word"))
    return written.join(terms, "term", "left_semi").groupBy("doc_id", "text_key").agg(F.collect_set("word").alias("words"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Every document with ``base`` and ``spans``: arrays of ``(kind, start, end)``.

    ``base`` holds the checked matches by kind and start. ``spans`` adds values
    given to names such as ``token`` or ``password`` as kind ``secret``, and
    every place of a revealing term, in any document, as kind ``term``. Repeated
    rows each get the same spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = stored(find_entities(documents).withColumn("_own_key", F.xxhash64(text)))
    hits = words_to_mask(found, stored(revealing_terms(found))).toDF("_doc", "_key", "_words")
    base = F.concat(*(_named(f"_{k}", k) for k in KINDS))
    secrets = F.when(F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")), matches(text, F.lit(SECRET))).otherwise(
        F.array().cast(SPAN))
    # The words are letters only, so they need no escapes in a pattern.
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("_words", "|"), F.lit(r")(?!\p{L})"))
    terms = F.when(F.col("_words").isNotNull(), matches(text, pattern)).otherwise(F.array().cast(SPAN))
    return (found.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_own_key") == F.col("_key")), "left")
            .withColumns({"_secret": secrets, "_term": terms})
            .select(*documents.columns, base.alias("base"), F.concat(
                base, _named("_secret", "secret"), _named("_term", "term")).alias("spans")))


def digest(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; columns unchanged.

    Of overlapping spans the one that starts first, or else the longest, names the gap.
    """
    found = find_personal_data(documents.withColumnsRenamed({c: f"in_{c}" for c in ("base", "spans")}))
    text = F.col("text").cast("string")
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], -s["end"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(
        ordered, start,
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(
                acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))
            .otherwise(acc["out"]).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    found = found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(text))
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return found.drop("base", "spans").withColumnsRenamed({f"in_{c}": c for c in ("base", "spans")}).select(*documents.columns)
