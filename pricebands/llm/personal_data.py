"""Personal data and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Those values are the protected entities. A term that often stands beside one
entity and seldom elsewhere reveals it even where the entity itself is cut.
How much it reveals is measured in bits over the whole corpus: the pointwise
mutual information of term and entity, as a share of the entity's own
information. Terms above a threshold are sanitised too, wherever they occur.

Copies of a text would make every word in it look revealing. A term therefore
counts only if it has been seen with the entity in several settings that differ
both before and after the entity.

Null and empty texts hold nothing. Repeated rows are judged alike. Extra
columns stay; those named like a result are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.llm.scratch import Scratch
from pricebands.llm.text import let, words

KINDS = ("email", "ip", "card", "phone", "term")
# Matches are leftmost and don't overlap within a kind. Possessive quantifiers
# and the looks behind only spare the engine starts that can't match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without this character or pair has no match.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
NEAR_CHARS, NEAR_WORDS = 80, 5


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def points(at: Column) -> Column:
        value = F.ascii(F.substring(digits, -1 - at, F.lit(1))) - 48
        return F.when(at % 2 == 0, value).otherwise(value * 2 - F.when(value > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                       lambda total, at: total + points(at)) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), let(digits, luhn)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def located(text: Column, kind: str, pattern: Column) -> Column:
    """Matches as structs of start, rank of the kind, end and value, in code points."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # What lies between the matches tells where they are.
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))

    def spans(both: Column) -> Column:
        starts = F.aggregate(
            F.arrays_zip(both["gaps"], F.transform(both["found"], lambda one: F.length(one))
                         .alias("lengths")),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda so_far, one: F.struct(
                (so_far["at"] + one["gaps"] + F.coalesce(one["lengths"], F.lit(0))).alias("at"),
                F.concat(so_far["starts"], F.array(so_far["at"] + one["gaps"])).alias("starts")),
            lambda so_far: so_far["starts"])
        return let(starts, lambda at: F.transform(both["found"], lambda one, k: F.struct(
            F.get(at, k).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
            (F.get(at, k) + F.length(one)).alias("end"), one.alias("value"))))

    return let(F.struct(gaps.alias("gaps"), found.alias("found")), spans)


def base_spans(text: Column) -> Column:
    """All personal data that the patterns find, by start and kind."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def found(kind: str) -> Column:
        pattern = F.lit(PATTERNS[kind])
        matches = F.filter(located(text, kind, pattern), lambda one: valid(kind, one["value"]))
        return F.when(text.contains(NEEDS[kind]) & text.rlike(PATTERNS[kind]), matches).otherwise(none)

    return F.sort_array(F.flatten(F.array(*map(found, PATTERNS))))


def plain_terms(text: Column) -> Column:
    """Words in lower case without what surrounds their letters."""
    return F.transform(words(F.lower(text)),
                       lambda word: F.regexp_replace(word, r"^[^\p{L}]+|[^\p{L}]+$", ""))


def revealing_terms(docs: DataFrame, scratch: Scratch, threshold: float = 0.75,
                    min_settings: int = 3, text: str = "text") -> DataFrame:
    """(term, entity, share) of terms that reveal most of an entity's information."""
    body = F.coalesce(F.col(text), F.lit(""))
    seen = docs.select(body.alias("text"), F.explode(base_spans(body)).alias("span"))
    start, end = F.col("span.start"), F.col("span.end")
    before = F.slice(F.reverse(plain_terms(F.substring(
        "text", F.greatest(start - NEAR_CHARS, F.lit(0)) + 1, F.least(start, F.lit(NEAR_CHARS))))),
        1, NEAR_WORDS)
    after = F.slice(plain_terms(F.substring("text", end + 1, F.lit(NEAR_CHARS))), 1, NEAR_WORDS)
    settings = scratch.keep(seen.select(
        F.xxhash64("text").alias("in_text"), F.col("span.value").alias("entity"),
        before.alias("before"), after.alias("after")))
    entities = settings.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    beside = settings.select("in_text", "entity", F.xxhash64("before").alias("left"),
                             F.xxhash64("after").alias("right"),
                             F.explode(F.array_union("before", "after")).alias("term"))
    beside = beside.where(F.length("term") >= 3)
    pairs = (beside.groupBy("entity", "term")
             .agg(F.count(F.lit(1)).alias("n_both"), F.count_distinct("left").alias("n_left"),
                  F.count_distinct("right").alias("n_right"))
             .where(F.least("n_left", "n_right") >= min_settings).join(entities, "entity"))
    n_docs = docs.count()

    def share(n_term: str) -> Column:
        # A term may stand beside an entity more than once in a document.
        total = F.greatest(F.lit(n_docs), F.col("n_entity") + 1)
        shared = total * F.col("n_both") / (F.col("n_entity") * F.greatest(n_term, "n_both"))
        return F.log(shared) / F.log(total / F.col("n_entity"))

    # Texts in which a term stands beside any entity are some of those that hold
    # it. A term that is too common among them needn't be counted elsewhere.
    common = beside.groupBy("term").agg(F.count_distinct("in_text").alias("n_beside"))
    pairs = scratch.keep(pairs.join(common, "term").where(share("n_beside") > threshold))
    wanted = pairs.select("term").distinct()
    # Counted before the join, as a common term may stand in most documents.
    spoken = docs.select(F.explode(F.array_distinct(plain_terms(body))).alias("term"))
    heard = (spoken.where(F.length("term") >= 3).groupBy("term")
             .agg(F.count(F.lit(1)).alias("n_term")).join(wanted, "term"))
    return scratch.keep(pairs.join(heard, "term").select(
        "term", "entity", share("n_term").alias("share")).where(F.col("share") > threshold))


def find_personal_data(docs: DataFrame, scratch: Scratch, text: str = "text") -> DataFrame:
    """docs with `base_spans` and `spans`, which also has the revealing terms."""
    terms = revealing_terms(docs, scratch, text=text).select("term").distinct()
    docs = docs.drop("base_spans", "spans")
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.xxhash64(body).alias("_text"), body.alias("_body"))
    said = scratch.keep(
        keyed.select("_text", F.explode(F.array_distinct(plain_terms(F.col("_body")))).alias("term"))
        .join(terms, "term").groupBy("_text").agg(F.collect_set("term").alias("_terms")))

    def positions(term: Column) -> Column:
        return located(body, "term", F.concat(F.lit(r"(?iu)(?<!\p{L})\Q"), term, F.lit(r"\E(?!\p{L})")))

    return (docs.withColumn("_key", F.xxhash64(body))
            .join(said, F.col("_key") == F.col("_text"), "left")
            .withColumn("base_spans", base_spans(body))
            .withColumn("spans", F.when(F.col("_terms").isNull(), F.col("base_spans")).otherwise(
                F.sort_array(F.concat("base_spans", F.flatten(F.transform("_terms", positions))))))
            .drop("_key", "_text", "_terms"))


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, separated by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda one: F.concat_ws(
        ":", F.get(names, one["kind"]), one["start"].cast("string"), one["end"].cast("string"))), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind, such as <email>."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])

    def done(k: Column) -> Column:
        """Where the spans before the k-th end at the latest."""
        return F.coalesce(F.array_max(F.transform(F.slice(spans, 1, k), lambda one: one["end"])),
                          F.lit(0))

    parts = F.transform(spans, lambda one, k: F.when(one["end"] <= done(k), "").otherwise(F.concat(
        F.substring(text, done(k) + 1, F.greatest(one["start"] - done(k), F.lit(0))),
        F.get(names, one["kind"]))))
    return F.concat(F.array_join(parts, ""), F.substring(text, done(F.size(spans)) + 1, F.length(text)))
