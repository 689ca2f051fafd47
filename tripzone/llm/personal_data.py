"""Personal data in texts: fixed patterns, and identifiers found through the labels around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzone.llm.common import stored

# Each pattern starts where the last match ended or where its own kind of run begins, and never
# steps back into a run, so a long run costs one pass.  That changes no match.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# A word and what stands between it and a value with a digit or an @, as in "account: 48-1177" or "call 555 0199".
_LABEL = r"\p{L}{2,}+(?:[\x20]?[:=#][\x20\"'(]{0,2}|[\x20])"
_VALUE = r"(?=[A-Za-z._%+(-]*+[0-9@])(?:[+(0-9][0-9\x20().-]*[0-9](?![A-Za-z0-9@_%+-])|[A-Za-z0-9@._%+-]*[A-Za-z0-9])"

LEAST_VALUE = 4       # characters of a value
LEAST_SEEDS = 3       # different known values a label must stand before
CONFIDENCE = 0.6

_SPAN = "array<struct<start:int,end:int,rank:int,kind:string,value:string>>"


def _spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Every match with its start and end in code points, from the lengths of matches and gaps."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        part["hit"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), done["spans"])
                        .otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda x: x["spans"])).otherwise(F.array().cast(_SPAN))


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    places = F.filter(F.split(digits, ""), lambda d: d != "")

    def worth(digit: Column, place: Column) -> Column:
        n = digit.cast("int")
        return F.when(place % 2 == 0, n).when(n > 4, 2 * n - 9).otherwise(2 * n)

    total = F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b)
    return F.length(digits).between(14, 19) & (total % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15)
    return F.lit(True)


def trusted_labels(candidates: DataFrame) -> DataFrame:
    """``label`` of those that mostly stand before personal data.

    ``candidates`` has ``label, value, seed``.  A label's confidence is the mean
    of its different values' scores, and a value's score that of its best
    label; a known value scores 1 throughout.  Each pass lets confident labels
    vouch for new values, and these for further labels, until nothing changes.
    """
    edges = stored(candidates.groupBy("label", "value").agg(F.max("seed").alias("seed")), "label-values")
    known = edges.groupBy("value").agg(F.max("seed").cast("double").alias("score"))
    before = None
    while True:
        scored = edges.join(known, "value")
        labels = scored.groupBy("label").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.sum((F.col("score") >= CONFIDENCE).cast("int")).alias("n"))
        labels = stored(labels.where((F.col("n") >= LEAST_SEEDS) & (F.col("confidence") >= CONFIDENCE)), "label-scores")
        # Scores only ever rise, so they settle; what still moves then is too little to matter.
        now = labels.agg(F.count("*").alias("labels"), F.round(F.sum("confidence"), 3).alias("total")).first()
        if now == before or not now["labels"]:
            return labels.select("label")
        before = now
        best = edges.join(labels, "label", "left").groupBy("value").agg(
            F.max(F.when(F.col("seed"), 1.0).otherwise(F.coalesce("confidence", F.lit(0.0)))).alias("score"))
        known = stored(best, "value-scores")


def _listed(spans: Column) -> Column:
    """The spans as text, by start and then in the order of the kinds."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _base_spans(text: Column, kind: str) -> Column:
    return F.filter(_spans(text, KINDS[kind], kind, list(KINDS).index(kind)), lambda s: _valid(kind, s["value"]))


def _number_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts per kind, ``base_sha256`` and ``spans`` of every document row.

    Counts and digest cover the fixed patterns.  ``spans`` adds, as kind ``id``,
    values that stand after a trusted label and overlap no other span.  A null
    or empty text has no spans; repeated rows come back repeated.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_base_spans(text, kind) for kind in KINDS]
    marked = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*found).alias("base"),
                                _spans(text, r"\b" + _LABEL + _VALUE, "id", len(KINDS)).alias("labelled")), "personal-data")
    each = marked.where(F.size("labelled") > 0).select("row", "base", F.explode("labelled").alias("s"))
    head = F.regexp_extract("s.value", "^" + _LABEL, 0)
    each = each.select("row", "base", F.lower(F.regexp_replace(head, r"[\x20\"'(]+$", "")).alias("label"), F.col("s.end").alias("end"),
                       (F.col("s.start") + F.length(head)).alias("start"), F.substring("s.value", F.length(head) + 1, F.length("s.value")).alias("value"))
    each = each.where(F.length("value") >= LEAST_VALUE)
    each = each.withColumn("seed", F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))))
    fresh = (each.where("not seed").join(trusted_labels(each.select("label", "value", "seed")), "label", "left_semi")
             .groupBy("row").agg(F.collect_list(F.struct("start", "end", F.lit(len(KINDS)).alias("rank"), F.lit("id").alias("kind"),
                                                         "value")).alias("more")))
    counts = [_number_of(kind).alias(f"n_{kind}") for kind in KINDS]
    every = F.concat("base", F.coalesce("more", F.array().cast(_SPAN)))
    return marked.join(fresh, "row", "left").select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(every).alias("spans"))

