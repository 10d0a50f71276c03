"""Find and redact personal data, in Spark expressions and Spark ML only.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; those spans always stay.  Beside them, loose generators propose
overlapping spans that look like such data: other separators, spelled-out
``(at)`` and ``(dot)``, numbers without a leading ``+``.  Boosted trees judge
each proposal by its format and its context.  They learn from all the texts
themselves: strict spans rewritten in loose forms, inside their real context, are personal data; the same forms with a wrong check digit, and
proposals of a shape that no rewriting gives, are not.  A proposal in the texts
that looks like a rewritten one may be either and teaches nothing, however
common it is.  Per kind the lowest threshold is chosen that keeps ``PRECISION``
on the half of the texts that the trees have not seen.  The trained trees become
one Column expression, so proposals are judged inside their row and no text moves.

All positions count characters, the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.texts import documents, text_or_empty
from adtrail.session import written

KINDS = ("email", "ip", "card", "phone")

# Possessive runs, and starts only at the beginning of a run (or where the last match ended), find the
# same spans as the plain patterns but never scan a long run twice.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[{]at[)\]}])\x20?[A-Za-z0-9-]++"
    r"(?:(?:\.|\x20?[(\[{]dot[)\]}]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.,])[0-9]++(?:[.,][0-9]++){3}+|(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+",
    "card": r"(?<![0-9])[0-9](?:[\x20.,_/-]{0,2}+[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,3}+[0-9]){6,14}+(?![0-9])",
}
HINTS = {
    "email": r"(?i)(mail|contact|write|reach)[^\n]{0,12}$",
    "ip": r"(?i)(\bip\b|server|host|address)[^\n]{0,12}$",
    "card": r"(?i)(card|visa|amex|credit|payment)[^\n]{0,12}$",
    "phone": r"(?i)(phone|tel|call|fax|mobile|cell)[^\n]{0,12}$",
}
WORTH_A_LOOK = {"email": "@|[(\\[{]at[)\\]}]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
CONTEXT = 24
PRECISION = 0.98
SPANS = "array<struct<start:int,end:int,kind:int,value:string>>"
SPAN_FIELDS = ("start", "end", "kind", "value")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """The check-digit rule of payment cards."""
    backwards = F.reverse(digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern is kept."""
    count = F.length(digits(value))
    if kind == "ip":
        number = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda part: F.when(F.length(number(part)) > 3, False).otherwise(number(part).cast("int") <= 255))
    if kind == "card":
        return F.when(count.between(14, 19), passes_luhn(value)).otherwise(False)
    return count.between(10, 15) if kind == "phone" else F.lit(True)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array of numbers combined with all before it, such as running sums.

    Every step combines elements twice as far apart as the step before, so the
    work grows with n log n; appending to an array would copy it each time.
    """
    steps = F.when(F.size(values) > 1, F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int") - 1)).otherwise(F.array().cast("array<int>"))

    def step(own: Column, power: Column) -> Column:
        apart = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(own, lambda value, i: F.when(i >= apart, combine(F.get(own, i - apart), value)).otherwise(value))

    return F.aggregate(steps, values, step)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches with their places: the gaps between them come from splitting at the pattern."""
    number = F.lit(KINDS.index(kind)).alias("kind")

    def placed(hits: Column, ends: Column) -> Column:
        span = lambda hit, i: F.struct((F.get(ends, i) - F.length(hit)).alias("start"), F.get(ends, i).alias("end"), number, hit.alias("value"))
        return F.transform(hits, span)

    def found(hits: Column) -> Column:
        lengths = bind(F.split(text, pattern, -1), lambda gaps: F.transform(hits, lambda hit, i: F.length(F.get(gaps, i)) + F.length(hit)))
        return bind(bind(lengths, lambda own: running(own, lambda a, b: a + b)), lambda ends: placed(hits, ends))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(WORTH_A_LOOK[kind]), bind(hits, found)).otherwise(F.array().cast(SPANS))


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns, by start and kind."""
    valid = lambda kind: lambda span: is_valid(kind, span["value"])
    found = [F.filter(matches(text, STRICT[kind], kind), valid(kind)) for kind in KINDS]
    return in_order(F.concat(*found))


def proposed_spans(text: Column) -> Column:
    return F.concat(*[matches(text, LOOSE[kind], kind) for kind in KINDS])


def in_order(spans: Column) -> Column:
    key = lambda s: F.struct(s["start"], s["kind"], s["end"], s["value"])
    ordered = F.sort_array(F.transform(spans, key))
    return F.transform(
        ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))
    )


def is_sound(span: Column) -> Column:
    """Whether the content of a proposal can be what its kind says, in any format."""
    value, kind = span["value"], span["kind"]
    a_date = value.rlike(r"^(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}(?![0-9])|^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}(?![0-9])")
    return (
        F.when(kind == KINDS.index("email"), value.rlike("[A-Za-z]{2}$"))
        .when(kind == KINDS.index("ip"), value.rlike("^[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}$|^[^:]+(?::[^:]+)*::[^:]+(?::[^:]+)*$"))
        .when(kind == KINDS.index("card"), is_valid("card", value))
        .otherwise(F.length(digits(value)).between(9, 15) & ~a_date)
    )


def shape(span: Column) -> Column:
    """What loose forms of a kind have in common: the way they separate their parts."""
    value, kind = span["value"], span["kind"]
    return (
        F.when(kind == KINDS.index("email"), F.when(value.contains("@"), "@").otherwise("at"))
        .when(kind == KINDS.index("ip"), F.when(value.contains(":"), ":").otherwise("."))
        .otherwise(F.regexp_replace(value, "[0-9]", "0"))
    )


def loose_forms(span: Column) -> Column:
    """A strict span's value in looser forms: array of (value, personal); with a wrong check digit it is not personal."""
    value, kind = span["value"], span["kind"]
    dots = lambda word: F.regexp_replace(value, r"\.(?=[^@]*$)", word)
    emails = [F.regexp_replace(v, "@", at) for v, at in [(value, "(at)"), (value, " (at) "), (dots(" (dot) "), " (at) "), (dots("[dot]"), "[at]")]]
    parts = [F.split(value, r"\.")[i].try_cast("int") for i in range(4)]
    ips = [F.format_string(v, *parts) for v in ("0:0:0:0:0:ffff:%02x%02x:%02x%02x", "0000:0000:0000:0000:0000:ffff:%02x%02x:%02x%02x", "0::ffff:%02x%02x:%02x%02x")]
    wrong = F.concat(F.substring(value, F.lit(1), F.length(value) - 1), ((F.substring(value, -1, 1).try_cast("int") + 1) % 10).cast("string"))
    fours = lambda v: F.when(v.rlike("[^0-9]"), v).otherwise(F.regexp_replace(v, "([0-9]{4})(?=[0-9])", "$1 "))
    cards = lambda v: [F.regexp_replace(fours(v), r"[\x20-]", mark) for mark in (".", "_", "/")]
    national = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]+", "")
    groups = F.regexp_replace(F.regexp_replace(national, "[^0-9]+", " "), r"^\x20", "")
    area = F.regexp_replace(groups, r"^([0-9]+)\x20([0-9]+)\x20([0-9]+)$", "($1) $2-$3")
    phones = [F.substring(value, 2, 1000), national, area, *[F.regexp_replace(groups, r"\x20", mark) for mark in (" ", ".", "-", "/")]]
    forms = lambda values, personal=True: F.array(*[F.struct(v.alias("value"), F.lit(personal).alias("personal")) for v in values])
    # A bare run of digits says nothing of a phone, and with its + it is a strict span.
    apart = lambda form: form["value"].rlike("^[^+]*[0-9][^0-9+]+[0-9]")
    return (
        F.when(kind == KINDS.index("email"), forms(emails))
        .when(kind == KINDS.index("ip"), forms(ips))
        .when(kind == KINDS.index("card"), F.concat(forms(cards(value)), forms([wrong, *cards(wrong)], False)))
        .otherwise(F.filter(forms(phones), apart))
    )


def in_context(text: Column, spans: Column) -> Column:
    """Spans with up to ``CONTEXT`` characters of the text before and after each."""

    def placed(span: Column) -> Column:
        before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
        after = F.substring(text, span["end"] + 1, F.lit(CONTEXT))
        return F.struct(*[span[name].alias(name) for name in SPAN_FIELDS], before.alias("before"), after.alias("after"))

    return F.transform(spans, placed)


def without_context(spans: Column) -> Column:
    return F.transform(spans, lambda span: F.struct(*[span[name].alias(name) for name in SPAN_FIELDS]))


def span_features(span: Column) -> Column:
    """Format and context of a proposal as an array of doubles."""
    value, before, count = span["value"], span["before"], F.length(digits(span["value"]))
    hint = F.lit(False)
    for number, kind in enumerate(KINDS):
        hint = hint | ((span["kind"] == number) & before.rlike(HINTS[kind]))
    flags = [
        value.startswith("+"), value.contains("("), value.rlike(r"[0-9][\x20-][0-9]"), value.rlike("[.,/_:]"),
        value.contains("@"), before.rlike(r"[\w=\"'#$%&*]$"), span["after"].rlike(r"^[\w\"'%]"), hint, is_sound(span),
    ]
    numbers = [span["kind"], F.length(value), count, F.length(F.regexp_replace(value, "[0-9]+", "0")), F.length(value) - count]
    return F.array(*[n.cast("double") for n in numbers], *[flag.cast("double") for flag in flags])


def _tree(node, features: Column) -> Column:
    """A trained decision tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _tree(node.leftChild(), features), _tree(node.rightChild(), features)
    return F.when(features[split.featureIndex()] <= split.threshold(), left).otherwise(right)


@dataclass
class SpanJudge:
    """Trained trees with their weights, and the lowest accepted margin per kind (none: reject all)."""

    trees: list[tuple[object, float]] = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    def margin(self, features: Column) -> Column:
        total = F.lit(0.0)
        for root, weight in self.trees:
            total = total + _tree(root, features) * weight
        return total

    def accepts(self, span: Column) -> Column:
        lowest = F.lit(float("inf"))
        for kind, threshold in self.thresholds.items():
            lowest = F.when(span["kind"] == kind, threshold).otherwise(lowest)
        return bind(span_features(span), self.margin) >= lowest


def candidates(docs: DataFrame, *kept: Column) -> DataFrame:
    """Strict spans of every text, and the proposals that touch none of them, both in their context.

    Each text is searched once and the result stored.  ``kept`` travels as the
    struct ``row``, so its columns cannot clash with the others.  ``part`` deals
    the texts into halves.
    """
    texts = docs.select(F.struct(*kept).alias("row"), text_or_empty().alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(2)).alias("part"))
    found = texts.withColumn("strict", strict_spans(F.col("text")))
    free = lambda span: ~F.exists("strict", lambda own: (own["start"] < span["end"]) & (span["start"] < own["end"]))
    loose = F.filter(proposed_spans(F.col("text")), free)
    both = [in_context(F.col("text"), spans).alias(name) for name, spans in (("strict", F.col("strict")), ("loose", loose))]
    return written(found.select("row", "part", *both), "span-candidates")


def train_judge(found: DataFrame) -> SpanJudge:
    """Learn from the spans of all texts: one half of the texts fits the trees, the other sets the thresholds.

    Proposals with equal features are counted and become one weighted row.
    """
    span, form = F.col("span"), F.col("form")

    def counted(spans: DataFrame, personal: Column) -> DataFrame:
        described = spans.select(
            span_features(span).alias("values"), personal.cast("double").alias("personal"), "part",
            span["kind"].alias("kind"), shape(span).alias("shape"), is_sound(span).alias("sound"),
        )
        return described.groupBy(*described.columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))

    planted = (
        found.select("part", F.explode("strict").alias("span"))
        .withColumn("form", F.explode(loose_forms(span)))
        .select(F.concat(span["before"], form["value"], span["after"]).alias("text"), "part", span["kind"].alias("own"), F.length(span["before"]).alias("at"), "form")
        .withColumn("span", F.explode(in_context(F.col("text"), proposed_spans(F.col("text")))))
        .where((span["kind"] == F.col("own")) & (span["start"] == F.col("at")) & (span["value"] == form["value"]))
    )
    planted = written(counted(planted, form["personal"]), "rewritten-spans")
    free = counted(found.select("part", F.explode("loose").alias("span")), F.lit(0))
    either = planted.where("personal = 1").select("kind", "shape", F.lit(True).alias("sound")).distinct()
    rows = written(planted.unionByName(free.join(either, ["kind", "shape", "sound"], "left_anti").select(*planted.columns)), "span-features")
    fitting = rows.where("part = 0").select(array_to_vector("values").alias("features"), "personal", "weight")
    if fitting.select("personal").distinct().count() < 2:
        return SpanJudge()
    model = GBTClassifier(labelCol="personal", weightCol="weight", maxIter=8, maxDepth=4, stepSize=0.4, seed=1).fit(fitting)
    judge = SpanJudge([(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights)])
    margin = F.round(F.transform(F.array("values"), judge.margin)[0], 2)
    bins = rows.where("part = 1").groupBy("kind", margin.alias("margin")).agg(
        F.sum(F.col("personal") * F.col("weight")).alias("right"), F.sum("weight").alias("all")
    )
    right: dict[int, float] = {}
    every: dict[int, float] = {}
    for row in bins.orderBy(F.desc("margin")).collect():  # a few hundred bins
        kind = row["kind"]
        right[kind] = right.get(kind, 0) + row["right"]
        every[kind] = every.get(kind, 0) + row["all"]
        if right[kind] >= PRECISION * every[kind]:
            judge.thresholds[kind] = row["margin"] - 0.005
    return judge


def all_spans(judge: SpanJudge) -> Column:
    """The strict spans and the accepted proposals of :func:`candidates`."""
    strict = without_context(F.col("strict"))
    if not judge.thresholds:
        return strict
    return in_order(F.concat(strict, without_context(F.filter("loose", judge.accepts))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, strict, spans) for every row: arrays of (start, end, kind, value), ``kind`` counting ``KINDS`` from 0.

    A NULL or empty text has no spans, repeated rows stay repeated, and columns
    other than doc_id and text play no part.
    """
    found = candidates(docs, F.col("doc_id").cast("bigint").alias("doc_id"))
    return found.select("row.doc_id", without_context(F.col("strict")).alias("strict"), all_spans(train_judge(found)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def parts(ends: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)  # the text before it is written already
            return F.when(span["start"] >= done, F.concat(F.substring(text, done + 1, span["start"] - done), names[span["kind"]])).otherwise("")

        return F.concat(F.array_join(F.transform(spans, part), ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    ends = bind(F.transform(spans, lambda span: span["end"]), lambda own: running(own, F.greatest))
    return F.when(F.size(spans) > 0, bind(ends, parts)).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; rows, order of columns and NULL texts stay.

    A column ``n_chars`` is set to the length of the new text.
    """
    found = candidates(docs, F.col("*"))
    found = found.select("row", all_spans(train_judge(found)).alias("spans"))
    clean = found.select(
        *[redacted(F.col("row.text"), F.col("spans")).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    )
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(documents(spark, tables_dir))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    of_kind = lambda number: lambda span: span["kind"] == number
    counts = [F.size(F.filter("strict", of_kind(number))).cast("bigint").alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
