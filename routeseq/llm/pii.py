"""Personal data in text: spans found by rules, and more spans chosen by boosted trees.

Rules find e-mail addresses, IPv4 addresses, card numbers and phone numbers that check
out.  Generators of high recall propose further spans: any run of digits with usual
separators, any word joined to another by an at sign or a spelled-out one.  Boosted
trees score these proposals by their format and the words around them.  They learn from
the text itself: proposals that a rule confirms are positive, those that cannot be personal
data (a failed check digit, a date, a decimal) are negative, and the rule's own evidence (a
check digit, a leading plus, a plain at sign) is hidden from them.  All other proposals are
what the rules may have missed, so they are no examples of either.  The threshold is the
lowest at which examples set aside for it reach the wanted precision; proposals above it
that may be personal data and overlap no rule's span are added.

All steps are DataFrame and column functions.  Offsets are code points, ends exclusive.
Null texts count as empty; a document without personal data has empty spans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeseq.sources.paths import stored

KINDS = ["email", "ip", "card", "phone"]

# Patterns start at the end of the last match or where no longer match could start, and keep what they have taken.
# They find the same spans as the plain forms beside them, in linear time.
RULES = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What proposals look like; each is read as the kind it most resembles.
PROPOSALS = {
    "email": r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++(?:@|\x20?[(\[{]\x20?at\x20?[)\]}]\x20?)[a-z0-9-]++(?:(?:\.|\x20?[(\[{]\x20?dot\x20?[)\]}]\x20?)[a-z0-9-]++)*+",
    "number": r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++",
}
#: Code points of text before and after a proposal that the trees see.
CONTEXT = 24

FEATURES = ["length", "digits", "groups", "longest_group", "shortest_group", "dots", "dashes", "blanks", "brackets", "letters", "named", "joined", "assigned"]


def matches(docs: DataFrame, key: str, text: str, patterns: dict[str, str]) -> DataFrame:
    """Every leftmost non-overlapping match: ``key``, ``kind``, ``start``, ``end``, ``value``, and the text ``before`` and ``after`` it."""
    sets = []
    for kind, pattern in patterns.items():
        sets.append(F.struct(F.lit(kind).alias("kind"), F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")))
    found = docs.select(key, F.explode(F.array(*sets)).alias("m")).select(key, "m.*").filter(F.size("values") > 0)
    # A match lies between two gaps; its start is the length of all gaps and matches before it.
    after = F.slice("gaps", F.lit(2), F.size("values"))
    rows = found.select(key, "kind", F.posexplode(F.arrays_zip("gaps", "values", after.alias("after"))).alias("place", "x")).filter("x.values is not null")
    order = Window.partitionBy(key, "kind").orderBy("place")
    end = F.sum(F.length("x.gaps") + F.length("x.values")).over(order)
    return rows.select(
        key,
        "kind",
        (end - F.length("x.values")).cast("int").alias("start"),
        end.cast("int").alias("end"),
        F.col("x.values").alias("value"),
        F.substring("x.gaps", -CONTEXT, CONTEXT).alias("before"),
        F.substring("x.after", 1, CONTEXT).alias("after"),
    )


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits passes the Luhn check."""
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for i in range(20):
        digit = F.substring(padded, i + 1, 1).cast("int")
        total = total + (digit if i % 2 else 2 * digit - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def checks_out(kind: Column, value: Column) -> Column:
    """Whether a rule's match is a real address or number."""
    digits = digits_of(value)
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 4) & (F.lpad(p, 3, "0") <= "255"))
    return (
        F.when(kind == "email", F.lit(True))
        .when(kind == "ip", small)
        .when(kind == "card", F.length(digits).between(16, 19) & luhn(F.substring(digits, 1, 19)))
        .otherwise(F.length(digits).between(8, 15))
    )


def candidates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Matches of rules (``rule`` true) and generators, in documents that hold a digit or a sign of an address."""
    texts = docs.select(key, F.col(text).alias("body")).filter(F.col("body").rlike(r"[0-9]|@|(?i:[(\[{]\x20?at\x20?[)\]}])"))
    patterns = RULES | {f"any {k}": v for k, v in PROPOSALS.items()}
    found = matches(texts, key, "body", patterns)
    return found.withColumn("rule", ~F.col("kind").startswith("any ")).filter(~F.col("rule") | checks_out(F.col("kind"), F.col("value")))


def spelled_plainly(value: Column) -> Column:
    """A proposal with the usual signs for a spelled-out at or dot, and without a leading plus."""
    for word, sign in (("at", "@"), ("dot", ".")):
        value = F.regexp_replace(value, rf"(?i)\x20?[(\[{{]\x20?{word}\x20?[)\]}}]\x20?", sign)
    return F.regexp_replace(value, r"^\+", "")


def ruled_out() -> Column:
    """Whether a proposal that no rule confirms cannot be personal data."""
    value = spelled_plainly(F.col("value"))
    digits = F.length(digits_of(value))
    day, year = "[0-3]?[0-9]", "(?:19|20)[0-9]{2}"
    date = rf"^\(?(?:{year}([-.\x20]){day}\1{day}(?:\x20[0-9]{{1,2}})?|{day}([-.\x20]){day}\2{year}(?:\x20[0-9]{{1,2}})?|{year}\x20?-\x20?{year})$"
    number = (
        # Too short for any kind, or of a card's length or more without its check digit.
        (digits < 7)
        | (digits > 19)
        | (digits >= 16) & ~luhn(F.substring(digits_of(value), 1, 19))
        | value.rlike(r"^\(?[0-9]+\.[0-9]+$")
        | value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$") & ~checks_out(F.lit("ip"), value)
        | value.rlike(date)
        # Digits within a word are part of a name or a code.
        | F.col("before").rlike(r"[\p{L}_]$") & F.col("after").rlike(r"^[\p{L}_]")
    )
    return F.when(F.col("kind") == "any email", ~value.rlike(r"(?i)@.*\.[a-z0-9-]*[a-z][a-z0-9-]*$")).otherwise(number)


def features(proposals: DataFrame) -> DataFrame:
    """The format of each proposal and what stands around it, as numbers."""
    value = spelled_plainly(F.col("value"))

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{pattern}]", ""))

    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    sizes = F.transform(groups, lambda g: F.length(g))
    named = F.col("before").rlike(r"(?i)(?:tel|phone|call|fax|mobil|mail|contact|card|visa|account|iban|ssn|ip)[^\p{L}]*$")
    numbers = {
        "length": F.length(value),
        "digits": count("0-9"),
        "groups": F.size(groups),
        "longest_group": F.coalesce(F.array_max(sizes), F.lit(0)),
        "shortest_group": F.coalesce(F.array_min(sizes), F.lit(0)),
        "dots": count("."),
        "dashes": count("-"),
        "blanks": count(r"\x20"),
        "brackets": count("()"),
        "letters": count(r"\p{L}"),
        "named": named,
        "joined": F.col("before").rlike(r"[\p{L}0-9_]$") | F.col("after").rlike(r"^[\p{L}0-9_]"),
        "assigned": F.col("before").rlike(r"""[=:"'/#$]\s*$"""),
    }
    return proposals.select("*", *(x.cast("double").alias(n) for n, x in numbers.items()))


@dataclass
class SpanModel:
    trees: GBTClassificationModel | None = None
    threshold: float = 1.0


def learn(found: DataFrame, key: str, precision: float = 0.98) -> SpanModel:
    """Fit trees on proposals that the rules confirm and on those that are ruled out.

    ``found`` comes from ``candidates``.  All its proposals are used, a quarter of them, chosen by a hash, to set the threshold.
    Those with the same features and label are one row with a weight, so the trees see few rows of a large corpus.  With fewer than ten of either label there is no model, and only the rules' spans are kept.
    """
    confirmed = found.filter("rule").select(key, "start", "end").distinct().withColumn("label", F.lit(1.0))
    labelled = (
        found.filter(~F.col("rule"))
        .withColumn("start", F.col("start") + F.when(F.col("value").startswith("("), 1).otherwise(0))
        .join(confirmed, [key, "start", "end"], "left")
        .withColumn("label", F.coalesce("label", F.when(ruled_out(), 0.0)))
        .filter("label is not null")
        # The country code goes with the plus: confirmed numbers are learnt with it and without.
        .withColumn("value", F.explode(F.array_distinct(F.array("value", F.regexp_replace("value", r"^\+[0-9]{1,3}[\x20.-]+(?=[(0-9])", "")))))
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    aside = (F.pmod(F.xxhash64(key, "end"), F.lit(4)) == 0).alias("aside")
    alike = features(labelled).groupBy(*FEATURES, "label", aside).agg(F.count("*").cast("double").alias("weight"))
    rows = assembler.transform(stored(alike, "span_examples"))
    sizes = {r["label"]: r["n"] for r in rows.filter("not aside").groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    if min(sizes.get(0.0, 0), sizes.get(1.0, 0)) < 10:
        return SpanModel()
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=7, maxBins=16, weightCol="weight").fit(rows.filter("not aside"))
    scored = trees.transform(rows.filter("aside")).select("label", "weight", F.round(vector_to_array("probability")[1], 3).alias("p"))
    best, right, total = 1.01, 0, 0
    for r in sorted(scored.groupBy("p").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect(), key=lambda r: -r["p"]):
        right, total = right + r["right"], total + r["n"]
        if right >= precision * total:
            best = r["p"]
    return SpanModel(trees, best)


def find_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", precision: float = 0.98) -> DataFrame:
    """``key``, ``kind``, ``start``, ``end`` and ``rule`` of all personal data in ``docs``; ``key`` must tell documents apart."""
    found = stored(candidates(docs, key, text), "span_candidates")
    rules = found.filter("rule").select(key, "kind", "start", "end", "rule")
    model = learn(found, key, precision)
    if model.trees is None:
        return rules
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    scored = model.trees.transform(assembler.transform(features(found.filter(~F.col("rule") & ~ruled_out()))))
    chosen = scored.filter(vector_to_array("probability")[1] >= model.threshold - 0.0005)
    digits = F.length(digits_of(F.col("value")))
    kind = F.when(F.col("kind") == "any email", "email").when(F.col("value").rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip").when(digits >= 16, "card").otherwise("phone")
    added = chosen.select(key, kind.alias("kind"), "start", "end", "rule")
    # Keep additions that overlap nothing which starts before them or that a rule has found.
    spans = rules.unionByName(added)
    before = Window.partitionBy(key).orderBy("start", F.desc("rule"), F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy(F.desc("end"), F.desc("rule"), "start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    clear = spans.select("*", F.max("end").over(before).alias("until"), F.min(F.when(F.col("rule"), F.col("start"))).over(after).alias("since"))
    fits = (F.coalesce("until", F.lit(0)) <= F.col("start")) & (F.coalesce("since", F.col("end")) >= F.col("end"))
    return clear.filter(F.col("rule") | fits).drop("until", "since")


def span_lists(spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document that has spans: ``spans`` (kind number, start, end, rule) in order of kind and start."""
    number = F.array_position(F.array(*(F.lit(k) for k in KINDS)), F.col("kind")).cast("int")
    return spans.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(number.alias("kind"), "start", "end", "rule"))).alias("spans"))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets; overlapping spans become one."""
    # The document's own columns travel in one, so that their names can't clash with those made here.
    packed = docs.select(F.struct(*docs.columns).alias("document"), F.col(key).alias("span_key"))
    spans = span_lists(find_spans(docs, key, text), key).withColumnRenamed(key, "span_key")
    ordered = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    body = F.col("document")[text]

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(body, state["at"] + 1, span["start"] - state["at"])
        more = F.concat(state["out"], gap, F.element_at(names, span["kind"]))
        return F.when(span["start"] >= state["at"], F.struct(more.alias("out"), span["end"].alias("at"))).otherwise(
            F.struct(state["out"].alias("out"), F.greatest(state["at"], span["end"]).alias("at"))
        )

    joined = packed.join(spans, "span_key", "left")
    clean = F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substring(body, s["at"] + 1, F.length(body))))
    redacted = F.when(F.col("spans").isNull(), body).otherwise(clean)
    return joined.select(*[(redacted if c == text else F.col("document")[c]).alias(c) for c in docs.columns])
