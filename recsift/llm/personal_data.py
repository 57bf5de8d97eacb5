"""Find personal data: exact formats, and what gradient-boosted trees add to them.

E-mail addresses, IP addresses, card numbers and phone numbers that follow
their formats exactly are always found. Wide patterns propose further,
overlapping candidates: anything that looks like a long number or an address.
Boosted trees judge these by their form and by what stands around them. The
trees learn from the candidates of all documents, in which those that
hold an exact finding are the examples to look for; checksums aren't among
the features, so a mistyped card number still looks like one. The threshold
is the lowest score that keeps precision on examples set aside.

Whole texts are scanned once, inside Spark's own engine, each row by itself.
Candidates with equal features count as one example with their number as its
weight. The trees become a SQL expression over the candidates found. Null texts count as empty. Offsets are in
characters, the end exclusive. Extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, saved, sha256_hex, whole_text, written

_LOCAL, _DOMAIN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Exact formats. Possessive repeats and the guard in front of an address keep the scan linear.
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_DOMAIN}++(?:\.{_DOMAIN}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wide patterns that propose candidates.
PROPOSALS = (r"(?<![0-9+])\+?[0-9](?:[\x20().-]{0,2}[0-9]){8,}+", r"(?<![^\s@])[^\s@]++(?:@|\s?[\[(]at[\])]\s?)[^\s@]+")
FEATURES = ("length", "digits", "spaces", "dashes", "dots", "at", "plus", "letters", "after_letter", "after_colon")
#: The precision that the trees' threshold keeps.
PRECISION = 0.98


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed only once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches in order: an array of (start, end, found)."""
    def placed(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), F.length)
        step = lambda done, k: F.struct(
            (done["at"] + F.get(between, k) + F.length(F.get(found, k))).alias("at"),
            F.array_append(done["all"], F.struct((done["at"] + F.get(between, k)).alias("start"), (done["at"] + F.get(between, k) + F.length(F.get(found, k))).alias("end"), F.get(found, k).alias("found"))).alias("all"),
        )
        none = F.array().cast("array<struct<start:int,end:int,found:string>>")
        each = F.when(F.size(found) > 0, F.sequence(F.lit(0), F.size(found) - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(each, F.struct(F.lit(0).alias("at"), none.alias("all")), step, lambda done: done["all"])

    return once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Does the number's last digit fit the others?"""
    value = lambda c, k: F.when(k % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), F.lit(0)), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return ~F.exists(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{4,}|[3-9][0-9][0-9]|2[6-9][0-9]|25[6-9])$"))
    if kind == "card":
        return luhn(digits(found))
    if kind == "phone":
        return F.length(digits(found)).between(9, 15)
    return F.lit(True)


def exact(text: Column) -> Column:
    """Findings that follow a format exactly, by kind and start: (kind, start, end)."""
    of = lambda kind: F.transform(F.filter(matches(text, FORMATS[kind]), lambda m: valid(kind, m["found"])), lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.concat(*map(of, FORMATS))


def candidates(text: Column) -> Column:
    """Proposed spans with their features."""
    def described(m: Column) -> Column:
        count = lambda kept: F.length(F.regexp_replace(m["found"], f"[^{kept}]", ""))
        before = F.substring(text, F.greatest(m["start"] - 1, F.lit(1)), F.least(m["start"], F.lit(2)))
        values = [F.length(m["found"]), *map(count, ("0-9", r"\x20", "-", ".", "@", "+", "A-Za-z")), before.rlike("[A-Za-z]$").cast("int"), before.rlike(r"[:=]\s?$").cast("int")]
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), *[v.cast("double").alias(n) for n, v in zip(FEATURES, values)])

    return F.transform(F.concat(*[matches(text, p) for p in PROPOSALS]), described)


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _tree(node, span: Column) -> Column:
    """One regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(span[FEATURES[split.featureIndex()]] <= float(split.threshold()), _tree(node.leftChild(), span)).otherwise(_tree(node.rightChild(), span))


def scanned(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, candidates)``: exact findings and proposed spans of every whole text."""
    return written(docs.select("doc_id", exact(whole_text()).alias("base"), candidates(whole_text()).alias("candidates")))


def examples(scans: DataFrame) -> DataFrame:
    """Every candidate of all documents, as its features, label and whether it is set aside; ``n`` are alike."""
    aside = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("aside")
    each = scans.select(aside, "base", F.explode("candidates").alias("c")).select("aside", "c.*", overlaps(F.col("c"), F.col("base")).cast("double").alias("label"))
    return each.groupBy("aside", "label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n"))


def fit(scans: DataFrame):
    """A function from a candidate to whether it is selected, learned from all scanned documents."""
    judged = saved(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples(scans)))
    aside = F.col("aside")
    if judged.filter(~aside).select("label").distinct().count() < 2:
        return lambda span: F.lit(False)
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=5, weightCol="n").fit(judged.filter(~aside))
    trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]
    score = lambda span: reduce(lambda a, b: a + b, [_tree(root, span) * w for w, root in trees])
    bands = judged.filter(aside).groupBy(F.round(score({f: F.col(f) for f in FEATURES}), 2).alias("score")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect()
    threshold, right, n = None, 0.0, 0
    for band in bands:
        right, n = right + band.right, n + band.n
        if right >= PRECISION * n:
            threshold = band.score - 0.005
    return lambda span: F.lit(False) if threshold is None else score(span) >= threshold


def added(selects) -> Column:
    """Selected candidates of a scanned text that touch no exact finding: (kind, start, end)."""
    kind = lambda c: F.when(c["at"] + c["letters"] > 0, "email").when(c["digits"] > 12, "card").otherwise("phone")
    chosen = F.filter("candidates", lambda c: selects(c) & ~overlaps(c, F.col("base")))
    return F.transform(chosen, lambda c: F.struct(kind(c).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    scans = scanned(documents(spark, tables_dir))
    found = scans.select("doc_id", "base", added(fit(scans)).alias("added"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    both = F.concat("base", "added")
    of = lambda kind: F.array_sort(F.filter(both, lambda s: s["kind"] == kind))
    ordered = F.concat(*map(of, FORMATS))
    return found.select("doc_id", *map(count, FORMATS), sha256_hex(listed(F.col("base"))).alias("base_sha256"), listed(ordered).alias("spans"))
