"""Personal data in texts: strict rules, and candidates judged by boosted trees.

Addresses, internet addresses, card and phone numbers in their common forms are
found by patterns and checks, and always reported.  Other ways of writing them
are found by loose patterns that propose many spans; gradient-boosted trees
judge these by their format and by the words before them.  The trees are fitted
to values that the strict rules confirm in the corpus, written in other ways at
the places where they stand; the negative examples are dates, versions, prices
and order numbers at the same places.  Of the probabilities tried, the lowest one
whose precision on held-out values is high enough selects further spans.
The fitted trees become one column expression, so texts are searched, judged
and redacted in a single pass without moving them.

Positions count characters from 0; ends are exclusive.

Defined cases: null and empty texts have no spans; repeated rows are treated
alike; without confirmed values, or when no probability is precise enough, only the strict rules count; other columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearfee.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# The strict patterns.  Repetitions are possessive, and those that could begin
# anywhere in a run begin at its start or where the last match ended: the same
# matches, found in linear time and constant stack.
PATTERNS = {
    EMAIL: r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9]++(?:[\x20-][0-9]++)*+",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Loose patterns: addresses that spell out their signs, and any number of seven
# digits or more with common separators.
PROPOSALS = (
    r"(?:(?<![\w.%+-])|\G)[\w.%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[\w-]++"
    r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[\w-]++)++",
    r"[+(]?[0-9]++(?:[\x20().:/-]{1,2}[0-9]++)*+",
)
SPELT_AT = r"@|\(at\)|\[at\]"
LEAST_DIGITS = 7
CONTEXT_CHARS = 24
HINT = r"(?i)\b(?:tel|telephone|phone|call|mobile|cell|fax|e?-?mail|contact|card|visa|ip|host)\W*$"

# Words that name other numbers.
OTHER = r"(?i)\b(?:order|invoice|ref|reference|no|nr|number|id|version|v|isbn|item|part)\W*$"
# Layouts of phone numbers in national form, and of dates.
NATIONAL = r"^(?:\+?[0-9]{1,3}[\x20.-])?(?:\([0-9]{2,4}\)[\x20-]?|[0-9]{3}[\x20./-])[0-9]{3}[\x20.-]?[0-9]{4}$"
DATE = (r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})"
        r"(?![0-9])")

# Size of the fitted model and of the sample of confirmed values it is fitted to.
SAMPLE_VALUES = 2_000
TREES = 8
DEPTH = 3
PRECISION = 0.99
PROBABILITIES = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95)

SPANS = "array<struct<kind: int, start: int, end: int>>"
CANDIDATES = "array<struct<start: int, end: int, kind: int, features: array<double>>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: int, value: Column) -> Column:
    """The checks on a match of a strict pattern."""
    if kind == EMAIL:
        return F.lit(True)
    if kind == IP:
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    count = F.length(digits(value))
    if kind == CARD:
        return count.between(16, 19) & F.call_function("luhn_check", digits(value))
    return count.between(8, 15)


def collect_matches(text: Column, pattern: str, kind: str, make) -> Column:
    """An array of what ``make`` returns for the matches of a pattern, nulls left out.

    ``make`` gets a match, its start and the text since the match before.  The
    start is the length of all matches and of the texts between them so far.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(state: Column, pair: Column) -> Column:
        gap, match = pair["gap"], pair["match"]
        start = state["at"] + F.length(gap)
        made = make(match, start, gap)
        return F.struct(
            (start + F.coalesce(F.length(match), F.lit(0))).alias("at"),
            F.when(match.isNotNull() & made.isNotNull(), F.concat(state["found"], F.array(made)))
            .otherwise(state["found"]).alias("found"))

    empty = F.array().cast(kind)
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), add,
                       lambda state: state["found"])


def strict_spans(text: Column) -> Column:
    """Spans of the strict rules, by kind and start."""
    def spans(kind: int, sign: str) -> Column:
        def make(match: Column, start: Column, _: Column) -> Column:
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"),
                            (start + F.length(match)).alias("end"))
            return F.when(passes(kind, match), span)
        # Most texts lack the sign, and are not searched any further.
        return F.when(text.rlike(sign), collect_matches(text, PATTERNS[kind], SPANS, make)).otherwise(
            F.array().cast(SPANS))

    return F.concat(spans(EMAIL, "@"), spans(IP, r"[0-9]\.[0-9]"),
                    spans(CARD, r"[0-9][\x20-]?[0-9]"), spans(PHONE, r"\+[0-9]"))


def features_of(match: Column, before: Column) -> list[Column]:
    """What the trees know of a proposed span and of the text before it."""
    number = digits(match)
    return [
        F.length(number), F.length(match), F.length(F.regexp_replace(match, r"\w", "")),
        match.rlike(SPELT_AT), match.rlike(r"[A-Za-z]{2,}$"), match.startswith("+"),
        (F.length(number) > 12) & F.call_function("luhn_check", number),
        match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        before.rlike(HINT), before.rlike(r"[\w=#$/-]$"),
        match.rlike(NATIONAL), match.rlike(DATE), before.rlike(OTHER),
    ]


def candidates(text: Column) -> Column:
    """Proposed spans with their likely kind and their features."""
    def make(match: Column, start: Column, gap: Column) -> Column:
        number = digits(match)
        is_email = match.rlike(SPELT_AT)
        kind = (F.when(is_email, EMAIL).when(match.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), IP)
                .when(F.length(number) > 12, CARD).otherwise(PHONE))
        features = features_of(match, F.right(gap, F.lit(CONTEXT_CHARS)))
        made = F.struct(start.alias("start"), (start + F.length(match)).alias("end"),
                        kind.alias("kind"),
                        F.array(*[f.cast("double") for f in features]).alias("features"))
        return F.when(is_email | (F.length(number) >= LEAST_DIGITS), made)

    signs = (r"@|\(at\)|\[at\]", r"[0-9]")
    return F.concat(*[
        F.when(text.rlike(sign), collect_matches(text, pattern, CANDIDATES, make)).otherwise(
            F.array().cast(CANDIDATES)) for sign, pattern in zip(signs, PROPOSALS)])


def overlaps(spans: Column, other: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < other["end"]) & (other["start"] < s["end"]))


def tree_column(lines: list[str], features: Column) -> Column:
    """One tree, from the lines that describe it, as a column."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = tree_column(lines, features)
    lines.pop(0)
    above = tree_column(lines, features)
    return F.when(features[int(feature)] <= float(limit), below).otherwise(above)


def score_column(model: GBTClassificationModel, features: Column) -> Column:
    """Probability that a candidate is personal data."""
    margin = sum((tree_column(tree.toDebugString.strip().splitlines()[1:], features) * weight
                  for tree, weight in zip(model.trees, model.treeWeights)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def other_spellings(kind: Column, value: Column) -> Column:
    """Ways of writing a confirmed value that the strict rules do not cover."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    number = digits(value)
    last = F.right(number, F.lit(10))
    area, middle, line = last.substr(1, 3), last.substr(4, 3), last.substr(7, 4)
    fours = [F.regexp_replace(number, "([0-9]{4})(?=[0-9])", f"$1{sign}") for sign in (".", "  ", "/")]
    return (F.when(kind == EMAIL, F.array(
        F.concat(name, F.lit(" (at) "), F.replace(domain, F.lit("."), F.lit(" (dot) "))),
        F.concat(name, F.lit("[at]"), F.replace(domain, F.lit("."), F.lit("[dot]"))),
        F.concat(name, F.lit(" @ "), domain)))
        .when(kind == CARD, F.array(*fours))
        .when((kind == PHONE) & (F.length(number) >= 10), F.array(
            F.format_string("(%s) %s-%s", area, middle, line), F.format_string("%s-%s-%s", area, middle, line),
            F.format_string("%s %s %s", area, middle, line)))
        .otherwise(F.array().cast("array<string>")))


def look_alikes(seed: Column) -> Column:
    """Dates, versions, prices and order numbers, different for every seed."""
    def part(number: int, low: int, high: int) -> Column:
        return (F.pmod(F.xxhash64(seed, F.lit(number)), F.lit(high - low)) + low).cast("long")

    year, month, day = part(1, 1950, 2040), part(2, 1, 13), part(3, 1, 29)
    return F.array(
        F.format_string("%d-%02d-%02d", year, month, day), F.format_string("%02d.%02d.%d", day, month, year),
        F.format_string("%d-%02d-%02d %02d:%02d", year, month, day, part(4, 0, 24), part(5, 0, 60)),
        F.format_string("%d-%d", year, year + day), F.format_string("%d-%06d", year, part(6, 0, 10**6)),
        F.format_string("%d.%d.%d", part(7, 1, 30), part(8, 10, 99), part(9, 1000, 99999)),
        F.format_string("%d.%d.%d.%d", part(7, 1, 30), part(8, 0, 99), part(9, 0, 99), part(10, 1000, 9999)),
        F.format_string("%d @ %d.%02d", day, part(11, 1, 500), part(12, 0, 100)),
        part(13, 10**7, 10**8).cast("string"), part(14, 10**9, 10**10).cast("string"),
        part(15, 10**12, 10**13).cast("string"), part(16, 10**15, 10**16).cast("string"))


def fit_judge(texts: DataFrame):
    """Fit the trees to a column ``text``; returns which candidates they select,
    as a function of a candidate, or None."""
    span, text = F.col("span"), F.col("text")
    first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    # A bounded sample: the values with the least hashes, whatever their order.
    values = (texts.where(text.rlike(r"@|\+[0-9]|[0-9][\x20-]?[0-9]"))
              .select("text", F.explode(strict_spans(text)).alias("span")).where(span["kind"] != IP)
              .select(span["kind"].alias("kind"), F.substring(text, first + 1, span["start"] - first).alias("before"),
                      F.substring(text, span["start"] + 1, span["end"] - span["start"]).alias("value"))
              .withColumn("order", F.xxhash64("value", "before")).orderBy("order").limit(SAMPLE_VALUES))
    # The same value is never both fitted to and held out.
    written = values.select(
        "before", (F.pmod(F.xxhash64("value"), F.lit(4)) == 0).alias("held_out"), F.explode(F.concat(
            F.transform(other_spellings(F.col("kind"), F.col("value")),
                        lambda v: F.struct(v.alias("match"), F.lit(1.0).alias("label"))),
            F.transform(look_alikes(F.col("order")),
                        lambda v: F.struct(v.alias("match"), F.lit(0.0).alias("label"))))).alias("e"))
    examples = written.select("held_out", "e.label", F.array(*[
        f.cast("double") for f in features_of(F.col("e.match"), F.col("before"))]).alias("features")).cache()
    counts = {(r.held_out, r.label) for r in examples.groupBy("held_out", "label").count().collect()}
    if not {(False, 0.0), (False, 1.0), (True, 1.0)} <= counts:
        examples.unpersist()
        return None
    names = [f"f{i}" for i in range(len(features_of(F.lit(""), F.lit(""))))]
    table = examples.where(~F.col("held_out")).select(
        "label", *[F.col("features")[i].alias(n) for i, n in enumerate(names)])
    assembled = VectorAssembler(inputCols=names, outputCol="vector").transform(table)
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=TREES, maxDepth=DEPTH,
                          seed=7).fit(assembled)
    score = score_column(model, F.col("features"))
    checked = examples.where("held_out").select("label", score.alias("score")).agg(*[
        F.avg(F.when(F.col("score") >= p, F.col("label"))).alias(str(i))
        for i, p in enumerate(PROBABILITIES)]).first()
    examples.unpersist()
    chosen = next((p for p, got in zip(PROBABILITIES, checked) if (got or 0) >= PRECISION), None)
    if chosen is None:
        return None
    return lambda candidate: score_column(model, candidate["features"]) >= chosen


def find_personal_data(documents: DataFrame, text: str = "text") -> tuple[Column, Column]:
    """Two columns for ``documents``: the spans of the strict rules, and all spans.

    Fits the trees to the documents first, which reads them once.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    judge = fit_judge(documents.select(value.alias("text")))
    strict = strict_spans(value)
    if judge is None:
        return strict, strict
    more = F.transform(
        F.filter(candidates(value), lambda c: judge(c) & ~overlaps(strict, c)),
        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return strict, F.array_sort(F.concat(strict, more))


def redact(text: Column, spans: Column) -> Column:
    """A text with every span replaced by its kind in angle brackets."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])

    def add(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["done"], kept, F.get(names, span["kind"])))
            .otherwise(state["done"]).alias("done"))

    done = F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), add,
                       lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_of(kind: int, spans: Column) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of a corpus folder."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    strict, spans = find_personal_data(documents)
    found = documents.select("doc_id", strict.alias("strict"), spans.alias("every"))
    counts = [count_of(k, F.col("strict")).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.col("every")).alias("spans"))
