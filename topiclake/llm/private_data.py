"""Personal data and secrets in texts, with DataFrame functions only.

Fixed patterns with checks (Luhn, number ranges, digit counts) find e-mail and
IP addresses, card and phone numbers.  Beyond those, high-recall generators
propose spans that may overlap: long tokens, values after a word such as
"password", phone numbers without a country code, and identity numbers.
Gradient-boosted trees decide from a candidate's format and context which of
them are private.  The trees are fitted on a few made-up examples of every
generator and on a bounded sample of the texts' own tokens: those that follow a
word such as "password" are secrets, those of letters only are not, all others
are left out of the sample and decided by the trees.  Fitted trees become one
SQL expression, so scoring stays inside the query.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds found by pattern and check, then those that the trees decide on.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "local_phone", "identity")

# Possessive quantifiers, and starts only at the edge of a run or where the last match ended, find the
# same leftmost matches as the plain patterns do, in time linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "token": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+",
    "cued": r"(?i)(?:password|passwd|pwd|secret|token|api.?key)(?: is)?[\s:=\"']{1,4}([^\s\"',;]{4,64})",
    "local_phone": r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}

#: Generators of candidates, in the order of their number, and the kind of span each proposes.
GENERATORS = {"token": "secret", "cued": "secret", "local_phone": "local_phone", "identity": "identity"}

#: Made-up examples for the trees: generator, text before, candidate, whether it is private.
EXAMPLES = [
    ("token", "use ", "9f86d081884c7d659a2f", 1), ("token", "id ", "XKQZ7RWT2PLM9VNB4CDE", 1), ("token", "see ", "internationalization", 0), ("token", "", "well-known-phrases-here", 0),
    ("token", "order ", "1234567890123456", 0), ("token", "", "8800220044006601", 0), ("token", "no. ", "20261103000000417", 0),
    ("cued", "password: ", "hunter2", 1), ("cued", "api key is ", "sk-abc123", 1), ("cued", "pwd=", "Tr0ub4dor", 1), ("cued", "secret = \"", "x7!kQ2", 1),
    ("cued", "password: ", "swordfish", 1), ("cued", "password ", "reset", 0), ("cued", "token ", "economy", 0), ("cued", "secret ", "garden", 0), ("cued", "password is ", "wrong", 0),
    ("cued", "token ", "rings.", 0), ("local_phone", "call ", "(212) 555-0147", 1), ("local_phone", "", "415-555-0199", 1), ("local_phone", "at ", "303.555.0123", 1),
    ("local_phone", "sum ", "100 200 3000", 0), ("local_phone", "", "250 500 1000", 0), ("identity", "SSN ", "078-05-1120", 1), ("identity", "", "219-09-9999", 1), ("identity", "no. ", "457-55-5462", 1),
]
#: How many of the texts' own tokens each made-up example weighs.
EXAMPLE_WEIGHT = 200.0

#: Most documents searched for, and most tokens used in, fitting the trees.
MOST_SAMPLE_DOCUMENTS, MOST_SAMPLE_TOKENS = 20_000, 20_000
CONTEXT = 16
CUE = r"(?i)(?:password|passwd|pwd|secret|token|api.?key)[^A-Za-z0-9]*$"

FEATURES = {
    "generator": "t.generator",
    "length": "length(t.found)",
    "digits": "length(regexp_replace(t.found, '[^0-9]', ''))",
    "capitals": "length(regexp_replace(t.found, '[^A-Z]', ''))",
    "switches": "length(regexp_replace(regexp_replace(t.found, '[0-9]+', '0'), '[^0-9]+', 'a'))",
    "different": "size(array_distinct(split(t.found, '')))",
    "spaces": "length(t.found) - length(replace(t.found, ' ', ''))",
    "assigned": "cast(t.before rlike '[=:\"]\\\\s*\"?$' as int)",
}


@dataclass(frozen=True)
class Trees:
    """A fitted model as SQL over ``t.features``, and its threshold."""

    probability: str = "0.0D"
    threshold: float = 1.0


def _matches(text: Column, kind: str) -> Column:
    """array<struct<start, end, found, before>>: code points, end exclusive."""
    pattern = F.lit(PATTERNS[kind])
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, PATTERNS[kind], -1)
    # Each match starts after all that lies before it: texts between matches, and earlier matches.
    steps = F.zip_with(between, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("found")))
    steps = F.filter(steps, lambda step: step["found"].isNotNull())
    nothing = F.lit(None).cast("array<struct<start:int,end:int,found:string,before:string>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(nothing, F.array()).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["gap"])
        end = begin + F.length(step["found"])
        before = F.substring(step["gap"], -CONTEXT, CONTEXT)
        span = F.struct(begin.alias("start"), end.alias("end"), step["found"].alias("found"), before.alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(steps, start, add)["spans"]).otherwise(F.coalesce(nothing, F.array()))


def _candidates(text: Column, generator: str) -> Column:
    """array<struct<generator, start, end, found, before>> of one generator."""
    number = list(GENERATORS).index(generator)

    def propose(span: Column) -> Column:
        value = F.regexp_extract(span["found"], PATTERNS["cued"], 1) if generator == "cued" else span["found"]
        lead = F.substring(span["found"], F.lit(1), F.length(span["found"]) - F.length(value))
        before = F.concat(span["before"], lead) if generator == "cued" else span["before"]
        return F.struct(
            F.lit(number).alias("generator"), (span["end"] - F.length(value)).alias("start"), span["end"].alias("end"), value.alias("found"), F.substring(before, -CONTEXT, CONTEXT).alias("before")
        )

    return F.transform(_matches(text, generator), propose)


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, "[.]"), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _validity(kind: str) -> Callable[[Column], Column]:
    return lambda span: _is_valid(kind, span["found"])


def _as_sql(tree: str) -> str:
    """A regression tree's debug text as nested CASE expressions."""
    lines = [line.strip() for line in tree.splitlines()[1:] if line.strip()]

    def read(at: int) -> tuple[str, int]:
        if value := re.match(r"Predict: (\S+)", lines[at]):
            return f"{float(value[1])!r}D", at + 1
        split = re.match(r"If \(feature (\d+) <= (\S+)\)", lines[at])
        below, at = read(at + 1)
        above, at = read(at + 1)  # skips the line "Else (...)"
        return f"CASE WHEN t.features[{split[1]}] <= {float(split[2])!r}D THEN {below} ELSE {above} END", at

    return read(0)[0]


def fit_trees(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_precision: float = 0.95) -> Trees:
    """Fit on the made-up examples and a bounded sample of tokens.

    The threshold is the lowest at which, on a quarter of the tokens held out,
    at least ``least_precision`` of the tokens found are secrets.
    """
    share = max(1, documents.count() // MOST_SAMPLE_DOCUMENTS)
    drawn = documents.where(F.pmod(F.xxhash64(id_column), F.lit(share)) == 0)
    tokens = drawn.select(F.explode(_candidates(F.col(text_column).cast("string"), "token")).alias("t"))
    cued = F.col("t.before").rlike(CUE)
    label = F.when(cued & F.col("t.found").rlike("[0-9]"), 1.0).when(~F.col("t.found").rlike("[0-9]") & ~cued, 0.0)
    rows = tokens.select("t.generator", "t.found", "t.before", label.alias("label"), F.lit(1.0).alias("weight")).where("label is not null").distinct()
    # Secrets are rare: they come first, and fill at most half of the sample.
    ranked = rows.orderBy(F.xxhash64("found"), "found", "before")
    half = MOST_SAMPLE_TOKENS // 2
    sample = ranked.where("label = 1").limit(half).union(ranked.where("label = 0").limit(half))
    examples = [(list(GENERATORS).index(generator), found, before, float(private), EXAMPLE_WEIGHT) for generator, before, found, private in EXAMPLES]
    kept = documents.sparkSession.createDataFrame([*map(tuple, sample.collect()), *examples], rows.schema).withColumn("t", F.struct("generator", "found", "before"))
    table = kept.select("label", "weight", F.xxhash64("found").alias("h"), *[F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()])
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table.coalesce(1)).cache()
    held_out = (F.pmod("h", F.lit(4)) == 3) & (F.col("weight") == 1)
    model = GBTClassifier(maxIter=15, maxDepth=4, seed=1, maxMemoryInMB=64, weightCol="weight").fit(table.where(~held_out))
    margin = " + ".join(f"{weight!r}D * ({_as_sql(tree.toDebugString)})" for tree, weight in zip(model.trees, model.treeWeights, strict=True))
    scored = model.transform(table.where(held_out))
    results = sorted(((row["probability"][1], row["label"]) for row in scored.select("probability", "label").collect()), reverse=True)
    table.unpersist()
    threshold, right = 0.5, 0.0
    for number, (chance, is_secret) in enumerate(results, 1):
        right += is_secret
        if chance >= 0.5 and right / number < least_precision:
            threshold = max(threshold, chance + 1e-9)
    return Trees(f"1 / (1 + exp(-2 * ({margin})))", threshold)


def find_private_data(documents: DataFrame, trees: Trees, text_column: str = "text") -> DataFrame:
    """The rows with ``private_data``: array<struct<kind, start, end>>, by kind as in KINDS, then start.

    A null or empty text has none.  Spans may overlap, but a candidate inside a
    span found by pattern adds nothing and is left out, as is a repeated one.  A column named ``private_data`` is replaced.
    """
    text = F.coalesce(F.col("_text").cast("string"), F.lit(""))
    named = lambda kind, spans: F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    needs = {"email": "@", "phone": "+", "ip": ".", "card": ""}
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    found_by = {f"_{kind}": F.when(F.contains(text, F.lit(needs[kind])), _matches(text, kind)).otherwise(none) if needs[kind] else _matches(text, kind) for kind in BASE_KINDS}
    # The row travels as one column, so that no name of its own can clash.
    found = documents.select(F.struct("*").alias("_row"), F.col(text_column).alias("_text"))
    found = found.withColumns(found_by | {"_proposed": F.concat(*[_candidates(text, generator) for generator in GENERATORS])})
    found = found.withColumn("_base", F.concat(*[named(kind, F.filter(f"_{kind}", _validity(kind))) for kind in BASE_KINDS]))
    features = ", ".join(f"cast({expression} as double)" for expression in FEATURES.values())
    scored = f"transform(_proposed, t -> struct(t.generator as generator, t.start as start, t.end as end, array({features}) as features))"
    private = F.filter(
        F.expr(f"filter({scored}, t -> {trees.probability} >= {trees.threshold!r}D)"),
        lambda s: ~F.exists("_base", lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])),
    )
    found = found.withColumn("_private", private)
    of_kind = lambda kind: F.filter("_private", lambda s: s["generator"].isin(*[i for i, own in enumerate(GENERATORS.values()) if own == kind]))
    added = [F.array_sort(F.array_distinct(named(kind, of_kind(kind)))) for kind in KINDS[len(BASE_KINDS) :]]
    kept = [F.col("_row")[name].alias(name) for name in documents.columns if name != "private_data"]
    return found.select(*kept, F.concat("_base", *added).alias("private_data"))


def redact(documents: DataFrame, trees: Trees, text_column: str = "text") -> DataFrame:
    """The same rows and columns, each span of personal data replaced by its kind in brackets.

    Overlapping spans are replaced together, by the kind of the first.
    """
    kind = documents.schema[text_column].dataType
    found = find_private_data(documents.select(F.struct("*").alias("row"), F.col(text_column).cast("string").alias("text")), trees)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    by_place = F.array_sort(F.transform("private_data", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, span: Column) -> Column:
        ordinary = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(ordinary, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.array_append(state["parts"], mark)).otherwise(state["parts"]).alias("parts"),
        )

    found = found.withColumn("cut", F.aggregate(by_place, start, replace))
    rest = F.substring(F.col("text"), F.col("cut.at") + 1, F.length("text"))
    clean = F.when(F.size("private_data") > 0, F.concat(F.array_join("cut.parts", ""), rest)).otherwise(F.col("text")).cast(kind)
    return found.select([clean.alias(name) if name == text_column else F.col("row")[name].alias(name) for name in documents.columns])
