"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Strict rules (patterns with range, length and check-digit tests) find what is
certain. Looser generators propose more spans, which may overlap: a row of numbers
can hold several cards or addresses, so every part of it that has the size of one is
proposed. Boosted trees judge these by format, place and context, never by what the
strict rules test; they learn from all proposals of the corpus, a proposal counting
as true where a strict rule agrees. Of accepted proposals that overlap the likeliest
stays. A threshold for each kind, set where the proposals above it are true
often enough, selects what is added to the strict spans.

Long texts are searched in pieces, cut where no match can reach across, so that
spans are compared with their surroundings only and the time stays in proportion
to the length.

Everything runs as column expressions. The trees are fitted on a table of how
often each combination of features occurs, whose size does not depend on the
corpus, and become expressions themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import documents

KINDS = ("email", "ip", "card", "phone")

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: A match starts where a run of its first characters starts, or where the last match ended:
#: starting later in a run finds nothing new and takes quadratic time.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Between the parts of an address, also as people write it to hide it from programs.
DOT = r"(?:\.| \. | ?(?:\(dot\)|\[dot\]|\(\.\)|\[\.\]) ?)"
LOOSE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "ip": rf"(?<![0-9])[0-9]++(?:{DOT}[0-9]++){{3,}}+",
    "card": r"[0-9](?:[ .-]?[0-9]){12,}+",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?<![0-9])(?<![0-9][ .-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
}
#: Few texts hold anything of a kind; this tells quickly which ones can.
HINT = {"email": r"@|at[)\]]", "ip": rf"[0-9]{DOT}[0-9]", "card": r"[0-9](?:[ .-]?[0-9]){12}", "phone": r"[0-9][ ().-]+[0-9]|\+[0-9]"}
CUES = {
    "email": "(?i)mail|contact|write|kontakt|correo|courriel",
    "ip": "(?i)ip|host|server|address|adresse",
    "card": "(?i)card|visa|credit|karte|carte|tarjeta",
    "phone": "(?i)phone|tel|call|fax|mobile|handy",
}

#: What ends a piece: a sign that no pattern knows, or a blank between words. Between two numbers it may belong to a match.
CUT = r"(?:[^A-Za-z0-9._%+@ ()\[\]-]|[A-Za-z] (?=[A-Za-z0-9])|[0-9] (?=[A-Za-z]))"
PIECE = 2000

SPANS = "array<struct<kind:string,start:bigint,end:bigint,match:string,before:string,after:string,place:string>>"

TREES = 30
LEARNING_RATE = 0.3
PRECISION = 0.8
CONTEXT = 24


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def certain(kind: str, match: Column) -> Column:
    """Whether a match of the strict pattern passes the tests of its kind."""
    size = F.length(digits(match))
    return {"email": F.lit(True), "ip": match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
            "card": size.between(16, 19) & F.call_function("luhn_check", digits(match)), "phone": size.between(8, 15)}[kind]


def overlap(a: Column, b: Column) -> Column:
    """Whether two spans are of one kind and share text."""
    return (a["kind"] == b["kind"]) & (a["start"] < b["end"]) & (a["end"] > b["start"])


def only(kind: str, found: Column | str) -> Column:
    """The spans of one kind."""
    return F.filter(found, lambda s: s["kind"] == kind)


def spans(text: Column, kind: str, pattern: str, lead: Column) -> Column:
    """All matches, leftmost first, with their positions in code points and what stands around them.

    ``lead`` is what stands before the text.
    """
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.zip_with(F.zip_with(matches, between, lambda m, g: F.struct(m.alias("m"), g.alias("g"))),
                       F.slice(between, 2, F.size(between)),
                       lambda a, b: F.struct(a["m"].alias("m"), a["g"].alias("g"), F.left(b, F.lit(1)).alias("after")))

    def advance(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["g"])
        end = start + F.length(step["m"])
        before = F.concat(F.when(done["at"] == 0, lead).otherwise(""), step["g"])
        found = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["m"].alias("match"),
                         F.right(before, F.lit(CONTEXT)).alias("before"), step["after"].alias("after"), F.lit("whole").alias("place"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    placed = F.aggregate(F.filter(steps, lambda s: s["m"].isNotNull()),
                         F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("found")), advance, lambda d: d["found"])
    return F.when(text.rlike(HINT[kind]) & (F.size(matches) > 0), placed).otherwise(F.array().cast(SPANS))


def parts(found: Column, kind: str) -> Column:
    """All runs of digit groups within the matches that have the size of a card number or an address; they may overlap."""
    def of(span: Column, chars: Column) -> Column:
        digit = lambda i: F.coalesce(F.get(chars, i).between("0", "9"), F.lit(False))
        text = lambda a, b: F.array_join(F.slice(chars, a + 1, b - a), "")
        every = F.sequence(F.lit(0), F.size(chars) - 1)
        groups = F.struct(F.filter(every, lambda i: digit(i) & ~digit(i - 1)).alias("starts"),
                          F.filter(every, lambda i: digit(i) & ~digit(i + 1)).alias("ends"))

        def runs(g: Column) -> Column:
            last = F.size(g["starts"]) - 1

            def run(i: Column, j: Column) -> Column:
                start, end = F.get(g["starts"], i), F.get(g["ends"], j) + 1
                # Single characters separate the groups of a card number.
                size, before, after = ((F.lit(4), i, last - j) if kind == "ip" else
                                       (end - start - (j - i), start - i, F.size(chars) - end - (last - j)))
                place = (F.when((i == 0) & (j == last), "whole").when((before % size == 0) & (after % size == 0), "even")
                         .when((i == 0) | (j == last), "edge").otherwise("inner"))
                return F.struct(start.alias("start"), end.alias("end"), size.alias("size"), place.alias("place"))

            if kind == "ip":
                return F.transform(F.filter(F.sequence(F.lit(0), last), lambda i: i + 3 <= last), lambda i: run(i, i + 3))
            return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), last), lambda i: F.transform(
                F.sequence(i, F.least(i + 18, last)), lambda j: run(i, j)))), lambda r: r["size"].between(13, 19))

        return F.transform(F.flatten(F.transform(F.array(groups), runs)), lambda r: F.struct(
            span["kind"].alias("kind"), (span["start"] + r["start"]).alias("start"), (span["start"] + r["end"]).alias("end"),
            text(r["start"], r["end"]).alias("match"),
            F.right(F.concat(span["before"], text(F.greatest(r["start"] - CONTEXT, F.lit(0)), r["start"])), F.lit(CONTEXT)).alias("before"),
            F.coalesce(F.get(chars, r["end"]), span["after"]).alias("after"), r["place"].alias("place")))

    return F.flatten(F.transform(found, lambda s: F.flatten(F.transform(F.array(F.split(s["match"], "")), lambda c: of(s, c)))))


def features(span: Column) -> dict[str, Column]:
    """Format and context of a proposal, each with a handful of values."""
    count = F.length(digits(span["match"]))
    side = lambda c: (F.when(F.coalesce(c, F.lit("")) == "", "edge").when(c.rlike(r"^\s$"), "space")
                      .when(c.rlike(r"^[.,;:!?)]$"), "stop").when(c.rlike(r"^[\p{L}0-9_]$"), "word").otherwise("sign"))
    cue = F.lit(False)
    for kind, words in CUES.items():
        cue = cue | ((span["kind"] == kind) & span["before"].rlike(words))
    return {
        "kind": span["kind"],
        "digits": F.when(count < 8, "0").when(count < 13, "8").when(count < 16, "13").when(count < 20, "16").otherwise("20"),
        "gaps": F.when(span["match"].rlike("[0-9][ -][0-9(]"), "yes").otherwise("no"),
        "left": side(F.right(span["before"], F.lit(1))),
        "right": side(span["after"]),
        "cue": cue.cast("string"),
        "place": span["place"],
    }


@dataclass
class Judge:
    """Boosted trees of two levels and a threshold for each kind."""

    bias: float
    trees: list[tuple]
    thresholds: dict[str, float]

    def margin(self, seen: Column) -> Column:
        """How likely a proposal with these features is true, as log-odds."""
        def grown(tree) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            name, value, yes, no = tree
            return F.when(seen[name] == value, grown(yes)).otherwise(grown(no))

        margin = F.lit(self.bias)
        for tree in self.trees:
            margin = margin + grown(tree)
        return margin

    def least(self, kind: Column) -> Column:
        """The threshold of a kind."""
        least = F.lit(math.inf)
        for name, threshold in self.thresholds.items():
            least = F.when(kind == name, threshold).otherwise(least)
        return least

    def accepted(self, found: Column) -> Column:
        """The proposals above their thresholds; of those that overlap, the likeliest."""
        judged = F.transform(found, lambda s: F.struct(s.alias("span"), F.struct(*[c.alias(n) for n, c in features(s).items()]).alias("seen")))
        rated = F.transform(judged, lambda x: F.struct((-self.margin(x["seen"])).alias("rate"), x["span"].alias("span")))
        good = F.array_sort(F.filter(rated, lambda x: -x["rate"] >= self.least(x["span"]["kind"])))
        return F.aggregate(good, F.array().cast(SPANS), lambda kept, x: F.when(
            F.exists(kept, lambda t: overlap(t, x["span"])), kept).otherwise(F.concat(kept, F.array(x["span"]))))


def boosted(table: list[tuple[dict[str, str], int, int]]) -> Judge:
    """Fit on (features, proposals, true ones) rows. An empty table accepts nothing."""
    total, true = sum(n for _, n, _ in table), sum(k for _, _, k in table)
    bias = math.log((true + 1) / (total - true + 1))
    tests = sorted({(f, v) for x, _, _ in table for f, v in x.items()})
    margins, trees = [bias] * len(table), []

    def sums(rows: list[int]) -> tuple[float, float]:
        chance = [1 / (1 + math.exp(-margins[i])) for i in rows]
        return (sum(table[i][2] - table[i][1] * p for i, p in zip(rows, chance)),
                1 + sum(table[i][1] * p * (1 - p) for i, p in zip(rows, chance)))

    def grow(rows: list[int], depth: int):
        best = None
        for name, value in tests if depth else ():
            yes = [i for i in rows if table[i][0][name] == value]
            if 0 < len(yes) < len(rows):
                no = [i for i in rows if table[i][0][name] != value]
                gain = sum(g * g / h for g, h in (sums(yes), sums(no)))
                if best is None or gain > best[0] + 1e-9:
                    best = (gain, name, value, yes, no)
        if best is None:
            slope, curve = sums(rows)
            return LEARNING_RATE * slope / curve
        return best[1], best[2], grow(best[3], depth - 1), grow(best[4], depth - 1)

    def value_of(tree, x: dict[str, str]) -> float:
        while not isinstance(tree, float):
            tree = tree[2] if x[tree[0]] == tree[1] else tree[3]
        return tree

    for _ in range(TREES if table else 0):
        tree = grow(list(range(len(table))), 2)
        trees.append(tree)
        margins = [m + value_of(tree, x) for m, (x, _, _) in zip(margins, table)]
    thresholds = {}
    for kind in KINDS:
        seen = hits = 0
        for m, n, k in sorted(((m, n, k) for m, (x, n, k) in zip(margins, table) if x["kind"] == kind), reverse=True):
            seen, hits = seen + n, hits + k
            if hits >= PRECISION * seen:
                thresholds[kind] = m - 1e-6
    return Judge(bias, trees, thresholds)


def proposals(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` as ``row``, with ``pieces`` of the text: where each starts, its strict spans and all proposals.

    Positions of spans count from the start of their piece. NULL texts count as empty; texts that
    can't hold anything have no pieces.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    some = F.contains(body, F.lit("@")) | F.contains(body, F.lit("at)")) | F.contains(body, F.lit("at]")) | body.rlike("[0-9]")
    cut = F.regexp_extract_all(body, F.lit(rf"(?s).{{{PIECE}}}.*?{CUT}|.+"), F.lit(0))
    # The generators keep the optimizer from copying a search to every place of use.
    texts = docs.select(F.struct("*").alias("row"), F.explode(F.array(F.when(some, cut).otherwise(F.array().cast("array<string>")))).alias("texts"))
    starts = F.aggregate("texts", F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("all")), lambda done, t: F.struct(
        (done["at"] + F.length(t)).alias("at"), F.concat(done["all"], F.array(done["at"])).alias("all")), lambda done: done["all"])
    leads = F.slice(F.concat(F.array(F.lit("")), F.transform("texts", lambda t: F.right(t, F.lit(CONTEXT)))), 1, F.size("texts"))
    placed = F.zip_with(F.zip_with("texts", starts, lambda t, at: F.struct(t.alias("text"), at.alias("at"))), leads,
                        lambda p, lead: F.struct(p["text"].alias("text"), p["at"].alias("at"), lead.alias("lead")))

    def searched(p: Column) -> Column:
        found = lambda kind, pattern: spans(p["text"], kind, pattern, p["lead"])
        rule = lambda kind: F.filter(found(kind, STRICT[kind]), lambda s: certain(kind, s["match"]))
        loose = [parts(found(k, LOOSE[k]), k) if k in ("ip", "card") else found(k, LOOSE[k]) for k in KINDS]
        return F.struct(p["text"].alias("text"), p["at"].alias("at"), F.concat(*map(rule, KINDS)).alias("strict"), F.concat(*loose).alias("loose"))

    return texts.select("row", F.explode(F.array(F.transform(placed, searched))).alias("pieces"))


def train(docs: DataFrame, text: str = "text") -> Judge:
    """Learn from all proposals in ``docs`` how true ones look."""
    each = proposals(docs.select(text), text).select(F.inline("pieces")).select("strict", F.explode("loose").alias("s"))
    s = F.col("s")
    agreed = (F.when(s["kind"] == "card", certain("card", s["match"]))
              .when(s["kind"] == "ip", certain("ip", F.regexp_replace(s["match"], "[^0-9]+", ".")))
              .otherwise(F.exists("strict", lambda t: overlap(t, s))))
    seen = features(s)
    table = each.select(*[c.alias(n) for n, c in seen.items()], agreed.cast("long").alias("true")).groupBy(*seen).agg(
        F.count("*").alias("n"), F.sum("true").alias("k")).orderBy(*seen).collect()
    return boosted([({f: r[f] for f in seen}, r["n"], r["k"]) for r in table])


def selected(docs: DataFrame, judge: Judge, text: str) -> DataFrame:
    """``docs`` as ``row``, with ``pieces``: text, start, ``strict`` spans and ``spans``, these and the accepted proposals.

    A proposal that a strict span of its kind overlaps adds nothing.
    """
    def judged(p: Column) -> Column:
        new = judge.accepted(F.filter(p["loose"], lambda s: ~F.exists(p["strict"], lambda t: overlap(t, s))))
        return F.struct(p["text"].alias("text"), p["at"].alias("at"), p["strict"].alias("strict"),
                        F.when(F.size(p["loose"]) == 0, p["strict"]).otherwise(F.concat(p["strict"], new)).alias("spans"))

    return proposals(docs, text).select("row", F.explode(F.array(F.transform("pieces", judged))).alias("pieces"))


def find(docs: DataFrame, judge: Judge, text: str = "text") -> DataFrame:
    """``docs`` as ``row``, ``strict`` spans and ``spans``: these and the accepted proposals, by kind, then start."""
    def whole(name: str) -> Column:
        """The spans of all pieces with their places in the text."""
        moved = F.flatten(F.transform("pieces", lambda p: F.transform(p[name], lambda s: s.withField(
            "start", s["start"] + p["at"]).withField("end", s["end"] + p["at"]))))
        return F.flatten(F.transform(F.array(moved), lambda all: F.concat(*[F.array_sort(only(k, all)) for k in KINDS])))

    return selected(docs, judge, text).select("row", whole("strict").alias("strict"), whole("spans").alias("spans"))


def redact(docs: DataFrame, judge: Judge, text: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets; overlapping spans by that of the first."""
    def clean(p: Column) -> Column:
        def replace(done: Column, span: Column) -> Column:
            kept = F.concat(done["out"], F.substring(p["text"], (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")),
                            F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                            F.when(span["start"] >= done["at"], kept).otherwise(done["out"]).alias("out"))

        by_start = F.array_sort(F.transform(p["spans"], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.when(F.size(p["spans"]) == 0, p["text"]).otherwise(F.aggregate(
            by_start, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), replace,
            lambda d: F.concat(d["out"], F.substring(p["text"], (d["at"] + 1).cast("int"), 2**31 - 1))))

    whole = F.col(f"row.{text}")
    some = F.exists("pieces", lambda p: F.size(p["spans"]) > 0)
    return selected(docs, judge, text).select(*[
        F.when(some, F.array_join(F.transform("pieces", clean), "")).otherwise(whole).alias(c) if c == text else F.col("row")[c].alias(c)
        for c in docs.columns])


def listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of personal data in every document and how many of each kind are certain."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    found = find(docs, train(docs))
    counts = [F.size(only(k, "strict")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
