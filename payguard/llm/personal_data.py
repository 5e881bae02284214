"""Find personal data by pattern, and further identifiers by the words that stand before it.

E-mail and IP addresses, card and phone numbers are the seeds. The word before a seed ("mobile:") is a
lexical pattern; patterns and the identifiers they introduce form a graph. A pattern scores by the share
of its occurrences in the corpus that introduce personal data, an identifier by its best pattern, and the
two scores are computed in turn until they settle. Identifiers that no pattern of the first kind knows,
such as customer numbers, are found once a pattern that introduces enough personal data introduces them;
what is found with confidence then counts as personal data for further patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.common import broadcast_if_small, read, settled, with_id, words
from payguard.llm.spans import PLACES, count_of, listed, matches, place

#: Kinds of spans, in the order in which results list them.
KINDS = ("email", "ip", "card", "phone", "context")
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What may be an identifier if a pattern introduces it: a token with four digits or more.
IDENTIFIER = r"(?<![A-Za-z0-9._+-])(?=[A-Za-z._+-]{0,12}[0-9])[A-Za-z0-9._+-]{5,40}+(?![A-Za-z0-9._+-])"
#: Distinct seeds or confidently found identifiers that a pattern needs, and the score from which an identifier counts.
SEEDS, CONFIDENT = 3, 0.5
#: Scores have settled when none rises by more.
SETTLED = 1e-9


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(number, F.length(number) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def certain(text: Column) -> Column:
    """Spans of the kinds email, ip, card and phone."""
    is_card = lambda match: F.length(digits(match)).between(13, 19) & passes_luhn(digits(match))
    return F.concat(
        matches(text, 0, EMAIL, only_if=text.contains("@")),
        matches(text, 1, IP, lambda match: match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        matches(text, 2, CARD, is_card, only_if=text.rlike(r"(?:[0-9][\x20-]?){13}")),
        matches(text, 3, PHONE, lambda match: F.length(digits(match)).between(9, 15), only_if=text.rlike(r"\+[0-9]")),
    )


def before(text: Column, span: Column) -> Column:
    """The word that ends before a span, in lower case; null at the start of a text."""
    lead = F.substr(text, F.greatest(span["start"] - 60, F.lit(0)) + 1, F.least(span["start"], F.lit(60)))
    return F.nullif(F.regexp_extract(F.lower(lead), r"([^\x20\x09-\x0D]{1,50})[\x20\x09-\x0D]*$", 1), F.lit(""))


def scored_identifiers(uses: DataFrame, occurrences: DataFrame, seeds: int = SEEDS, confident: float = CONFIDENT) -> DataFrame:
    """value and score of every identifier that isn't a seed.

    uses (pattern, value, seed) has a row for each identifier in a text, occurrences (pattern, total) the
    number of times each pattern's word occurs. Repeats are summed before the graph is joined, so a
    frequent value or pattern is one row a task.

    Scores only rise, to the smallest ones that agree with each other. The identifiers whose best pattern is
    the one at hand score as it does, so its trust t solves total * t = given + own * t at once, where given
    comes from the seeds and from better patterns. Hence the rounds follow the chains from pattern to
    pattern, however small the share of seeds.
    """
    edges = settled(uses.where(F.col("pattern").isNotNull()).groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("seed").alias("seed")).join(occurrences, "pattern"))
    values = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    patterns = edges.select("pattern", F.lit(0.0).alias("trust")).distinct()
    better = F.col("seed") | (F.col("score") > F.col("trust"))
    rest = F.col("total") - F.col("own")
    trust = F.when((F.col("members") < seeds) | (F.col("given") == 0), 0.0).when(F.col("given") >= rest, 1.0).otherwise(F.col("given") / rest)
    rising = True
    while rising:
        patterns = settled(
            edges.join(values, "value").join(patterns, "pattern").groupBy("pattern").agg(
                F.max("trust").alias("last"), F.max("total").alias("total"), F.count_if(F.col("score") >= confident).alias("members"),
                F.sum(F.when(better, F.col("n") * F.col("score")).otherwise(0.0)).alias("given"), F.sum(F.when(better, 0).otherwise(F.col("n"))).alias("own"))
            .select("pattern", "last", F.greatest("last", trust).alias("trust")))
        rising = not patterns.where(F.col("trust") > F.col("last") + SETTLED).isEmpty()
        patterns = patterns.select("pattern", "trust")
        values = settled(edges.join(patterns, "pattern").groupBy("value").agg(F.when(F.max("seed"), 1.0).otherwise(F.max("trust")).alias("score")))
    return values.join(edges.where("seed").select("value").distinct(), "value", "left_anti")


def find_personal_data(docs: DataFrame, seeds: int = SEEDS, confident: float = CONFIDENT) -> DataFrame:
    """doc_id, base (spans found by pattern) and added (spans of identifiers found by context).

    One row for each row with a doc_id; null and empty texts have no spans. Spans carry a hash of the data, never the data.
    """
    text = F.coalesce("text", F.lit(""))
    texts = with_id(docs, F.xxhash64(text).alias("text_id"), text.alias("text"))
    found = texts.withColumn("base", certain(F.col("text"))).withColumn(
        "others", F.filter(matches(F.col("text"), 4, IDENTIFIER, lambda match: F.length(digits(match)) >= 4, only_if=F.col("text").rlike("[0-9]")),
                           lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))))
    uses = F.transform(F.concat("base", "others"), lambda s: F.struct(place(s, s["match"]).alias("span"), before(F.col("text"), s).alias("pattern")))
    base = F.transform("base", lambda s: place(s, s["match"]))
    found = settled(found.select("doc_id", "text_id", base.alias("base"), uses.alias("uses")))
    each = found.select("doc_id", "text_id", F.explode("uses").alias("use")).select(
        "doc_id", "text_id", "use.span", "use.pattern", "use.span.value", (F.col("use.span.kind") < 4).alias("seed"))
    able = each.select("pattern", "value").distinct().groupBy("pattern").count().where(F.col("count") >= seeds)
    patterns = broadcast_if_small(settled(able.select("pattern")))
    total = (
        docs.select(F.explode(words(F.col("text"))).alias("pattern"))
        .join(patterns, "pattern").groupBy("pattern").agg(F.count("*").alias("total"))
    )
    known = broadcast_if_small(scored_identifiers(each, total, seeds, confident).where(F.col("score") >= confident).select("value"))
    added = each.where(~F.col("seed")).join(known, "value").groupBy("doc_id", "text_id").agg(F.collect_set("span").alias("added"))
    return found.join(added, ["doc_id", "text_id"], "left").select("doc_id", "base", F.coalesce("added", F.array().cast(PLACES)).alias("added"))


def personal_data_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    base = F.col("base")
    return find_personal_data(read(spark, tables, "documents")).select(
        "doc_id", *(count_of(base, i).alias(f"n_{KINDS[i]}") for i in range(4)), F.sha2(listed(base, KINDS, by_kind=True), 256).alias("base_sha256"),
        listed(F.concat(base, "added"), KINDS, by_kind=True).alias("spans"), F.size("added").alias("n_context"))
