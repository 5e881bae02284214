"""Find secrets and tell live-looking ones from examples that everybody copies.

Patterns find the certain candidates: assignments to names like password, access keys and long hex
strings. Long mixed tokens are candidates too, but most are harmless. Two things decide. A value must
look like a credential, not like a path, a word or a name in code. And it must not be widely spread:
for the hash of every candidate value, the distinct repositories and owners that hold it are counted
over the whole corpus. A value that several owners hold is an example from a manual; one that stays
with its owner looks live, in however many of the owner's repositories it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.common import read, settled, with_id
from payguard.llm.spans import PLACES, count_of, listed, matches, place

#: Kinds of spans, in the order in which results list them.
KINDS = ("assign", "access", "hex", "token")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: A token of 24 or more characters; it counts only with a capital, a small letter and a digit.
TOKEN = r"(?:(?<![A-Za-z0-9+/_-])|\G)[A-Za-z0-9+/_-]{24,}+"
#: Three numbers between letters, without a separator: names hardly have them.
SCRAMBLED = r"[0-9][A-Za-z]+[0-9]+[A-Za-z]+[0-9]"
#: Words, acronyms and numbers, of which names and paths consist. In random values of LONG characters or more they are short on average.
PIECE, SHORT_PIECE, LONG = r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+", 2.75, 16
#: A value in the hands of so many owners is an example.
EXAMPLE_OWNERS = 3


def certain(text: Column) -> Column:
    """Spans of the kinds assign, access and hex."""
    long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6
    return F.concat(matches(text, 0, ASSIGN, long_enough), matches(text, 1, ACCESS, only_if=text.contains("AKIA")), matches(text, 2, HEX))


def mixed_tokens(text: Column) -> Column:
    mixed = lambda match: match.rlike("[A-Z]") & match.rlike("[a-z]") & match.rlike("[0-9]")
    return matches(text, 3, TOKEN, mixed)


def value(span: Column) -> Column:
    """What a span keeps secret: of an assignment, the value alone."""
    return F.when(span["kind"] == 0, F.regexp_extract(span["match"], ASSIGN, 2)).otherwise(span["match"])


def credible(span: Column) -> Column:
    """Whether a span's value looks like a credential, not like a path, a word, a number or a name in code.

    Of assigned values without dots, slashes and underscores, those with a letter after a digit count, and
    any password with a digit, since people choose passwords such as a word and a number.
    """
    secret = value(span)
    random = secret.rlike(SCRAMBLED) | ((F.length(secret) >= LONG) & (F.length(secret) <= SHORT_PIECE * F.regexp_count(secret, F.lit(PIECE))))
    chosen = ~secret.rlike("[._/]") & (secret.rlike("[0-9][A-Za-z]") | (span["match"].rlike("(?i)^passw") & secret.rlike("[0-9]")))
    return (
        F.when(span["kind"] == 0, random | chosen).when(span["kind"] == 1, True)
        .when(span["kind"] == 2, secret.rlike("[a-f]") & secret.rlike("[0-9]")).otherwise(random)
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each secret (secret, repository, owner).

    Repeats fall away before any secret's rows meet, so a secret in a third of all documents costs
    each task one row. A missing repository or owner counts as one of its own.
    """
    name = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
    count = lambda column: candidates.select("secret", name(column).alias("of")).distinct().groupBy("secret").agg(F.count("of").alias(f"{column}s"))
    return count("owner").join(count("repository").withColumnRenamed("repositorys", "repositories"), "secret")


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """doc_id, base (spans of the certain kinds), added (mixed tokens that look live and overlap no base span),
    live (number of spans that look like credentials and aren't widely spread), examples (number of widely spread ones)
    and repositories (the most that hold one of the live secrets, and so need a new one; 0 without any).

    One row for each row with a doc_id; null and empty texts have no spans. Copies of a secret within an owner
    leave it live; with `example_owners` owners it is an example. Spans carry a hash of the secret, never the secret.
    """
    text = F.coalesce("text", F.lit(""))
    judgeable = lambda spans: F.transform(spans, lambda s: F.struct(place(s, value(s)).alias("place"), credible(s).alias("credible")))
    found = settled(with_id(docs, F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
                            F.xxhash64(text).alias("text_id"), judgeable(certain(text)).alias("base"), judgeable(mixed_tokens(text)).alias("tokens")))
    overlap = lambda one, other: (one["start"] < other["end"]) & (other["start"] < one["end"])
    apart = F.filter("tokens", lambda t: ~F.exists("base", lambda b: overlap(b["place"], t["place"])))
    held = found.where((F.size("base") > 0) | (F.size("tokens") > 0)).select(
        "doc_id", "text_id", "repository", "owner", F.explode(F.concat("base", apart)).alias("found"))
    held = held.select("doc_id", "text_id", "repository", "owner", F.col("found.place").alias("span"), "found.credible", F.col("found.place.value").alias("secret"))
    example = F.col("owners") >= example_owners
    live = ~example & F.col("credible") & ((F.col("span.kind") < 3) | (F.col("owners") == 1))
    judged = (
        held.join(ownership(held), "secret").select("doc_id", "text_id", "span", "repositories", example.alias("example"), live.alias("live"))
        .groupBy("doc_id", "text_id")
        .agg(
            F.collect_set(F.when(F.col("live") & (F.col("span.kind") == 3), F.col("span"))).alias("added"),
            F.count_if("live").alias("live"),
            F.count_if("example").alias("examples"),
            F.max(F.when(F.col("live"), F.col("repositories"))).alias("repositories"),
        )
    )
    none = F.array().cast(PLACES)
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return found.join(judged, ["doc_id", "text_id"], "left").select(
        "doc_id", F.col("base.place").alias("base"), F.coalesce("added", none).alias("added"), count("live"), count("examples"), count("repositories"))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document, a document being a repository and its source the owner."""
    return find_secrets(read(spark, tables, "documents")).select(
        "doc_id", count_of(F.col("base"), 0).alias("n_assign"), count_of(F.col("base"), 1).alias("n_access"), count_of(F.col("base"), 2).alias("n_hex"),
        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"), listed(F.concat("base", "added"), KINDS).alias("spans"), "live", "examples", "repositories")
