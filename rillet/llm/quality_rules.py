"""Text quality rules kept as a ledger of failure bits.

Every document is measured once and every rule is judged once.  The ledger
stores the measurements and one bit per failed rule, so a new policy, or the
question what a rule is worth, needs no second look at the texts: a policy is
a mask over the bits.  All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name and failing condition of each rule.  The place in this tuple is the rule's bit: append, never reorder.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    ("capitals", "10 * n_capitals > 3 * word_chars"),
    ("exclamations", "10 * n_exclamations > n_words"),
)

# The rules that each version of the policy applies.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines"),
    3: ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals", "exclamations"),
}

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations"
)
BLANKS = " \t\n\x0b\f\r"
WINDOW = 5


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _shifted(values: Column, by: int) -> Column:
    """The array without its first ``by`` items."""
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def _window_hashes(words: Column) -> Column:
    """A hash per run of five words, joined from runs of one, two and four."""

    def joined(left: Column, right: Column, by: int) -> Column:
        return F.zip_with(left, _shifted(right, by), lambda a, b: F.xxhash64(a, b))

    def of_five(one: Column) -> Column:
        return _let(joined(one, one, 1), lambda two: _let(joined(two, two, 2), lambda four: joined(four, one, 4)))

    whole = _let(F.transform(words, lambda w: F.xxhash64(w)), of_five)
    return F.slice(whole, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))  # runs past the end are no windows


def _repeated_words(words: Column, hashes: Column) -> Column:
    """Number of words inside windows that occur twice or more.

    Windows of equal hash are neighbours once sorted, and count only if their
    words are equal too.
    """

    def twins(a: Column, b: Column) -> Column:
        alike = F.slice(words, a["at"] + 1, WINDOW) == F.slice(words, b["at"] + 1, WINDOW)
        return F.when((a["hash"] == b["hash"]) & alike, F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))

    def places(ordered: Column) -> Column:
        others = _shifted(ordered, 1)
        return F.sort_array(F.array_distinct(F.flatten(F.zip_with(F.slice(ordered, 1, F.size(others)), others, twins))))

    def add(sofar: Column, at: Column) -> Column:
        fresh = WINDOW - F.greatest(sofar["end"] - at, F.lit(0))
        return F.struct((sofar["n"] + fresh).alias("n"), (at + WINDOW).alias("end"))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(_let(ordered, places), start, add, lambda x: x["n"])
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0).cast("bigint")


def measure(docs: DataFrame) -> DataFrame:
    """The measurements of every document: (doc_id, *MEASUREMENTS).

    Words are runs of characters other than ASCII white space; a null text has
    none.  ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in windows of five words that the text holds
    twice or more.  Repeated rows are measured each; other columns of ``docs``
    are left behind, so their names do not matter.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bare = F.btrim("text", F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{BLANKS}]+"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{BLANKS}]"))
    split = texts.select("doc_id", "text", words.alias("words"), lines.alias("lines"))

    split = split.select("*", _window_hashes(F.col("words")).alias("windows"))
    return split.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("windows")).alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.regexp_count("text", F.lit("[!]")).cast("bigint").alias("n_exclamations"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failures``, a bigint with one bit per failed rule."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0) for i, (_, condition) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).select("*", failures.cast("bigint").alias("failures"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = {name: i for i, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in set(rules))


def passes(version: int) -> Column:
    """Whether a ledger row fails no rule of a policy version."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version])).cast("bigint")) == 0


def ablations(judged: DataFrame, versions: tuple[int, ...] = tuple(POLICIES)) -> DataFrame:
    """What each rule of each policy is worth: (version, rule, n_failed, n_dropped, n_dropped_without).

    ``n_failed`` documents fail the rule, ``n_dropped`` fail the policy, and
    ``n_dropped_without`` would still fail it without the rule.  The ledger is
    first counted per distinct ``failures``, of which there are at most two to
    the number of rules, so the texts and the size of the ledger cost nothing
    more.  An empty ledger gives zeros.
    """
    spark = judged.sparkSession
    terms = [(v, r, mask(POLICIES[v]), mask((r,))) for v in versions for r in POLICIES[v]]
    terms = spark.createDataFrame(terms, "version int, rule string, policy bigint, bit bigint")
    counts = judged.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))

    def total(bits: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(f"failures & ({bits}) != 0"), F.col("n"))), F.lit(0))

    joined = terms.join(counts, F.expr("failures & policy != 0"), "left")
    return joined.groupBy("version", "rule").agg(
        total("bit").alias("n_failed"), total("policy").alias("n_dropped"), total("policy & ~bit").alias("n_dropped_without")
    )
