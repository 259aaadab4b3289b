"""Groups of spelling variants: words one inserted, deleted or replaced letter apart.

Two words that differ by one edit share a rare letter pair.  The three rarest
pairs of a word are its prefix; two of them that do not overlap are its
pivots.  One edit can spoil only one pivot, so of two near words, the one whose
prefix ends first keeps a pivot that lies in the other's prefix.

The edit lies on one side of such a pivot, so the other side is the same in both
words, and the edited side is the same once one letter is left out.  The index
therefore holds each pair together with its place, which one whole side fixes,
and with the rest of the word less one letter.  A list then holds no more words
than there are letters to put back, however many words share a pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "A-Za-zÀ-ÿ"
PREFIX = 3  # pairs that hold two which do not overlap


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in every text, A-Z in lower case: (doc_id, run).  Null texts have none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]+"), F.lit(0))
    ascii_only = F.octet_length("run") == F.length("run")
    lower = F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", upper, upper.lower()))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower.alias("run"))


def _pairs(words: DataFrame) -> DataFrame:
    """Every letter pair of every word: (word, pair, at), places from 1."""
    starts = F.sequence(F.lit(1), F.length("word") - 1)
    return words.select("word", F.explode(starts).alias("at")).select("word", F.substring("word", F.col("at"), F.lit(2)).alias("pair"), "at")


def _pivots(prefix: Column) -> Column:
    """Two pairs of the prefix that do not overlap, with the fewest words in their lists together.

    Dynamic programming from left to right: ``one`` is the cheapest single pair
    that ends before the current one, ``two`` the cheapest two so far.  Prefix
    entries are structs (at, pair, n) in order of place.
    """
    start = F.from_json(
        F.lit("{}"),
        "one struct<cost:bigint,at:int>, before struct<cost:bigint,at:int>, last int, two struct<cost:bigint,a:int,b:int>",
    )

    def step(held: Column, x: Column) -> Column:
        apart = x["at"] > F.coalesce(held["last"], F.lit(-1)) + 1
        free = F.when(apart, held["one"]).otherwise(held["before"])
        both = F.struct((free["cost"] + x["n"]).alias("cost"), free["at"].alias("a"), x["at"].alias("b"))
        own = F.struct(x["n"].alias("cost"), x["at"].alias("at"))
        return F.struct(
            F.least(held["one"], own).alias("one"),
            held["one"].alias("before"),
            x["at"].alias("last"),
            F.least(held["two"], F.when(free.isNotNull(), both)).alias("two"),
        )

    return F.aggregate(prefix, start, step, lambda held: F.array(held["two"]["a"], held["two"]["b"]))


def _keys(side: str, at: Column) -> Column:
    """Keys of the pair at ``at`` when the edit is on the given side of it.

    One key for the word as it is and one for every letter left out there.
    """
    word, size = F.col("word"), F.length("word")
    first, last = (F.lit(1), at - 1) if side == "before" else (at + 2, size)
    left_out = F.concat(F.array(F.lit(0)), F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>")))
    pair_from_edge = (size - at) if side == "before" else at
    whole = F.xxhash64(F.lit(side), pair_from_edge, word)

    def without(i: Column) -> Column:
        return F.xxhash64(F.lit(side), pair_from_edge, F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, size)))

    return F.transform(left_out, lambda i: F.when(i == 0, whole).otherwise(without(i)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that are one edit apart: (word, near), both ways round.

    Words have four letters or more, of those that ``letter_runs`` finds.
    """
    pairs = _pairs(words)
    lists = F.broadcast(pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")))  # 8,100 rows at most: pairs of 90 letters
    entry = F.struct("n", "pair", "at")
    ranked = pairs.join(lists, "pair").groupBy("word").agg(F.sort_array(F.collect_list(entry)).alias("ranked"))
    last = F.struct(F.col("ranked")[PREFIX - 1]["n"].alias("n"), F.col("ranked")[PREFIX - 1]["pair"].alias("pair"))
    ranked = ranked.select("word", "ranked", last.alias("last"))
    prefix = F.filter("ranked", lambda x: F.struct(x["n"], x["pair"]) <= F.col("last"))
    by_place = F.sort_array(F.transform(F.slice("ranked", 1, PREFIX), lambda x: F.struct(x["at"], x["pair"], x["n"])))
    ranked = ranked.select("word", prefix.alias("prefix"), _pivots(by_place).alias("pivots")).checkpoint()

    posted = F.flatten(F.transform("prefix", lambda x: F.concat(_keys("before", x["at"]), _keys("after", x["at"]))))
    asked = F.concat(_keys("after", F.col("pivots")[0]), _keys("before", F.col("pivots")[1]))
    posted = ranked.select(F.explode(posted).alias("key"), F.col("word").alias("near"))
    asked = ranked.select(F.explode(asked).alias("key"), "word")
    one_apart = (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    found = asked.join(posted, "key").where(one_apart).select("word", "near")
    return found.union(found.select("near", "word")).distinct()


def spelling_variants(runs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of every word, by its more frequent near words: (word, form, root, n, n_near, form_n).

    ``runs`` has one row per occurrence in column ``run``; nulls and other
    columns do not count.  Words are the distinct runs of at least
    ``least_length`` letters (four or more) that occur ``least_count`` times.
    ``form`` is the near word that occurs most often, the first in code-point
    order among equals, if it is ``ratio`` times as frequent as the word, else
    null.  ``root`` follows the forms to the last one and is the word itself
    where there is none.  An empty table gives no words.
    """
    if least_length < 4 or ratio < 2:
        raise ValueError("words need four letters or more, and forms must be more frequent than their variants")
    words = runs.where(F.length("run") >= least_length).groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    words = words.where(F.col("n") >= least_count).checkpoint()

    usual = F.min(F.struct((-F.col("n")).alias("minus_n"), F.col("near").alias("form")))
    near = near_words(words).join(words.withColumnRenamed("word", "near"), "near")
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), usual.alias("usual"))
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), (-F.col("usual.minus_n")).alias("form_n"), "usual.form"
    )
    known = F.col("form_n") >= ratio * F.col("n")
    judged = judged.select("word", "n", "n_near", F.when(known, F.col("form_n")).alias("form_n"), F.when(known, F.col("form")).alias("form"))
    judged = judged.checkpoint()

    # Forms are ever more frequent, so chains end, and each join doubles the steps taken.
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    further = True
    while further:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        further = not roots.where("next is not null").isEmpty()
        roots = roots.drop("next")
    root = F.coalesce("root", "word").alias("root")
    return judged.join(roots, "word", "left").select("word", "form", root, "n", "n_near", "form_n")
