"""Companies whose names differ by no more than a typing error.

Names are not compared with each other one by one.  Two short names within two edits become
the same string when at most two characters are left out of each, so names meet on such
strings.  Two long ones keep at least two of four parts unchanged, each moved by two
characters at most, and meet on these.  A common ending such as "Holdings Ltd" alone brings
no names together.  Each pair that meets is then checked exactly.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
_SHORT = 32  # names up to this length meet on shortened forms, names over _SHORT - EDITS on their parts
_PARTS = 2 * EDITS


def plain_name(name: str | Column) -> Column:
    """The name without outer spaces, with single spaces inside, and A to Z as a to z."""
    spaced = F.regexp_replace(F.trim(name), " +", " ")
    return F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _one_left_out(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _shortened(name: Column) -> Column:
    """Keys of the name and its forms with one or two characters left out."""
    once = F.array_distinct(_one_left_out(name))
    forms = F.concat(F.array(name), once, F.flatten(F.transform(once, _one_left_out)))
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))


def _kept_parts(name: Column, moved: bool) -> Column:
    """Keys of each two parts of the name, or of those that a name at most two characters shorter may share with it."""
    ways = [(i, j, less, a, b) for (i, j), less, a, b in product(
        combinations(range(_PARTS), 2), range(EDITS + 1), range(-EDITS, EDITS + 1), range(-EDITS, EDITS + 1))
        if abs(a) + abs(b - a) + abs(less - b) <= EDITS and (moved or less == a == b == 0)]

    def key(way: Column) -> Column:
        size = F.length(name) - way["less"]

        def part(number: Column, shift: Column) -> Column:
            start, end = (F.floor(size * n / _PARTS).cast("int") for n in (number, number + 1))
            return F.substring(name, start + shift + 1, end - start)

        return F.xxhash64(size, way["i"], way["j"], part(way["i"], way["a"]), part(way["j"], way["b"]))

    return F.array_distinct(F.transform(F.array(*(F.struct(
        *(F.lit(value).alias(field) for field, value in zip(("i", "j", "less", "a", "b"), way))) for way in ways)), key))


def similar_names(names: DataFrame, name: str = "name") -> DataFrame:
    """Pairs of different names within two edits: name_a, the lesser in code point order, name_b and edits.

    An edit inserts, removes or replaces one character.  NULL names are left out and
    repeated ones count once.
    """
    text = F.col("text")
    different = names.select(F.col(name).alias("text")).where(text.isNotNull()).distinct()
    short, long = different.where(F.length(text) <= _SHORT), different.where(F.length(text) > _SHORT - EDITS)

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        both = left.withColumnRenamed("text", "left").join(right.withColumnRenamed("text", "right"), "key")
        return (both.where("left != right").select(F.least("left", "right").alias("name_a"), F.greatest("left", "right").alias("name_b"))
                .withColumn("edits", F.levenshtein("name_a", "name_b", EDITS)).where("edits >= 0"))

    forms = short.select("text", F.explode(_shortened(text)).alias("key"))
    still, moved = (long.select("text", F.explode(_kept_parts(text, m)).alias("key")) for m in (False, True))
    return meet(forms, forms).union(meet(still, moved)).distinct()


def duplicate_companies(companies: DataFrame) -> DataFrame:
    """Pairs of company ids whose names, compared without case and surplus spaces, are within two edits.

    ``companies`` has one row per company_id with its company_name.  Returns company_id_a,
    which comes before company_id_b, name_a and name_b as given, and edits.  Companies
    without a name are left out.  Every pair is listed, also among many companies of one name.
    """
    named = (companies.select("company_id", F.col("company_name").alias("name"), plain_name("company_name").alias("plain"))
             .where("plain != ''"))
    one, other = (named.select(F.struct("company_id", "name").alias(side), F.col("plain").alias(f"name_{side}")) for side in "ab")
    same = one.join(other, F.col("name_a") == F.col("name_b")).where("a.company_id < b.company_id").withColumn("edits", F.lit(0))
    near = similar_names(named, "plain").join(one, "name_a").join(other, "name_b")
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return same.select("a", "b", "edits").union(near.select("a", "b", "edits")).select(
        first["company_id"].alias("company_id_a"), second["company_id"].alias("company_id_b"),
        first["name"].alias("name_a"), second["name"].alias("name_b"), "edits")
