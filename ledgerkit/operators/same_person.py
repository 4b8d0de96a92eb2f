"""Customers registered under several ids: the same age and nearly the same name.

Names may differ by one edit for every ten characters of the longer one.  If a name is cut into one part
more than the edits allowed, at least one part stands unchanged in any name that close, and only a few
places away.  So names meet in a join on (age, cut, part), and only names that share a part are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.versions import latest_by
from ledgerkit.schemas import CUSTOMER_LOAD_ORDER
from ledgerkit.session import stored

#: Characters of the longer name for each edit allowed.
CHARACTERS_PER_EDIT = 10
#: Names of up to so many characters are compared where their parts meet, so the shuffles carry no pairs that differ more.
SHORT_NAME = 30


def plain_name(name: str | F.Column) -> F.Column:
    """Lower case, with single spaces for all white space (no-break spaces too) and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


# Names of `longer` characters allow `edits` edits, and names within reach have longer - edits characters at least.
# So many characters of both, rounded down so that names of similar lengths are cut alike, make edits + 1 parts:
# the first half of the parts counts from the start of the name, the other half from its end.
_EDITS = f"longer div {CHARACTERS_PER_EDIT}"
_CUT = f"struct({_EDITS} as edits, (longer - {_EDITS}) div (({_EDITS} + 1) div 2) * (({_EDITS} + 1) div 2) as cut)"
_BEGIN = "(cut * p div (edits + 1) + if(2 * p <= edits, 0, length(name) - cut))"
_LENGTH = "(cut * (p + 1) div (edits + 1) - cut * p div (edits + 1))"
# Some unchanged part p has at most p edits before it and edits - p after it, and each edit moves it by one place at most.
_AWAY = "least(p, edits - p)"


def _keys(cut: DataFrame, start: str, prefix: str = "") -> DataFrame:
    """(key, name_id, short_name): a number for the part of a name that begins at ``start``; equal parts have equal keys."""
    part = f"substring(name, int({start} + 1), int({_LENGTH}))"
    return cut.select(F.expr(f"xxhash64(age, edits, cut, p, {part})").alias("key"), F.col("name_id").alias(f"{prefix}name_id"),
                      F.when(F.length("name") <= SHORT_NAME, F.col("name")).alias(f"{prefix}short_name"))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of different names of one age within the edits allowed: name_id, other_name_id, edits.

    ``names`` has one row per distinct (age, name), with a ``name_id``.  A name of n characters gives about
    (n / 10) ** 2 / 2 parts to look for: two to five for usual names, some five hundred for 300 characters.
    """
    longest = f"length(name) * {CHARACTERS_PER_EDIT} div {CHARACTERS_PER_EDIT - 1}"
    part = F.explode(F.expr("sequence(0L, edits)"))
    # Names under CHARACTERS_PER_EDIT characters allow no edit.
    shorter = (names.where(f"{longest} >= {CHARACTERS_PER_EDIT}")
               .withColumn("longer", F.expr(f"sequence(greatest(length(name), {CHARACTERS_PER_EDIT}), int({longest}))"))
               .select("*", F.expr(f"inline(array_distinct(transform(longer, longer -> {_CUT})))")).withColumn("p", part))
    longer = (names.withColumn("longer", F.length("name")).where(F.col("longer") >= CHARACTERS_PER_EDIT)
              .select("*", F.expr(f"inline(array({_CUT}))")).withColumn("p", part)
              .withColumn("start", F.explode(F.expr(f"sequence({_BEGIN} - {_AWAY}, {_BEGIN} + {_AWAY})"))))
    # Spark judges tables by their files, before names are cut into parts, so it would broadcast far too many of them.
    allowed_here = f"greatest(length(short_name), length(other_short_name)) div {CHARACTERS_PER_EDIT}"
    met = (_keys(shorter, _BEGIN).join(_keys(longer, "start", "other_").hint("merge"), "key")
           .where("name_id <> other_name_id")
           .where("short_name is null or other_short_name is null"
                  f" or levenshtein(short_name, other_short_name, int({allowed_here})) >= 0")  # -1: more edits than allowed
           .select(F.least("name_id", "other_name_id").alias("name_id"), F.greatest("name_id", "other_name_id").alias("other_name_id"))
           .distinct())
    first, second = names.select("name_id", "name"), names.select(F.col("name_id").alias("other_name_id"), F.col("name").alias("other_name"))
    allowed = F.floor(F.greatest(F.length("name"), F.length("other_name")) / CHARACTERS_PER_EDIT)
    return (met.join(first.hint("merge"), "name_id").join(second.hint("merge"), "other_name_id")
            .select("name_id", "other_name_id", F.levenshtein("name", "other_name").alias("edits"), allowed.alias("allowed"))
            .where("edits <= allowed").drop("allowed"))


def same_person_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customer ids with equal age and nearly equal names: cust_id (the smaller), other_id, edits.

    A customer's last row in load order counts.  Customers without an age or a name take no part.  Equal
    names are compared once, whatever the number of customers that bear them.
    """
    last = latest_by(customers.select("cust_id", "name", "age", *CUSTOMER_LOAD_ORDER), ["cust_id"], CUSTOMER_LOAD_ORDER)
    people = (last.select("cust_id", "age", plain_name("name").alias("name"))
              .where(F.col("age").isNotNull() & (F.col("name") != "")))
    people = stored(people, "people")
    # The smallest customer id of a name is its number.
    names = stored(people.groupBy("age", "name").agg(F.min("cust_id").alias("name_id")), "names")
    bearers = stored(people.join(names.hint("merge"), ["age", "name"]).select("name_id", "cust_id"), "bearers")
    others = bearers.select(F.col("name_id").alias("other_name_id"), F.col("cust_id").alias("other_id"))
    equal = (bearers.join(others.hint("merge"), F.col("name_id") == F.col("other_name_id")).where("cust_id < other_id")
             .select("cust_id", "other_id", F.lit(0).alias("edits")))
    close = close_names(names).join(bearers.hint("merge"), "name_id").join(others.hint("merge"), "other_name_id").select(
        F.least("cust_id", "other_id").alias("cust_id"), F.greatest("cust_id", "other_id").alias("other_id"), "edits")
    return equal.unionByName(close)
