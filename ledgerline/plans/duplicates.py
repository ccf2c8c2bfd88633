"""Customers who may have been entered twice under nearly the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import trim_edges
from ..operators import join_splitting_hot_keys, top_n_per_group
from ..session import scratch_path
from ..sources import read_table, write_and_reload

CUSTOMER_DUPLICATES_SQL = r"""
WITH c AS (SELECT c_custkey, c_nationkey, lower(trim(regexp_replace(c_name, '\s+', ' ', 'g'))) AS name FROM raw_customers)
SELECT a.c_custkey, count(*) AS n_alike, count(*) FILTER (a.c_nationkey = b.c_nationkey) AS n_same_nation,
       min(b.c_custkey) AS first_alike
FROM c a JOIN c b ON a.c_custkey <> b.c_custkey AND abs(length(a.name) - length(b.name)) < 2
                 AND a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) < 2
GROUP BY 1
"""


def plain_name(name: Column) -> Column:
    """``name`` in lower case, with single spaces inside and none at its ends."""
    return F.lower(F.regexp_replace(trim_edges(name), r"(?U)\s+", " "))


def alike_names(names: DataFrame) -> DataFrame:
    """Ordered pairs (``name``, ``other``) of different names, given once each in column
    ``name``, of which one becomes the other by changing, adding or leaving out one
    character.  Both orders of a pair come.

    Every name is listed whole and without each of its characters in turn.  Two names
    that differ in one character are equal without it; a name with one character more,
    once that is left out, equals the other name.  Both are equal joins.  In a run of
    equal characters only the first is left out for the second kind, so no pair comes twice.

    The long list is shuffled once, by a hash of what is left of the name.  Only entries
    that share their hash with another name are stored and joined.
    """
    name, at = F.col("name"), F.col("at")
    letter = F.substring(name, at, F.lit(1))
    rest = F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.char_length("name")))
    listed = names.select("name", F.explode(F.sequence(F.lit(0), F.char_length("name"))).alias("at")).select(
        "name", "at", F.xxhash64(F.when(at == 0, name).otherwise(rest)).alias("hash"))
    same_hash = Window.partitionBy("hash")
    shared = write_and_reload(
        names.sparkSession, listed.select("name", "at", F.min("name").over(same_hash).alias("least"),
                                          F.max("name").over(same_hash).alias("most"))
        .where("least != most").select("name", "at"), scratch_path(names.sparkSession, "shared_names"))

    short = shared.where("at > 0").select(
        "name", "at", rest.alias("rest"),
        ((at == 1) | (letter != F.substring(name, at - 1, F.lit(1)))).alias("first_of_run"))
    other = short.select("at", "rest", F.col("name").alias("other"))
    changed = short.join(other.hint("merge"), ["at", "rest"]).where("name != other").select("name", "other")
    longer = (short.where("first_of_run").select(F.col("name").alias("other"), F.col("rest").alias("name"))
              .join(shared.where("at = 0").select("name").hint("merge"), "name").select("name", "other"))
    return changed.unionByName(longer).unionByName(
        longer.select(F.col("other").alias("name"), F.col("name").alias("other")))


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers whose plain name is equal or alike to another customer's: how many others,
    how many of them in the same nation, and the least key among them.

    Customers are counted per name and nation first; only different names are compared,
    so a name that very many customers share costs no more than a rare one.
    """
    spark = customers.sparkSession
    named = write_and_reload(
        spark, customers.select("c_custkey", "c_nationkey", plain_name(F.col("c_name")).alias("name"))
        .where("name != ''"), scratch_path(spark, "plain_names"))
    per_nation = named.groupBy("name", "c_nationkey").agg(F.count(F.lit(1)).alias("n"))
    least = top_n_per_group(named.select("name", "c_custkey"), ["name"], [F.col("c_custkey")], 2)
    least = least.groupBy("name").agg(F.min("c_custkey").alias("first"),
                                      F.max(F.when(F.col("rank") == 2, F.col("c_custkey"))).alias("second"))
    names = write_and_reload(
        spark, per_nation.groupBy("name").agg(
            F.sum("n").alias("n"), F.map_from_entries(F.collect_list(
                F.when(F.col("c_nationkey").isNotNull(), F.struct("c_nationkey", "n")))).alias("nations"))
        .join(least, "name"), scratch_path(spark, "names"))

    other = names.select(F.col("name").alias("other"), "n", "nations", "first")
    near = alike_names(names.select("name")).join(other, "other")
    totals = near.groupBy("name").agg(F.sum("n").alias("n_near"), F.min("first").alias("first_near"))
    nations = (near.select("name", F.explode("nations").alias("c_nationkey", "n"))
               .groupBy("name", "c_nationkey").agg(F.sum("n").alias("n"))
               .groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("c_nationkey", "n")))
                                    .alias("nations_near")))
    summary = (names.join(totals, "name", "left").join(nations, "name", "left")
               .where("n > 1 OR n_near IS NOT NULL"))

    def in_nation(counts: str) -> Column:
        return F.coalesce(F.element_at(counts, F.col("c_nationkey")), F.lit(0))

    same_name = F.when(F.col("c_custkey") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return join_splitting_hot_keys(named, summary, "name").select(
        "c_custkey", (F.col("n") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_alike"),
        F.when(F.col("c_nationkey").isNull(), 0)
        .otherwise(in_nation("nations") - 1 + in_nation("nations_near")).cast("bigint").alias("n_same_nation"),
        F.least(same_name, "first_near").alias("first_alike"))


def customer_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with nearly the same name as another, as the list to review for merging."""
    return find_duplicate_customers(read_table(spark, tables_dir, "raw_customers"))
