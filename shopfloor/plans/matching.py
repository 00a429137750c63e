"""Finding the catalog product that a loosely written item name means.

Names are compared by their trigrams. Most items are named exactly like a
product, so names with equal trigrams meet in a plain join first. Only the
others are searched for: two names can only be similar enough if they share a
trigram among the rarest of each, so candidates are joined on those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.session import store_once

WORD = r"([\p{L}\p{M}\p{Nd}]+)"
MIN_TENTHS = 3  # least similarity, in tenths


def trigrams(name: Column) -> Column:
    """The sorted distinct trigrams of a name's words, each word led by two spaces and followed by one."""
    def pieces(word: Column) -> Column:
        padded = F.concat(F.lit("  "), word, F.lit(" "))
        return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substring(padded, i, F.lit(3)))

    words = F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(WORD), 1))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(words, pieces))))


def _rare_trigrams(sets: DataFrame, key: str, counts: DataFrame) -> DataFrame:
    """Each set with those of its trigrams of which a similar set must share one, a row for each."""
    ranked = sets.select(key, F.explode("grams").alias("gram")).join(counts, "gram", "left") \
        .groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.coalesce("products", F.lit(0)).alias("products"), "gram"))).alias("ranked"))
    size = F.size("ranked")
    keep = size - F.ceil(size * MIN_TENTHS / 10).cast("int") + 1
    return ranked.select(key, F.explode(F.slice("ranked", F.lit(1), keep)).alias("rare")).select(key, "rare.gram")


def match_names(names: DataFrame, products: DataFrame) -> DataFrame:
    """For each distinct ``name`` with a similar product, the most similar ``product_id`` and the ``similarity``.

    Similarity is the share of trigrams that both names have among those that
    either has. Of equally similar products the lowest product_id is taken.
    """
    wanted = store_once(names.select("name").distinct().withColumn("grams", trigrams(F.col("name"))).where("size(grams) > 0"), "item-names")
    catalog = store_once(products.select("product_id", trigrams(F.col("name_en")).alias("grams")).where("size(grams) > 0")
                         .groupBy("grams").agg(F.min("product_id").alias("product_id")), "catalog-names")
    same = wanted.join(catalog, "grams").select("name", "product_id", F.lit(1.0).alias("similarity"))
    others = store_once(wanted.join(catalog, "grams", "left_anti").groupBy("grams").agg(F.collect_list("name").alias("names"))
                        .withColumn("set_id", F.monotonically_increasing_id()), "unmatched-names")

    counts = catalog.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("products"))
    asked = store_once(_rare_trigrams(others, "set_id", counts), "item-trigrams")
    offered = store_once(_rare_trigrams(catalog, "product_id", counts), "catalog-trigrams")
    pairs = asked.join(offered, "gram").select("set_id", "product_id").distinct()
    both = pairs.join(others.select("set_id", "grams"), "set_id") \
        .join(catalog.select("product_id", F.col("grams").alias("theirs")), "product_id")
    shared = F.size(F.array_intersect("grams", "theirs"))
    either = F.size("grams") + F.size("theirs") - F.col("shared")
    close = both.withColumn("shared", shared).withColumn("either", either).where(F.col("shared") * 10 >= F.col("either") * MIN_TENTHS)
    best = close.groupBy("set_id").agg(F.max(F.struct(
        (F.col("shared") / F.col("either")).alias("similarity"), (-F.col("product_id")).alias("order"))).alias("best"))
    found = others.select("set_id", F.explode("names").alias("name")).join(best, "set_id") \
        .select("name", (-F.col("best.order")).alias("product_id"), "best.similarity")
    return same.unionByName(found)


def match_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each requested item with the product it means, or NULL if none is similar enough."""
    matches = store_once(match_names(items, products), "matched-names")
    return items.select("request_id", "item_index", "name").join(matches, "name", "left") \
        .select("request_id", "item_index", "name", "product_id", "similarity")
