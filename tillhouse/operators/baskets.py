"""Frequent itemset mining. A basket is a row whose ``items`` column holds its sorted, distinct item codes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import count_cooccurrences
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import materialize

# Maximum number of frequent items sent to tasks, either for dictionary encoding or for pre-filtering baskets.
MAX_LISTED_ITEMS = 20_000


def count_items(baskets: DataFrame) -> DataFrame:
    """Return each ``item`` and the number of ``baskets`` that contain it."""
    return (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("baskets"))
    )


def get_most_frequent_items(item_counts: DataFrame) -> list[str]:
    """Return up to ``MAX_LISTED_ITEMS`` items from the output of ``count_items``, most frequent first."""
    return [
        row.item
        for row in item_counts.orderBy(F.desc("baskets"), "item").take(MAX_LISTED_ITEMS)
    ]


def find_frequent_itemsets(baskets: DataFrame, at_least: int) -> DataFrame:
    """Return every sorted ``set`` of two or more items whose support (``baskets``) is ``at_least`` or more.

    Itemsets grow by one item per iteration. Each basket is represented by *prefixes*: a frequent ``set``
    it contains, plus the subsequent ``items`` known to extend that set to another frequent one. Identical
    prefixes are merged and counted, so the cost of an iteration soon stops depending on the number of baskets.
    """
    is_frequent = F.col("baskets") >= at_least
    frequent_items = count_items(baskets).filter(is_frequent).take(MAX_LISTED_ITEMS + 1)
    if len(frequent_items) <= MAX_LISTED_ITEMS:
        # Optimization only: when the list is too long, infrequent items are pruned one iteration later.
        baskets = baskets.withColumn(
            "items",
            F.filter(
                "items", lambda item: item.isin([row.item for row in frequent_items])
            ),
        )
    pairs = count_cooccurrences(baskets, at_least).filter(
        F.col("item") < F.col("other")
    )
    itemsets = [
        materialize(pairs.select(F.array("item", "other").alias("set"), "baskets"))
    ]
    prefixes = baskets.select(
        F.array().cast("array<string>").alias("set"), "items", F.lit(1).alias("baskets")
    )
    while not itemsets[-1].isEmpty():
        prefixes = materialize(
            _sum_basket_counts(
                _prune_infrequent(_extend_prefixes(prefixes), itemsets[-1]),
                "set",
                "items",
            )
        )
        itemsets.append(
            materialize(
                _sum_basket_counts(
                    _extend_prefixes(_extend_prefixes(prefixes)), "set"
                ).filter(is_frequent)
            )
        )
    return reduce(DataFrame.unionByName, itemsets)


def _sum_basket_counts(prefixes: DataFrame, *keys: str) -> DataFrame:
    return prefixes.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Emit one row per candidate item, appending it to the prefix and keeping only the items after it."""
    return prefixes.select("*", F.posexplode("items").alias("place", "item")).select(
        F.concat("set", F.array("item")).alias("set"),
        F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
        "baskets",
    )


def _prune_infrequent(prefixes: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep the items that extend a prefix to a frequent itemset, and the prefixes with at least two such items."""
    prefix = F.slice("set", 1, F.size("set") - 1).alias("set")
    extensions = frequent_itemsets.groupBy(prefix).agg(
        F.collect_list(F.element_at("set", -1)).alias("extensions")
    )
    joined = skew_join(prefixes, extensions.filter(F.size("extensions") > 1), "set")
    return joined.withColumn("items", F.array_intersect("items", "extensions")).filter(
        F.size("items") > 1
    )
