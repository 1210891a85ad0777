"""Recommend products a customer hasn't purchased yet, using matrix factorization of the purchase history."""

from datetime import date
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.factorization import factorize, initialize_user_factors
from tillhouse.operators.ordering import top_n_per_group, with_exclusive_prefix_sums
from tillhouse.operators.skew import (
    get_shuffle_partitions,
    skew_join,
    estimate_num_partitions,
)
from tillhouse.reports.buyers import filter_purchases
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

SCORES_SCHEMA = "customer_id bigint, stock_code string, score double"
# A task scores this many customers against this many products at a time: 64 MB of scores.
TILE_SIZE = 4096


def recommend(
    lines: DataFrame,
    as_of: date,
    size: int = 10,
    seed: int = 7,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each customer's top unpurchased products, with ``position`` and ``score``.

    Fits implicit-feedback ALS using only lines before ``as_of``. Every customer is then scored against every
    product they haven't purchased, so they get fewer than ``size`` results only if there are too few candidates.
    """
    purchases = filter_purchases(lines.filter(F.col("stock_code").isNotNull())).filter(
        F.col("invoice_date") < as_of
    )
    purchase_counts = materialize(
        purchases.groupBy("customer_id", "stock_code").count()
    )
    customers, products = run_concurrently(
        lines.sparkSession,
        lambda: _index_keys(purchase_counts, "customer_id", "user"),
        lambda: _index_keys(purchase_counts, "stock_code", "item"),
    )
    item_count = products.count()
    user_tiles = ceil(customers.count() / tile_side)
    item_tiles = ceil(item_count / tile_side)
    if not user_tiles:
        scores = lines.sparkSession.createDataFrame([], SCORES_SCHEMA)
    else:
        num_blocks = min(get_shuffle_partitions(lines.sparkSession), 2 * user_tiles)
        als = ALS(
            rank=24, maxIter=5, regParam=0.3, implicitPrefs=True, seed=seed
        ).setNumBlocks(num_blocks)
        customers = customers.join(initialize_user_factors(customers, als), "user")
        histories = materialize(
            _build_purchase_histories(purchase_counts, products).join(
                customers, "customer_id"
            )
        )
        users, items = factorize(histories, item_count, als)
        users = users.drop("ratings").withColumnRenamed("items", "owned")
        items = products.join(items, "item")
        scores = _top_k_per_tile(
            users.withColumns(
                {
                    "row": _tile_index("user", tile_side),
                    "column": _explode_tile_indices(item_tiles),
                }
            ),
            items.withColumns(
                {
                    "row": _explode_tile_indices(user_tiles),
                    "column": _tile_index("item", tile_side),
                }
            ),
            size,
        )
    recommendations = top_n_per_group(
        scores, ["customer_id"], [F.desc("score"), "stock_code"], size
    )
    return recommendations.select("customer_id", "position", "stock_code", "score")


def _index_keys(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign contiguous zero-based indices to the distinct keys in sort order, as the factorization requires."""
    ranked = with_exclusive_prefix_sums(
        df.select(key).distinct(), [key], earlier=F.lit(1)
    )
    return materialize(
        ranked.select(key, F.col("earlier").cast("int").alias(index_col))
    )


def _build_purchase_histories(
    purchase_counts: DataFrame, products: DataFrame
) -> DataFrame:
    """Collect each customer's sorted ``items``, with log-scaled purchase counts as ``ratings``."""
    item_rating = F.struct(
        "item", F.log1p("count").cast("float").alias("rating")
    ).alias("rated")
    ratings = skew_join(purchase_counts, products, "stock_code").select(
        "customer_id", item_rating
    )
    # Repartition first: map-side collect_list doesn't shrink the shuffle and would make each task sort its whole input.
    by_customer = ratings.repartition(
        estimate_num_partitions(purchase_counts), "customer_id"
    ).groupBy("customer_id")
    histories = by_customer.agg(F.sort_array(F.collect_list("rated")).alias("rated"))
    return histories.select(
        "customer_id",
        F.col("rated.item").alias("items"),
        F.col("rated.rating").alias("ratings"),
    )


def _tile_index(index_col: str, tile_side: int) -> Column:
    return F.floor(F.col(index_col) / tile_side).cast("int")


def _explode_tile_indices(num_tiles: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))


def _top_k_per_tile(users: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Multiply the factor matrices tile by tile, keeping each customer's top unpurchased products per tile."""

    def score_tile(users, items):
        def to_factor_matrix(table):
            return (
                table["factors"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
            )

        # Sort for determinism: a score's floating-point rounding depends on its position in the matrix.
        users = users.sort_by("user")
        items = items.sort_by("item")
        scores = to_factor_matrix(users) @ to_factor_matrix(items).T
        purchased = users["owned"].combine_chunks()
        user_rows = purchased.value_parent_indices().to_numpy()
        item_cols = purchased.flatten().to_numpy() - items["item"][0].as_py()
        in_tile = (item_cols >= 0) & (item_cols < len(items))
        scores[user_rows[in_tile], item_cols[in_tile]] = -np.inf
        k = min(size, len(items))
        rows = np.arange(len(users)).repeat(k)
        columns = scores.argpartition(-k)[:, -k:].ravel()
        top_scores = scores[rows, columns].astype("float64")
        candidates = {
            "customer_id": users["customer_id"].take(rows),
            "stock_code": items["stock_code"].take(columns),
        }
        return pa.table(candidates | {"score": top_scores}).filter(
            np.isfinite(top_scores)
        )

    return (
        users.groupBy("row", "column")
        .cogroup(items.groupBy("row", "column"))
        .applyInArrow(score_tile, SCORES_SCHEMA)
    )
