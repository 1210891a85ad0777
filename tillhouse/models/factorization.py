"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008), for far more users than items.

In every iteration, MLlib shuffles a user's factors to each item block they rated, which is nearly one copy per rating.
Here ratings and user factors are never shuffled: each task solves for its users from the item factors and emits only
partial sums of each item's normal equations. The initialization and equations match MLlib's, as does the resulting
model, up to rounding error.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import distribute_package
from tillhouse.sources.shared import share_table, read_shared_batches

# Approximate number of ratings a task pre-aggregates before emitting one row per item.
RATINGS_PER_BLOCK = 2_000_000
# Approximate number of ratings per batched matrix multiplication.
RATINGS_PER_STEP = 8192
ITEMS_PER_GROUP = 64
# The slot after a group's items holds the Gram matrix of all user factors, which is added to every item's equations.
_GRAM_MATRIX_SLOT = ITEMS_PER_GROUP
_PARTIAL_SUMS_SCHEMA = "first int, place int, sums array<double>"


def initialize_user_factors(users: DataFrame, als: ALS) -> DataFrame:
    """Return each ``user`` with the estimator's random initial ``factors``, which are independent of the ratings."""
    placeholders = users.select(
        "user", F.col("user").alias("item"), F.lit(1.0).alias("rating")
    )
    return als.fit(placeholders, {als.maxIter: 0}).userFactors.toDF("user", "factors")


def factorize(
    histories: DataFrame, item_count: int, als: ALS
) -> tuple[DataFrame, DataFrame]:
    """Return the histories with fitted user ``factors`` and the factors per ``item``, using the parameters of ``als``.

    A history holds a user's distinct ``items`` (contiguous zero-based IDs), their positive ``ratings`` and the initial
    ``factors``. Histories are read once per iteration. Each task holds one block of histories and all item factors.
    """
    distribute_package(histories.sparkSession)
    rank = als.getRank()
    alpha = als.getAlpha()
    penalty = als.getRegParam()
    upper = np.triu_indices(rank, m=rank + 1)

    def compute_partial_sums(
        folder: str | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(
            _solve_user_factors(folder, alpha, penalty, batches) if folder else batches
        ):
            yield from _compute_item_partial_sums(block, item_count, alpha, penalty)

    def solve_item_factors(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group_start = key[0].as_py()
        sums = np.zeros((ITEMS_PER_GROUP + 1, len(upper[0])))
        for batch in batches:
            np.add.at(sums, batch["place"].to_numpy(), _to_matrix(batch["sums"]))
        item_ids = np.arange(
            group_start, min(group_start + ITEMS_PER_GROUP, item_count), dtype="int32"
        )
        equations = np.zeros((len(item_ids), rank + 1, rank + 1))
        equations[:, *upper] = equations[:, *upper[::-1]] = (
            sums[: len(item_ids)] + sums[_GRAM_MATRIX_SLOT]
        )
        yield pa.record_batch(
            {
                "item": item_ids,
                "factors": _to_list_array(_solve_normal_equations(equations[:, :rank])),
            }
        )

    folder = None
    for _ in range(als.getMaxIter()):
        groups = histories.mapInArrow(
            partial(compute_partial_sums, folder), _PARTIAL_SUMS_SCHEMA
        ).groupBy("first")
        item_factors, folder = share_table(
            groups.applyInArrow(solve_item_factors, "item int, factors array<float>")
        )
    return (
        histories.mapInArrow(
            partial(_solve_user_factors, folder, alpha, penalty), histories.schema
        ),
        item_factors,
    )


def _solve_user_factors(
    folder: str, alpha: float, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield histories with user factors solved against the item factors stored in ``folder``."""
    item_batch = pa.concat_batches(
        list(read_shared_batches(folder, RATINGS_PER_STEP))
    ).sort_by("item")
    item_factors = _to_matrix(item_batch["factors"]).astype("float64")
    item_gram = _gram_matrix(item_factors)
    for batch in batches:
        rated_items, ratings = (
            batch[name].flatten().to_numpy() for name in ("items", "ratings")
        )
        counts = batch["items"].value_lengths().to_numpy()
        factors = np.empty((len(batch), item_factors.shape[1]), "float32")
        for rows, equations in _build_normal_equations(
            counts, rated_items, ratings, item_factors, alpha, penalty
        ):
            factors[rows] = _solve_normal_equations(equations + item_gram)
        yield batch.set_column(
            batch.schema.get_field_index("factors"), "factors", _to_list_array(factors)
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, rating_count = [], 0
    for batch in batches:
        block.append(batch)
        rating_count += len(batch["items"].flatten())
        if rating_count >= RATINGS_PER_BLOCK:
            yield pa.concat_batches(block)
            block, rating_count = [], 0
    if rating_count:
        yield pa.concat_batches(block)


def _compute_item_partial_sums(
    block: pa.RecordBatch, item_count: int, alpha: float, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Yield a user block's partial sums of the item equations, by group start (``first``) and slot (``place``)."""

    def to_record_batch(group_starts, slots, equations):
        sums = _to_list_array(equations[:, *upper])
        return pa.record_batch(
            {
                "first": group_starts.astype("int32"),
                "place": slots.astype("int32"),
                "sums": sums,
            }
        )

    user_factors = _to_matrix(block["factors"])
    upper = np.triu_indices(user_factors.shape[1], m=user_factors.shape[1] + 1)
    rated_items, ratings = (
        block[name].flatten().to_numpy() for name in ("items", "ratings")
    )
    by_item = rated_items.argsort(kind="stable")
    counts = np.bincount(rated_items)
    user_rows = block["items"].value_parent_indices().to_numpy()[by_item]
    for items, equations in _build_normal_equations(
        counts, user_rows, ratings[by_item], user_factors, alpha, penalty
    ):
        yield to_record_batch(
            items - items % ITEMS_PER_GROUP, items % ITEMS_PER_GROUP, equations
        )
    starts = np.arange(0, item_count, ITEMS_PER_GROUP)
    yield to_record_batch(
        starts,
        np.full(len(starts), _GRAM_MATRIX_SLOT),
        _gram_matrix(user_factors)[None].repeat(len(starts), axis=0),
    )


def _build_normal_equations(
    counts: np.ndarray,
    factor_rows: np.ndarray,
    ratings: np.ndarray,
    factors: np.ndarray,
    alpha: float,
    penalty: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield user or item indices and their normal equation terms, with the right-hand side as the last column.

    ``counts`` gives the number of consecutive ratings per user or item, and ``factor_rows`` maps each rating to a row
    of ``factors``. Users or items with the same rating count are batched into one matrix multiplication.
    """
    starts = counts.cumsum() - counts
    diagonal = np.arange(factors.shape[1])
    for count in np.unique(counts[counts > 0]):
        indices = np.flatnonzero(counts == count)
        batch_size = max(RATINGS_PER_STEP // count, 1)
        for batch_indices in np.split(
            indices, range(batch_size, len(indices), batch_size)
        ):
            positions = starts[batch_indices, None] + np.arange(count)
            fixed_factors = factors.take(factor_rows[positions], axis=0).astype(
                "float64", copy=False
            )
            weights = alpha * ratings[positions, None].astype("float64")
            equations = fixed_factors.swapaxes(1, 2) @ np.concatenate(
                [fixed_factors * weights, 1 + weights], axis=2
            )
            equations[:, diagonal, diagonal] += penalty * count
            yield batch_indices, equations


def _gram_matrix(factors: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix over all factor rows, rated or not, padded with a zero right-hand side column."""
    factors_f64 = factors.astype("float64", copy=False)
    return np.pad(factors_f64.T @ factors_f64, [(0, 0), (0, 1)])


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    return np.linalg.solve(equations[..., :-1], equations[..., -1:])[..., 0].astype(
        "float32"
    )


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
