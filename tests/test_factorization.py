"""Tests that ALS with per-item partial sums matches MLlib and per-block shuffle size does not grow with user count."""

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from tests.support import collect_rows
from tillhouse.models import factorization

ITEMS, RANK = 150, 6


def random_histories(num_users: int) -> pa.RecordBatch:
    """Generate synthetic ratings for 1 to 40 items per user."""
    rng = np.random.default_rng(3)
    items = [
        np.unique([user % ITEMS, *rng.integers(ITEMS, size=user % 40)])
        for user in range(num_users)
    ]
    ratings = [
        np.log1p(rng.integers(1, 9, len(user_items))).astype("float32")
        for user_items in items
    ]
    columns = [
        pa.array(range(num_users), pa.int32()),
        pa.array(items, pa.list_(pa.int32())),
        pa.array(ratings),
    ]
    return pa.record_batch(columns, ["user", "items", "ratings"])


def test_factors_match_mllib_als(spark):
    histories_df = spark.createDataFrame(pa.table(random_histories(400)))
    als = ALS(
        rank=RANK, maxIter=3, regParam=0.3, alpha=2.0, implicitPrefs=True, seed=7
    ).setNumBlocks(2)
    model = als.fit(
        histories_df.select(
            "user", F.inline(F.arrays_zip("items", "ratings")).alias("item", "rating")
        )
    )

    initialized_df = histories_df.join(
        factorization.initialize_user_factors(histories_df, als), "user"
    ).repartition(3)
    users_df, items_df = factorization.factorize(initialized_df, ITEMS, als)
    for actual_df, expected_df in (
        (users_df.select("user", "factors"), model.userFactors),
        (items_df, model.itemFactors),
    ):
        (ids, factors), (expected_ids, expected_factors) = (
            zip(*collect_rows(df)) for df in (actual_df, expected_df)
        )
        assert ids == expected_ids
        np.testing.assert_allclose(factors, expected_factors, rtol=1e-5, atol=1e-7)


def test_block_shuffle_size_is_independent_of_user_count():
    def count_shuffled_values(num_users):
        block = random_histories(num_users).append_column(
            "factors", pa.array([[0.5] * RANK] * num_users)
        )
        return sum(
            len(batch["sums"].flatten())
            for batch in factorization._compute_item_partial_sums(
                block, ITEMS, 1.0, 0.3
            )
        )

    assert count_shuffled_values(5000) == count_shuffled_values(200)


def test_coalesce_batches_bounds_block_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(factorization, "RATINGS_PER_BLOCK", 1000)
    histories = pa.table(random_histories(400))
    blocks = list(factorization._coalesce_batches(histories.to_batches(10)))
    assert pa.Table.from_batches(blocks) == histories
    assert max(len(block["items"].flatten()) for block in blocks) < 1400
