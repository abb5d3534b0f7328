"""Check each account's plan against its neighbours' plans using a persisted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.operators.classifiers import KNN
from separatrix.operators.classifiers.knn import vote
from separatrix.operators.neighbours import NeighbourIndex, nearest_neighbours
from separatrix.plans.accounts.inputs import read_profiles
from separatrix.sources.store import TableStore


def account_plan_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Run ``index_accounts``, then ``review_account_plans``, sharing only the index directory."""
    index_dir = TableStore.open(spark, output_dir, "account_index").folder
    index_accounts(spark, data_dir, index_dir, k + 1)
    return review_account_plans(spark, data_dir, index_dir, k)


def index_accounts(
    spark: SparkSession, data_dir: str, index_dir: str, max_k: int = 22
) -> DataFrame:
    """Build and save a neighbour ``index`` of the labelled accounts, and return its cells."""
    # Each index level scans the rows twice, so materialize them to decode the vectors only once.
    index = NeighbourIndex.build(
        read_profiles(spark, data_dir).labelled().materialized(), max_k
    )
    index.save(TableStore(spark, index_dir), "index")
    return index.extents().select("cell", "n_rows", "radius")


def review_account_plans(
    spark: SparkSession, data_dir: str, index_dir: str, k: int = 5
) -> DataFrame:
    """Predict each account's plan by KNN vote over a saved index, excluding the account itself.

    For unlabelled accounts, the prediction is a suggested plan. For labelled accounts,
    ``is_suspect`` flags a plan that no neighbour shares, which may be a labelling error.
    """
    index = NeighbourIndex.load(TableStore(spark, index_dir), "index")
    neighbours_df = nearest_neighbours(index, read_profiles(spark, data_dir), k + 1)
    exclude_self_expr = f"slice(filter(neighbours, n -> n.row_id <> row_id), 1, {k})"
    labels_df = neighbours_df.selectExpr(
        "row_id AS account_id", "label", f"{exclude_self_expr}.label AS labels"
    )
    labels_df = labels_df.selectExpr(
        "*", "NOT array_contains(labels, label) AS is_suspect"
    )
    return vote(labels_df, {"knn": KNN(k)}, None, ["prediction", "votes"]).drop("model")
