"""Item similarity and recommendations for part orders, where the catalog grows with the data volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corater.operators.neighbours import nearest_items
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import USER_ITEM_KEY
from corater.operators.scoring import rank_unseen
from corater.plans.inputs import LIST_LENGTH
from corater.sources.tables import read_table
from corater.sources.workspace import materialize


def parts_bought_together(
    spark: SparkSession, data_dir: str, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Return each part's nearest neighbours by cosine similarity over the orders that contain them.

    Columns: `part_id`, `other_part`, `cnt` (common orders), `weight`, `rnk`.
    """
    neighbours = nearest_items(
        _load_order_parts(spark, data_dir), top_k, by=["order_id"]
    )
    return neighbours.withColumnsRenamed({"item_a": "part_id", "item_b": "other_part"})


def recommend_parts(
    spark: SparkSession, data_dir: str, n_neighbours: int = 20, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend each customer's top unpurchased parts from the nearest neighbours of their purchases.

    Similarity is based on common buyers, and every purchased part gets an implicit rating of 1. Columns:
    `customer_id`, `part_id`, `score`, `rnk`.
    """
    orders = read_table(spark, data_dir, "orders").toDF("order_id", "user_id").dropna()
    purchases = lookup_join(
        _load_order_parts(spark, data_dir), orders, ["order_id"], ["item_id"]
    )
    user_items = materialize(purchases.select(*USER_ITEM_KEY).distinct(), "purchases")
    model = materialize(nearest_items(user_items, n_neighbours), "neighbours")
    recommendations = rank_unseen(
        user_items.withColumn("rating", lit(1.0)), model, top_k
    )
    return recommendations.withColumnsRenamed(
        {"user_id": "customer_id", "item_id": "part_id"}
    )


def _load_order_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    line_items = read_table(spark, data_dir, "lineitem").toDF("order_id", "item_id")
    return materialize(line_items.dropna().distinct(), "order-parts")
