"""Identity resolution over customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.layout import SourceTables
from terrace.operators.graph import connected_components


def _stars(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Link (``src``, ``dst``) each group's members to its smallest one; groups of one member have no links."""
    rows = rows.select(group, member).where(F.col(group).isNotNull() & F.col(member).isNotNull())
    shared = rows.groupBy(group).agg(F.min(member).alias("src"), F.max(member).alias("last")).where("src <> last")
    return rows.join(shared.drop("last"), group).where(F.col(member) != F.col("src")).select("src", F.col(member).alias("dst"))


def customer_links(t: SourceTables) -> DataFrame:
    """Links between customer ids (``c:``) that share a person or an order, or whose orders (``o:``) share a review.

    Most persons, orders and reviews stand alone. They link nothing and have no rows here, so the
    search for components moves only what is linked.
    """
    named = lambda kind, column: F.concat(F.lit(kind), F.col(column))
    customers = _stars(t.customer_loads, "customer_unique_id", "customer_id").unionByName(
        _stars(t.order_loads, "order_id", "customer_id"))
    orders = _stars(t.review_loads, "review_id", "order_id")
    reviewed = orders.select(F.col("src").alias("order_id")).union(orders.select("dst")).distinct()
    return (customers.select(named("c:", "src").alias("src"), named("c:", "dst").alias("dst"))
            .union(orders.select(named("o:", "src"), named("o:", "dst")))
            .union(t.order_loads.where("customer_id is not null").join(reviewed, "order_id", "left_semi")
                   .select(named("c:", "customer_id"), named("o:", "order_id"))))


def customer_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer ids linked through a shared person, a shared order or a review
    shared by two orders into connected components.

    No group is expanded into pairs: its members are linked to the smallest one. Every customer
    id of customer_loads or order_loads gets the smallest customer id of its component and the
    component's customer-id count.
    """
    t = SourceTables(spark, source_dir)
    # Customer ids sort before orders, so a component with any is named after its smallest one.
    linked = connected_components(customer_links(t)).where(F.col("node").startswith("c:")).select(
        F.substring("node", 3, 1 << 20).alias("customer_id"), F.substring("component", 3, 1 << 20).alias("component_id"))
    sizes = linked.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    customers = (t.customer_loads.select("customer_id").unionByName(t.order_loads.select("customer_id"))
                 .where(F.col("customer_id").isNotNull()).distinct())
    return customers.join(linked.join(sizes, "component_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component_id", "customer_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).cast("bigint").alias("component_size"))
