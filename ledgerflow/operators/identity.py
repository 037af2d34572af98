"""Identity resolution: customers that share e-mail addresses.

Each customer is linked to the smallest customer of each of its normalised
addresses; clusters are the connected components of these links.  An address
shared by many customers so gives one link for each of them, never pairs, and
chains of any length are followed to their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.components import connected_components
from ledgerflow.operators.skew import hot_keys, salted_join


def normalized_email(email: str = "email") -> F.Column:
    """Address with surrounding white space removed and lower-cased; '' is NULL."""
    e = F.lower(F.regexp_replace(F.col(email), r"\A\s+|\s+\z", ""))
    return F.when(e == "", F.lit(None).cast("string")).otherwise(e)


def email_links(customers: DataFrame) -> DataFrame:
    return (customers.select("customer_id", normalized_email().alias("address"))
            .where(F.col("address").isNotNull()).distinct())


def connected_customers(customers: DataFrame) -> DataFrame:
    """Cluster of every distinct customer: smallest customer ID in it, and its size."""
    partitions = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = email_links(customers)
    smallest = shared.groupBy(F.col("address").alias("_shared")).agg(F.min("customer_id").alias("smallest"))
    # An address shared by a large share of customers is salted over several tasks.
    links = salted_join(shared, smallest, "address", "_shared", "inner", partitions, hot_keys(shared, "address", partitions))
    components = connected_components(links.select("customer_id", "smallest"))
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    labels = (known.join(components, F.col("customer_id") == F.col("node"), "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
