"""Entity resolution for customer accounts that exact deduplication cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    trim,
    xxhash64,
)

from tillroll.functions.text import is_email
from tillroll.history.current import CUSTOMERS
from tillroll.layers.bronze import read_bronze
from tillroll.operators.components import connected_components
from tillroll.operators.frames import union_by_name
from tillroll.operators.one_edit import find_one_edit_pairs
from tillroll.operators.skew import skew_join
from tillroll.storage.scratch import materialize

# Common names are salted into buckets of about this many accounts to spread their pairing across tasks.
_ACCOUNTS_PER_SALT_BUCKET = 500


def cluster_by_email(raw_customers: DataFrame) -> DataFrame:
    """Cluster accounts by shared email, linking each only to the email's lowest customer ID to avoid a pairwise join."""
    accounts = raw_customers.where(col("customer_id").isNotNull())
    email = trim("email")
    account_emails = accounts.where(is_email(email)).select(
        "customer_id", lower(email).alias("address")
    )
    id_bounds = account_emails.groupBy("address").agg(
        F.min("customer_id").alias("a"), F.max("customer_id").alias("last")
    )
    edges = skew_join(account_emails, id_bounds.where("a < last"), "address").select(
        "a", col("customer_id").alias("b")
    )
    components = connected_components(edges).toDF("customer_id", "person_id")

    sizes = components.groupBy("person_id").agg((count("*") + 1).alias("accounts"))
    clustered = union_by_name(
        skew_join(components, sizes, "person_id"),
        sizes.withColumn("customer_id", col("person_id")),
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(clustered, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("person_id", "customer_id").alias("person_id"),
            coalesce("accounts", lit(1)).alias("accounts"),
        )
    )


def fuzzy_match_by_name(customers: DataFrame) -> DataFrame:
    """Return all customer pairs in the same country whose names are within edit distance 1.

    Expects one row per customer. Distinct names are matched before joining accounts, so only matching pairs are built.
    """
    eligible = customers.where((col("name") != "") & (col("country") != "")).select(
        "customer_id", "name", "country"
    )
    accounts = materialize(eligible, "people")
    distinct_names = accounts.groupBy("country", "name").agg(
        F.min("customer_id").alias("id"),
        count("*").alias("holders"),
        ceil(count("*") / _ACCOUNTS_PER_SALT_BUCKET).alias("lanes"),
    )
    names = materialize(distinct_names, "names")
    name_pairs = union_by_name(
        find_one_edit_pairs(
            names.select("id", col("country").alias("block"), col("name").alias("text"))
        ),
        names.where(col("holders") > 1).select(
            col("id").alias("id_a"), col("id").alias("id_b")
        ),
    )
    accounts_with_name_id = skew_join(accounts, names, "name", also_on=["country"])
    left = accounts_with_name_id.select(
        col("id").alias("id_a"), col("customer_id").alias("first")
    )
    right = accounts_with_name_id.select(
        col("id").alias("id_b"),
        col("customer_id").alias("second"),
        "country",
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
    )
    pairs = (
        name_pairs.join(names.select(col("id").alias("id_b"), "lanes"), "id_b")
        .join(left, "id_a")
        .withColumn("lane", pmod(xxhash64("first"), "lanes"))
        .join(right, ["id_b", "lane"])
    )
    names_differ = col("id_a") != col("id_b")
    return pairs.where(names_differ | (col("first") < col("second"))).select(
        least("first", "second").alias("customer_id_a"),
        greatest("first", "second").alias("customer_id_b"),
        "country",
        names_differ.cast("long").alias("distance"),
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by shared email addresses."""
    return cluster_by_email(read_bronze(spark, data_dir, warehouse_dir, "customers"))


def similar_customer_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find likely duplicate accounts: same current country and names within edit distance 1."""
    return fuzzy_match_by_name(
        CUSTOMERS.of(read_bronze(spark, data_dir, warehouse_dir, "customers"))
    )
