"""Pseudonymization of customer ids, so raw ids are not exposed to analysts."""

from pyspark.sql import DataFrame

from tillroll.functions.customers import customer_hash, is_identified


def pseudonymize(df: DataFrame, salt: str = "") -> DataFrame:
    """Replace ``customer_id`` with ``customer_hash``, preserving cohort and retention metrics."""
    hashed = df.withColumn("customer_id", customer_hash(salt=salt))
    return hashed.withColumnRenamed("customer_id", "customer_hash")


def customer_mapping(df: DataFrame, salt: str = "") -> DataFrame:
    """Map raw customer ids to hashes. This is the only reverse lookup, so restrict access to it."""
    customers = df.where(is_identified()).select("customer_id").distinct()
    return customers.withColumn("customer_hash", customer_hash(salt=salt))
