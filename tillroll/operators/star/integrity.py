"""Primary key and referential integrity checks for the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import union_all

# Maps each dimension to its key column and the table that references it.
FOREIGN_KEYS = {
    "dim_date": ("date_key", "fact_transactions"),
    "dim_store": ("store_key", "fact_transactions"),
    "dim_customer": ("customer_key", "fact_transactions"),
    "dim_product": ("product_key", "fact_transactions"),
    "dim_promotion": ("promo_key", "fact_transactions"),
    "dim_vendor": ("vendor_key", "dim_product"),
}


def _unpivot_keys(
    df: DataFrame, key_cols: list[str], is_primary_key: bool
) -> DataFrame:
    unpivoted = df.select(*key_cols).unpivot([], key_cols, "key_name", "key")
    return unpivoted.withColumn("defines", F.lit(is_primary_key))


def _count_key_violations(key_values: DataFrame) -> DataFrame:
    return (
        key_values.groupBy("key_name", "key")
        .agg(F.count_if("defines").alias("members"))
        .groupBy("key_name")
        .agg(
            F.count_if(F.col("key").isNull()).alias("not_null"),
            F.count_if(F.col("members") > 1).alias("unique"),
            F.count_if(F.col("members") == 0).alias("not_dangling"),
        )
    )


def key_tests(
    tables: Mapping[str, DataFrame], headers: DataFrame | None = None
) -> DataFrame:
    """Count distinct values per key that fail the not-null, uniqueness or foreign key checks.

    Primary and foreign keys are unioned and grouped rather than joined. This scans the fact table
    once for all foreign keys, and partial aggregation reduces the unknown key before the shuffle.

    The fact's primary key is unique by construction unless ``headers`` has duplicate transaction
    ids, so those ids are checked instead, which avoids shuffling the fact table.
    """
    foreign_keys: dict[str, list[str]] = {}
    for key, referencing_table in FOREIGN_KEYS.values():
        foreign_keys.setdefault(referencing_table, []).append(key)
    pk_dfs = [
        _unpivot_keys(tables[name], [key], True)
        for name, (key, _) in FOREIGN_KEYS.items()
    ]
    fk_dfs = [
        _unpivot_keys(tables[name], keys, False) for name, keys in foreign_keys.items()
    ]
    failures = _count_key_violations(union_all(pk_dfs + fk_dfs))
    if headers is not None:
        failures = failures.unionByName(
            _count_key_violations(_unpivot_keys(headers, ["transaction_id"], True))
        )
    results = failures.unpivot("key_name", None, "test", "failures")
    return results.select(
        F.concat_ws(".", "key_name", "test").alias("test_name"), "failures"
    )
