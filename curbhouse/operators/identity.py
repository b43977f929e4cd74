"""Identity resolution: group customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from curbhouse.frames.basics import join_summary, union_all
from curbhouse.frames.components import connected_components
from curbhouse.functions.records import named
from curbhouse.functions.text import normalize_match_key
from curbhouse.operators import facts
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

# Two accounts match if all columns of any one rule are equal and non-null.
MATCH_RULES = (["loyalty_number"], ["customer_fn", "customer_ln", "truck_id"])


def customer_identity_groups(warehouse: Warehouse) -> DataFrame:
    """Group matching accounts into connected components, each identified by its lowest id."""
    text_cols = ("loyalty_number", "customer_fn", "customer_ln")
    accounts = warehouse.customers.withColumns(
        {name: normalize_match_key(col(name)) for name in text_cols}
    )
    edges = union_all(_build_match_edges(accounts, rule) for rule in MATCH_RULES)
    components = materialize(connected_components(edges))
    component_stats = components.groupBy("component").agg(
        *named(lowest=F.min("node"), size=count("*"))
    )
    matched_accounts = join_summary(
        components, component_stats, "component"
    ).withColumnRenamed("node", "customer_id")
    return (
        facts.deduplicate_by_key(accounts, "customer_id")
        .join(matched_accounts, "customer_id", "left")
        .select(
            "customer_id",
            *named(
                person_id=coalesce("lowest", "customer_id"),
                account_count=coalesce("size", lit(1)),
            ),
        )
    )


def _build_match_edges(accounts: DataFrame, match_keys: list[str]) -> DataFrame:
    """Build one edge from each account to its lowest matching id, avoiding an edge per pair."""
    candidates = accounts.select("customer_id", *match_keys).dropna()
    shared_keys = (
        candidates.groupBy(match_keys)
        .agg(*named(lowest=F.min("customer_id"), highest=F.max("customer_id")))
        .filter(col("lowest") < col("highest"))
    )
    return join_summary(candidates, shared_keys, match_keys).select(
        *named(a=col("lowest"), b=col("customer_id"))
    )
