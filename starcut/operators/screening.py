"""Finding groups whose rows are spread over categories in an unusual way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcut.operators.joins import join_hot_keys_apart
from starcut.session import materialize, materialize_counted


def mix_deviation(rows: DataFrame, group: str, category: str, member: str, count_name: str = "rows",
                  member_name: str = "members") -> DataFrame:
    """How far each group's mix of categories is from that of all rows (Pearson's chi-squared sum).

    Output: ``group``, its number of rows, its number of different ``member`` values and ``deviation``.  With n rows of
    a category in the group and e expected ones (the group's rows times the category's share of all rows), it is
    the sum of (n - e)² / e over all categories.  It grows with the group's size, so read it beside the count.

    Rows are counted by group, category and member first, and everything else comes from these counts.
    Categories that a group lacks add their e, which needs no row of their own: it is the share of all
    categories that the group does not have.
    """
    counts = materialize(rows.groupBy(group, category, member).agg(F.count(F.lit(1)).alias("_n")), "mix_counts")
    totals, categories = materialize_counted(
        counts.groupBy(F.col(category).alias("_category")).agg(F.sum("_n").alias("_of_category")), "category_totals")
    everything = counts.agg(F.sum("_n")).scalar().cast("double")
    by_category = join_hot_keys_apart(counts.groupBy(group, category).agg(F.sum("_n").alias("_n")), totals, category, "_category",
                                      dim_rows=categories)
    groups = counts.groupBy(group).agg(F.sum("_n").alias(count_name), F.countDistinct(member).alias(member_name))
    size = F.col(count_name).cast("double")
    # Both products are rounded from the exact value, so a category with exactly its expected rows adds 0.
    difference = F.col("_n") * F.col("_all") - size * F.col("_of_category")
    found = by_category.join(groups, group).withColumn("_all", everything).groupBy(group, count_name, member_name).agg(
        F.sum(difference * difference / (F.col("_all") * size * F.col("_of_category"))).alias("_found"),
        F.sum("_of_category").alias("_covered"), F.max("_all").alias("_all"))
    missing = size * (F.col("_all") - F.col("_covered")) / F.col("_all")
    return found.select(group, count_name, member_name, (F.col("_found") + missing).alias("deviation"))
