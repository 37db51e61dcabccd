"""How well group means predict values that they were not made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def leave_one_out_errors(df: DataFrame, kind: str, group: str, owner: str, value: str) -> DataFrame:
    """Errors of predicting each value by the mean of its group's values of other owners.

    One row per kind with a value: n_tested, n_untested (no other owner in the group), rmse and
    mean_abs_error, and as baseline_rmse and baseline_abs_error the same for the kind's mean over all
    other owners. What others have is the total less the owner's own, so no value is compared with
    another. Equal values are counted first, which keeps an owner with very many rows small. Missing
    values take no part.
    """
    v, n = F.col(value).cast("double"), F.col("n")
    known = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(kind, group, owner, v.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    total = lambda frame, by, name, s="s", c="n": frame.groupBy(*by).agg(F.sum(s).alias(f"{name}_sum"), F.sum(c).alias(f"{name}_n"))
    own = total(known.withColumn("s", F.col("v") * n), [kind, group, owner], "own")
    owner_all = total(own, [kind, owner], "owner", "own_sum", "own_n")
    groups = total(own, [kind, group], "group", "own_sum", "own_n")
    kinds = total(groups, [kind], "kind", "group_sum", "group_n")
    joined = known.join(own, [kind, group, owner]).join(owner_all, [kind, owner]).join(groups, [kind, group]).join(kinds, kind)
    near = F.try_divide(F.col("group_sum") - F.col("own_sum"), F.col("group_n") - F.col("own_n"))
    far = F.try_divide(F.col("kind_sum") - F.col("owner_sum"), F.col("kind_n") - F.col("owner_n"))
    errors = joined.select(kind, "n", (F.col("v") - near).alias("near"), (F.col("v") - far).alias("far"))
    tested = F.when(F.col("near").isNotNull(), n).otherwise(F.lit(0))
    mean = lambda x: F.try_divide(F.sum(x * n), F.sum(tested))
    far_tested = F.when(F.col("near").isNotNull(), F.col("far"))
    return errors.groupBy(kind).agg(
        F.sum(tested).alias("n_tested"),
        (F.sum(n) - F.sum(tested)).alias("n_untested"),
        F.sqrt(mean(F.col("near") ** 2)).alias("rmse"),
        mean(F.abs("near")).alias("mean_abs_error"),
        F.sqrt(mean(far_tested**2)).alias("baseline_rmse"),
        mean(F.abs(far_tested)).alias("baseline_abs_error"),
    )
