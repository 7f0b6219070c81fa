"""Learned anomaly scores for feed rows that fixed rules miss.

For each carrier the job learns robust statistics of a few features (log weight, log declared
value, value per kilogram, transit days and load lag): the median and the median absolute
deviation, both as approximate percentiles aggregated per carrier with partial aggregation, so
a carrier holding a third of the rows is summarised inside each task first.  A row's score is
its largest robust z-score over the features it has; rows scoring above the threshold are
quarantined with the feature that made them unusual.  No row count is capped: the threshold
decides, so the quarantine grows with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.functions.text import col
from qualis.operators.joins import salted_join

# Scale turning a median absolute deviation into a standard-deviation equivalent (normal data).
MAD_TO_SIGMA = 1.4826
FLOOR = 1e-6
ACCURACY = 10000


def features(feed: DataFrame) -> dict:
    w, v = F.col("weight_kg"), F.col("declared_value").cast("double")
    ship = F.try_to_date(F.col("ship_date"), "yyyy-MM-dd")
    ok_w = w.isNotNull() & ~F.isnan(w) & (w > 0)
    ok_v = v.isNotNull() & (v > 0)
    return {
        "log_weight": F.when(ok_w, F.log1p(w)),
        "log_value": F.when(ok_v, F.log1p(v)),
        "value_per_kg": F.when(ok_w & ok_v, F.log(v / w)),
        "transit_days": F.datediff(F.to_date(F.col("delivered_at")), ship).cast("double"),
        "load_lag_days": F.datediff(F.to_date(F.col("loaded_at")), ship).cast("double"),
    }


def anomaly_scores(feed: DataFrame, group: str = "carrier_code") -> DataFrame:
    """Every feed row with ``anomaly_score`` and ``anomaly_feature`` (NULL without features)."""
    feats = features(feed)
    names = list(feats)
    # NULL is a group of its own, so it is written as a key that joins can match.
    key = F.coalesce(F.concat(F.lit("="), col(group).cast("string")), F.lit(""))
    x = feed.select("*", *[e.alias(f"__x_{n}") for n, e in feats.items()], key.alias("__group"))
    med = x.groupBy(F.col("__group").alias("__g")).agg(
        *[F.percentile_approx(f"__x_{n}", 0.5, ACCURACY).alias(f"__m_{n}") for n in names])
    dev = salted_join(x.select("__group", *[f"__x_{n}" for n in names]), "__group", med, "__g", "left").select(
        "__g", *[F.abs(F.col(f"__x_{n}") - F.col(f"__m_{n}")).alias(f"__d_{n}") for n in names])
    mad = dev.groupBy("__g").agg(*[F.percentile_approx(f"__d_{n}", 0.5, ACCURACY)
                                   .alias(f"__s_{n}") for n in names])
    scored = salted_join(x, "__group", med.join(mad, "__g"), "__g", "left")
    z = {n: F.abs(F.col(f"__x_{n}") - F.col(f"__m_{n}")) /
         (F.lit(MAD_TO_SIGMA) * F.greatest(F.col(f"__s_{n}"), F.lit(FLOOR))) for n in names}
    best = reduce(lambda a, b: F.greatest(a, b), [F.struct(z[n].alias("z"), F.lit(n).alias("f"))
                                                 for n in names])
    return scored.select(*[F.col(c) for c in feed.columns],
                         best["z"].alias("anomaly_score"),
                         F.when(best["z"].isNotNull(), best["f"]).alias("anomaly_feature"))


def unusual_rows(feed: DataFrame, threshold: float = 8.0, group: str = "carrier_code") -> DataFrame:
    """Rows whose anomaly score exceeds ``threshold`` robust standard deviations."""
    return anomaly_scores(feed, group).where(F.col("anomaly_score") > threshold)
