"""Learned anomaly scores: injected unusual rows are found among real feed rows."""

import os

from pyspark.sql import functions as F

from qualis.operators.anomaly import anomaly_scores, unusual_rows


def test_injected_rows_rank_above_ordinary_rows(spark, sf):
    feed = spark.read.parquet(os.path.join(sf, "shipments_raw.parquet"))
    # Made-up anomalies: copies of ordinary rows with weights and values a thousand times
    # larger, marked by negative shipment ids.
    base = feed.where(F.col("weight_kg").between(1, 5) & F.col("declared_value").isNotNull())
    injected = base.limit(25).select(
        *[(-F.monotonically_increasing_id() - 1).alias(c) if c == "shipment_id"
          else (F.col(c) * 1000).alias(c) if c == "weight_kg"
          else (F.col(c) * 1000).cast("decimal(14,2)").alias(c) if c == "declared_value"
          else F.col(c) for c in feed.columns])
    mixed = feed.unionByName(injected)
    scored = anomaly_scores(mixed)
    normal_p90 = scored.where(F.col("shipment_id") >= 0).approxQuantile(
        "anomaly_score", [0.9], 0.001)[0]
    lowest_injected = scored.where(F.col("shipment_id") < 0).agg(
        F.min("anomaly_score")).first()[0]
    # Held-out ranking: every injected row scores above nine in ten ordinary rows.
    assert lowest_injected > normal_p90
    assert unusual_rows(mixed).count() < 0.2 * mixed.count()


def test_scores_keep_every_row(spark, odd):
    feed = spark.read.parquet(os.path.join(odd, "shipments_raw.parquet"))
    scored = anomaly_scores(feed)
    assert scored.count() == feed.count()
    assert scored.columns[-2:] == ["anomaly_score", "anomaly_feature"]
