"""The command line that a scheduler starts: the whole job for one entity.

    spark-submit --conf spark.qualis.tables=hdfs:///landing/tables \\
                 --conf spark.qualis.output=hdfs:///dq/output qualis/jobs/start.py --entity_id 101

The two settings name the folder of configuration tables, contracts and entity files, and the folder
that keeps results and records.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import SparkSession

from qualis.plans.entity_run import OutputRoots, entity_quality_run

TABLES, OUTPUT = "spark.qualis.tables", "spark.qualis.output"


def main(arguments: list[str] | None = None) -> str:
    """Run the entity that the arguments name, at the current time; returns the run's id."""
    parser = argparse.ArgumentParser(description="Check one entity's data with its active rules.")
    parser.add_argument("--entity_id", type=int, required=True)
    entity_id, run_id = parser.parse_args(arguments).entity_id, uuid.uuid4().hex
    spark = SparkSession.builder.getOrCreate()
    entity_quality_run(spark, spark.conf.get(TABLES), entity_id, OutputRoots.under(spark.conf.get(OUTPUT)), run_id=run_id)
    return run_id


if __name__ == "__main__":
    main()
