"""The scored customer table, exported as a CSV folder for BI tools.

Columns, in order: customer_unique_id, frequency, monetary, recency_days,
risk_segment, cluster, churn. Money is written from the exact decimal, so it
always prints as a plain number with two places (a double would print large
amounts in exponent form). Fields holding commas, quotes or line breaks are
quoted with doubled quotes; null is an empty field. The folder holds one file
per task, so the export is written in parallel and no task holds the whole
table; BI tools read the folder as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators.churn import churn_label
from orderlens.operators.kmeans import with_reproducible_cluster

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = CSV_OPTIONS | {"nullValue": ""}
# An empty field without quotes is null and "" is empty text. The reader tells them apart
# only if the text that stands for null can't be in the file.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\x00null\x00"}


class ExportMismatch(RuntimeError):
    pass


def scored_customers(features_exact: DataFrame, centroids) -> DataFrame:
    """Features with the reproducible cluster (null outside the model) and churn flag."""
    clustered = with_reproducible_cluster(features_exact, centroids)
    return clustered.select(
        "customer_unique_id",
        "frequency",
        F.col("monetary_exact").cast("decimal(38,2)").alias("monetary"),
        "recency_days",
        "risk_segment",
        "cluster",
        churn_label().alias("churn"),
    )


def read_customer_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CUSTOMER_EXPORT).options(**READ_OPTIONS).option("mode", "FAILFAST").csv(path)


def checksum(df: DataFrame) -> tuple[int, int]:
    """Order-independent fingerprint of a table: row count and the exact sum of
    64-bit row hashes. One pass with map-side partial sums, no shuffle."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("h")).first()
    return int(row["n"]), int(row["h"])


def write_customer_export(scored: DataFrame, path: str) -> DataFrame:
    """Write the CSV folder (replacing earlier output), read it back and verify it.

    The computed rows are kept (memory, spilling to disk) while they are
    written, so the check compares the written folder with exactly the rows
    that were written, by fingerprint rather than by a row-by-row set
    difference that would shuffle the whole table twice.
    """
    kept = scored.persist()
    try:
        kept.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
        back = read_customer_export(scored.sparkSession, path)
        want = checksum(kept.withColumn("monetary", F.col("monetary").cast("double")))
        if checksum(back) != want:
            raise ExportMismatch(f"the CSV folder {path} does not read back as the computed rows")
    finally:
        kept.unpersist()
    return back
