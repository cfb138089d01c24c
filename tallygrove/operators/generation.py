"""Seeded synthetic data generation for tables of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tallygrove.functions.draws import RandomSource

TableSpec = Mapping[str, Callable[[RandomSource], Column]]
ROWS_PER_TASK = 4_000_000
COLUMNS_PER_METHOD = 5


def generate_table(
    spark: SparkSession, rows: int, spec: TableSpec, seed: int = 42
) -> DataFrame:
    """Generate a table with a 1-based `row_id` and one column per entry of `spec`, without a shuffle.

    Each entry receives its column's `RandomSource` and may refer to earlier columns by name:

        {"age": lambda rng: rng.integer(18, 80),
         "retired": lambda rng: F.when(F.col("age") >= 60, rng.chance(0.7))}
    """
    num_partitions = max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)
    df = spark.range(1, rows + 1, numPartitions=num_partitions).toDF("row_id")
    for position, (name, generator) in enumerate(spec.items(), 1):
        df = df.withColumn(name, generator(RandomSource(seed, name, "row_id")))
        if position % COLUMNS_PER_METHOD == 0:
            # Break whole-stage codegen before the method grows too large for the JVM to compile. No data is moved.
            df = df.coalesce(num_partitions)
    return df
