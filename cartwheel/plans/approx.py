"""Approximate analytics queries over cleaned log events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import approx
from cartwheel.plans.processing import cleaned_log


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users (HyperLogLog++) and exact events per UTC day."""
    return approx.approx_daily_active_users(cleaned_log(spark, tables_dir))


def approx_profile_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions, products, categories and brands per user."""
    return approx.approx_profile_distinct_counts(cleaned_log(spark, tables_dir))


def approx_purchase_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile purchase price per category."""
    return approx.approx_purchase_value_quantiles(cleaned_log(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most viewed products with their view counts."""
    return approx.approx_top_products(cleaned_log(spark, tables_dir))
