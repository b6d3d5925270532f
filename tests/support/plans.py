"""Helpers for inspecting Spark query plans."""

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output, or the final adaptive plan if ``df`` has been collected."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
    return plan.partition("== Initial Plan ==")[0]
