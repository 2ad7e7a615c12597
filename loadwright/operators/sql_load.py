"""Run one caller-supplied load statement and report its outcome."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


class LoadStatementError(RuntimeError):
    """A load statement failed; carries Spark's error condition, SQL state and message."""

    def __init__(self, condition: str | None, sql_state: str | None, message: str):
        super().__init__(f"[{condition}] ({sql_state}) {message}")
        self.condition = condition
        self.sql_state = sql_state
        self.message = message


def run_sql_load(spark: SparkSession, statement: str, args: dict | None = None) -> DataFrame:
    """Run ``statement`` (e.g. ``INSERT INTO t SELECT ...``) with named ``args`` and return a one-row status.

    Values are passed as named parameters, never spliced into the text. A
    query that returns rows is forced with the no-op sink and its rows are
    discarded. Errors raise ``LoadStatementError``.
    """
    try:
        result = spark.sql(statement, args=args or {})
        if result.columns and not statement.lstrip().lower().startswith(("insert", "create", "drop", "alter", "truncate")):
            result.write.format("noop").mode("overwrite").save()
    except PySparkException as exc:
        raise LoadStatementError(exc.getCondition(), exc.getSqlState(), str(exc)) from exc
    return spark.createDataFrame([("Success", None)], "status string, error_message string")
