"""Helpers for inspecting the intermediate tables that a job materializes."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from gridmill import workspace


@contextmanager
def stored_stages(spark):
    """Yield a list that captures a (DataFrame, materialized table) pair for each write.

    Automatic broadcast joins are disabled to match the plans used on a large corpus.
    """
    stages, original_write = [], workspace.write_table

    def write_and_capture(df, *args):
        stages.append((df, original_write(df, *args)))
        return stages[-1][1]

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with patch.object(workspace, "write_table", write_and_capture):
            yield stages
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_columns_in_sorts(*dfs):
    """Return the input column names of all Sort operators in the DataFrames' physical plans."""
    with redirect_stdout(io.StringIO()) as plans:
        for df in dfs:
            df.explain("formatted")
    return set(
        re.findall(
            r"(\w+)#", "".join(re.findall(r"\) Sort\b.*\nInput.*", plans.getvalue()))
        )
    )
