"""Single steps on a few made-up rows whose results are worked out by hand."""

import os
import subprocess
import sys

import pytest
from tripflow.functions.geo import point_longitude


def ids(df):
    return sorted(r.trip_id for r in df.collect())


def test_a_point_ends_with_its_bracket(spark):
    texts = spark.createDataFrame([("POINT (1 2)",), ("POINT (1 2)\n",), ("POINT (1 2) ",)], "p string")
    assert [r[0] for r in texts.select(point_longitude("p")).collect()] == [1.0, None, None]


def test_a_local_session_needs_no_spark_defaults(scratch):
    code = (
        "from tripflow.session import local_session\n"
        "spark = local_session(cores=1)\n"
        "print(spark.range(3).checkpoint().count())"
    )
    run = subprocess.run(
        [sys.executable, "-c", code], env=os.environ | {"SPARK_CONF_DIR": scratch}, capture_output=True, text=True,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert run.stdout.strip().endswith("3"), run.stderr[-2000:]
