"""Text survives files and parsing unchanged; settings and empty arms are honoured. All rows here are made up."""

from __future__ import annotations

import os
import tempfile

from exposurelab.config import DEFAULT
from exposurelab.functions.parse import json_value, to_boolean
from exposurelab.operators.reports import arm_balance
from exposurelab.plans import jobs
from exposurelab.sources.csv_io import export_csv, through_csv
from tests.conftest import data_dir, spark_rows

TEXTS = [" v1", "v1 ", "\ttab", "two\nlines", 'a "quoted" \\ one', "a,b", "", None]


def test_text_survives_csv(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id INT, text STRING")
    assert spark_rows(through_csv(df, "texts")) == spark_rows(df)


def test_exported_rows_are_returned_unchanged(spark):
    df = spark.createDataFrame([("NA",), (None,), (" x ",)], "text STRING")
    folder = tempfile.mkdtemp(prefix="export-")
    assert spark_rows(export_csv(df, "rows", folder)) == spark_rows(df)
    assert os.path.isdir(os.path.join(folder, "rows"))


def test_json_values_as_written(spark):
    cases = {
        '{"value": true}': "true", '{"value": true} junk': None, '{"value": 1.10}': "1.10", '{"value": "1.10"}': "1.10",
        '{"value": " True"}': " True", '{"value": null}': None, '{"other": 1}': None, "[1]": None, "": None,
        '{"value": true} {"x": 1}': None, '{"o":{"value": 1.0},"value": 1.00}': "1.00", '{"o": {"value": 2}}': None,
        '{"note": "} {", "value": true}': "true", '{"value": false, "o": {"p": {"q": 1}}}': "false",
    }
    df = spark.createDataFrame([(k,) for k in cases], "text STRING")
    assert {r.text: r.v for r in df.select("text", json_value("text").alias("v")).collect()} == cases


def test_booleans_are_trimmed_of_all_white_space(spark):
    df = spark.createDataFrame([("true\t",), ("\n F ",), ("yes",), (None,)], "text STRING")
    assert [r[0] for r in df.select(to_boolean("text")).collect()] == [True, False, None, None]


def test_empty_arm_counts_in_balance(spark):
    df = spark.createDataFrame([(True, f"p{k}") for k in range(10)], "coi_shown BOOLEAN, participant_id STRING")
    assert sorted(tuple(r) for r in arm_balance(df).collect()) == [(False, 0, 0.0, 10.0), (True, 10, 1.0, 10.0)]


def test_configured_denylist_is_used(spark):
    folder = data_dir("sf0.001")
    person = jobs.retained_exposures(spark, folder).first().participant_id
    cfg = DEFAULT.with_denylist([person])
    assert jobs.retained_exposures(spark, folder, cfg=cfg).where(f"participant_id = '{person}'").count() == 0


def test_text_na_survives_the_csv_export(spark):
    df = spark.createDataFrame([("NA", 1), (None, 2), ("", 3)], "text STRING, id INT")
    assert {r.id: r.text for r in through_csv(df, "texts").collect()} == {1: "NA", 2: None, 3: ""}
