"""Ad-hoc records lifted to a typed request table."""

from __future__ import annotations

import pandas as pd
import pytest

from refillwise.sources import tables as tb


def test_one_dict_gets_every_column_with_missing_as_null(spark):
    # Made-up profile for the test.
    df = tb.records_frame(spark, {"id": 7, "age": "41", "gender": "Female", "zip_code": "02139", "extra": 1})
    assert df.schema == tb.PATIENT_REQUEST_SCHEMA
    row = df.collect()[0]
    assert (row["id"], row["age"], row["gender"], row["zip_code"], row["state"]) == (7, 41, "Female", "02139", None)


def test_list_and_pandas_frame_agree(spark):
    # Made-up profiles for the test, one with a missing age and an unreadable one.
    recs = [{"id": 1, "age": 30, "state": "KY"}, {"id": 2, "age": None, "state": "TX"}, {"id": 3, "age": "n/a"}]
    from_list = tb.records_frame(spark, recs).orderBy("id").collect()
    from_pandas = tb.records_frame(spark, pd.DataFrame(recs)).orderBy("id").collect()
    assert [r["age"] for r in from_list] == [30, None, None]
    assert from_list == from_pandas


def test_other_inputs_raise_type_error(spark):
    with pytest.raises(TypeError):
        tb.records_frame(spark, "id=1")
    with pytest.raises(TypeError):
        tb.records_frame(spark, [1, 2])


def test_pandas_integer_column_with_gaps_reads_whole_numbers(spark):
    # Made-up ages for the test; pandas stores the column as floats with NaN.
    df = tb.records_frame(spark, pd.DataFrame({"id": [1, 2], "age": [52, None]}))
    assert [r["age"] for r in df.orderBy("id").collect()] == [52, None]
