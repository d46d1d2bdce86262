"""CSV ingest keeps text exactly and turns only unquoted empty fields into null."""

from __future__ import annotations

from refillwise.sources import csv as csv_io

# Made-up patient rows for the test, with quoting, blanks and unreadable numbers.
PATIENT_CSV = """id,name,address_line1,address_line2,county,city,state,zip_code,age,email,phone,gender,maritial_status,occupation,annual_income_grade,patient_condition,no_of_dependant
1,Ann Lee,"12 Main St, Apt 3",,Kent County,Dover,DE ,123,54,a@example.com,0123456789,"",Single,NA,2.0,chronic,2
2,"BO ""B"" RAY ",9 Elm,,Kent County,Dover,de,12345-6789, 12,,(555) 010-0100,\tmale,,Part-Time Worker, 2,acute,x
2,Zoë,1 Oak,,,,,07001,abc,,,Female,,,NaN,,
"""

# Made-up activity rows for the test.
ACTIVITY_CSV = """id,patient_id,event_type,supply_days,prescribed_medication_days,channel,time_stamp,event_outcome,refill_reminder_response,session_duration,attempt_count
EVT1,1,reminder,30,30,sms ,2025-01-01 10:00:00,sent,True,12,1
EVT1,1,reminder,30,30,sms ,2025-01-01 10:00:00,sent,True,12,1
EVT2,,Coverage_Check,,45,,"",failed,FALSE,-1,0
EVT3,x,info,1.5,30,web, ,Failed,yes,86400,
"""


def test_patient_csv(spark, tmp_path):
    path = tmp_path / "patients.csv"
    path.write_text(PATIENT_CSV)
    rows = [r.asDict() for r in csv_io.read_patient_csv(spark, str(path)).orderBy("name").collect()]
    ann, bo, zoe = rows
    assert ann["address_line1"] == "12 Main St, Apt 3" and ann["address_line2"] is None
    assert ann["state"] == "DE " and ann["zip_code"] == "00123" and ann["phone"] == "0123456789"
    assert ann["gender"] == "" and ann["occupation"] == "NA" and ann["annual_income_grade"] == "2.0"
    assert bo["name"] == 'BO "B" RAY ' and bo["zip_code"] == "12345-6789" and bo["age"] is None
    assert bo["gender"] == "\tmale" and bo["annual_income_grade"] == " 2" and bo["no_of_dependant"] is None
    assert zoe["name"] == "Zoë" and zoe["zip_code"] == "07001" and zoe["age"] is None
    assert zoe["annual_income_grade"] == "NaN" and zoe["county"] is None


def test_activity_csv(spark, tmp_path):
    path = tmp_path / "activity.csv"
    path.write_text(ACTIVITY_CSV)
    rows = [r.asDict() for r in csv_io.read_activity_csv(spark, str(path)).collect()]
    assert len(rows) == 4
    by_id = {r["id"]: r for r in rows}
    assert by_id["EVT1"]["channel"] == "sms " and by_id["EVT1"]["refill_reminder_response"] is True
    e2 = by_id["EVT2"]
    assert e2["patient_id"] is None and e2["time_stamp"] == "" and e2["refill_reminder_response"] is False
    assert e2["supply_days"] is None and e2["session_duration"] == -1 and e2["channel"] is None
    e3 = by_id["EVT3"]
    assert e3["patient_id"] is None and e3["supply_days"] is None and e3["time_stamp"] == " "
    assert e3["refill_reminder_response"] is None and e3["attempt_count"] is None


def test_round_trip_of_written_csv(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", "", None, " x ", 'q"uote', "c,omma")], "id string, a string, b string, c string, d string, e string"
    )
    out = str(tmp_path / "out")
    csv_io.write_csv(df, out)
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in df.columns])
    back = csv_io.read_text_csv(spark, out, schema).first()
    assert tuple(back) == ("a", "", None, " x ", 'q"uote', "c,omma")
