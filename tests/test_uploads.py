"""Upload parsing, typing and per-file quality on files built here.

All file contents below are made up for the tests.
"""

import csv
import io
import os
import random
import zipfile

from pyspark.sql import functions as F

from tablewise.plans.archive import archived_reports, report_columns
from tablewise.plans.ingest import LoadedUploads, stored_report, upload_profiles
from tablewise.plans.monitoring import consolidate_uploads, unkeyed_upload_rows
from tablewise.sources.files import read_csv_back, write_csv

ACCENTED = "sk_id_curr,name,amount\r\n1,Zoë Müller,10.5\r\n2,\"Ñuñez, José\",NA\r\n"


def _xlsx(rows):
    cells = []
    for i, row in enumerate(rows, start=1):
        parts = []
        for j, v in enumerate(row):
            ref = f"{chr(65 + j)}{i}"
            if v is None:
                continue
            if isinstance(v, str):
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                parts.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{i}">{"".join(parts)}</row>')
    return _workbook("".join(cells))


def _workbook(rows):
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{rows}</sheetData></worksheet>')
    return buf.getvalue()


def _files(spark, items):
    return spark.createDataFrame(
        [(i + 1, name, None, None, data) for i, (name, data) in enumerate(items)],
        "file_id long, file_name string, uploaded_by string, uploaded_at timestamp_ntz, content binary")


def test_encodings_give_the_same_table(spark):
    items = [("a.csv", ACCENTED.encode("utf-8")), ("b.CSV", ACCENTED.encode("latin-1")),
             ("c.csv", b"\xef\xbb\xbf" + ACCENTED.encode("utf-8")), ("d.csv", ACCENTED.encode("utf-16"))]
    loaded = LoadedUploads(_files(spark, items))
    enc = {r["file_id"]: r["encoding"] for r in loaded.statuses.collect()}
    assert enc == {1: "utf-8", 2: "latin-1", 3: "utf-8-bom", 4: "utf-16"}
    cells = loaded.typed.where("pos = 2").select("file_id", "row_no", "value").collect()
    by_file = {}
    for r in cells:
        by_file.setdefault(r["file_id"], []).append((r["row_no"], r["value"]))
    assert len({tuple(sorted(v)) for v in by_file.values()}) == 1
    assert sorted(by_file[1]) == [(1, "Zoë Müller"), (2, "Ñuñez, José")]


def test_statuses_types_and_null_tokens(spark):
    items = [("empty.csv", b""), ("head.csv", b"a,b\r\n"), ("notes.txt", b"x"),
             ("bad.csv", b"a,b\r\n1,2,3\r\n"), ("ok.csv", b'a,b,c\r\n1,2.5,"x\r\ny"\r\n#N/A,3,NULL\r\n'),
             ("book.xlsx", _xlsx([["k", "v", "t"], [1, 2.5, "NA"], [2, 3, "hi"]])), ("broken.xlsx", b"PK-not-a-zip")]
    loaded = LoadedUploads(_files(spark, items))
    st = {r["file_name"]: (r["status"], r["row_count"]) for r in loaded.statuses.collect()}
    assert st["empty.csv"][0] == "empty" and st["head.csv"][0] == "empty"
    assert st["notes.txt"][0] == "unsupported" and st["bad.csv"][0] == "unreadable"
    assert st["ok.csv"] == ("loaded", 2) and st["book.xlsx"] == ("loaded", 2) and st["broken.xlsx"][0] == "unreadable"
    types = {(r["file_id"], r["column_name"]): (r["data_type"], r["non_null"]) for r in loaded.types.collect()}
    assert types[(5, "a")] == ("BIGINT", 1) and types[(5, "b")] == ("DOUBLE", 2) and types[(5, "c")] == ("STRING", 1)
    assert types[(6, "k")] == ("BIGINT", 2) and types[(6, "v")] == ("DOUBLE", 2) and types[(6, "t")] == ("STRING", 1)
    multiline = loaded.typed.where("file_id = 5 AND pos = 3 AND row_no = 1").collect()[0]["value"]
    assert multiline == "x\r\ny"


def test_per_file_profile_matches_direct_count(spark):
    csv = "sk_id_curr,days_birth,amount\r\n" + "".join(f"{i},{-10000 - i},{i * 1.5}\r\n" for i in range(40))
    csv += "1,-10001,1.5\r\n1,-10001,1.5\r\n5,,NA\r\n"
    loaded = LoadedUploads(_files(spark, [("f.csv", csv.encode())]))
    row = upload_profiles(loaded).collect()[0]
    assert (row["row_count"], row["column_count"], row["missing_cells"], row["duplicate_rows"]) == (43, 3, 2, 2)


def test_golden_record_of_uploads_takes_earliest_value(spark):
    a = b"sk_id_curr,amt_credit,name\r\n1,10.0,ann\r\n2,20.0,bo\r\n"
    b = b"sk_id_curr,amt_credit\r\n1,11.0\r\n3,30\r\n"
    files = _files(spark, [("a.csv", a), ("b.csv", b)]).withColumn(
        "uploaded_at", F.when(F.col("file_id") == 1, F.lit("2024-01-01")).otherwise(F.lit("2024-02-01"))
        .cast("timestamp_ntz"))
    golden = {r["sk_id_curr"]: r for r in consolidate_uploads(LoadedUploads(files)).collect()}
    assert golden[1]["amt_credit"] == 10.0 and golden[1]["conflicting_columns"] == 1 and golden[1]["sources"] == 2
    assert golden[3]["amt_credit"] == 30.0 and golden[3]["name"] is None


def test_upload_rows_without_a_key_are_kept_apart(spark):
    files = _files(spark, [("a.csv", b"SK_ID_CURR ,city\r\n1,x\r\nNA,y\r\nabc,z\r\n"), ("b.csv", b"city\r\nw\r\n")])
    loaded = LoadedUploads(files)
    assert [(r.sk_id_curr, r.city) for r in consolidate_uploads(loaded).collect()] == [(1, "x")]
    apart = unkeyed_upload_rows(loaded).where("name = 'city'").collect()
    assert sorted((r.file_id, r.row_no, r.value) for r in apart) == [(1, 2, "y"), (1, 3, "z"), (2, 1, "w")]


def test_report_is_renewed_when_the_data_changed(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, t string")
    path = f"{scratch_dir}/report.json"
    first = stored_report(spark, df, path, "t")
    assert stored_report(spark, df.orderBy(F.desc("id")), path, "t") == first
    assert stored_report(spark, df.distinct(), path, "t")["row_count"] == 2


def test_csv_sink_round_trip(spark, scratch_dir):
    rows = [(1, 'he said "hi", then left', None, 2.5), (2, "line\nbreak", "x", None), (2, "line\nbreak", "x", None)]
    df = spark.createDataFrame(rows, "id long, text string, tag string, v double")
    write_csv(df, f"{scratch_dir}/out")
    back = read_csv_back(spark, f"{scratch_dir}/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_rows_wider_than_the_header_are_refused(spark):
    loaded = LoadedUploads(_files(spark, [("x.csv", b"a\r\n1,2\r\n")]))
    assert loaded.statuses.first()["status"] == "unreadable"


def test_odd_workbook_cells(spark):
    head = '<row><c t="inlineStr"><is><t>k</t></is></c><c t="inlineStr"><is><t>v</t></is></c></row>'
    books = {"no_reference": head + "<row><c><v>1</v></c><c><v>2.5</v></c></row>", "unknown_string": head + '<row><c t="s"><v>7</v></c></row>',
             "empty_string": head + '<row><c t="s"><v></v></c><c><v>3</v></c></row>', "fine": head + '<row><c r="B2"><v>4</v></c></row>'}
    loaded = LoadedUploads(_files(spark, [(f"{n}.xlsx", _workbook(rows)) for n, rows in books.items()]))
    status = {r.file_name[:-5]: r.status for r in loaded.statuses.collect()}
    assert status == {"no_reference": "loaded", "unknown_string": "unreadable", "empty_string": "loaded", "fine": "loaded"}
    assert {(r.file_id, r.pos, r.value) for r in loaded.typed.collect()} == {
        (1, 1, "1"), (1, 2, "2.5"), (3, 1, None), (3, 2, "3"), (4, 1, None), (4, 2, "4")}


def test_reports_are_made_once_for_each_content(spark, scratch_dir):
    items = [("a.csv", b"id,c\r\n" + b"1,x\r\n2,x\r\n2,y\r\n3,\r\n"), ("b.csv", b"id\r\n5\r\n"), ("c.csv", b"id\r\n")]
    first = archived_reports(spark, _files(spark, items), scratch_dir)
    rows = {(r.file_id, r.column_name): r for r in report_columns(first).collect()}
    assert set(rows) == {(1, "id"), (1, "c"), (2, "id")}
    assert [tuple(x) for x in rows[1, "c"].top_values] == [("x", 2), ("y", 1)] and rows[1, "c"].missing_count == 1
    assert (rows[1, "id"].mean, rows[1, "id"].median, rows[1, "id"].min, rows[2, "id"].std) == (2.0, 2.0, 1.0, None)
    again = archived_reports(spark, _files(spark, items), scratch_dir)
    assert sorted(again.collect()) == sorted(first.collect()) and len(os.listdir(f"{scratch_dir}/reports")) == 1
    items[1] = ("b.csv", b"id\r\n6\r\n")
    changed = report_columns(archived_reports(spark, _files(spark, items), scratch_dir)).where("file_id = 2").collect()
    assert [r.mean for r in changed] == [6.0] and len(os.listdir(f"{scratch_dir}/reports")) == 2


def test_stored_report_is_read_back_on_the_second_run(spark, data_dir, scratch_dir):
    from tablewise.plans.ingest import report_json_roundtrip

    folder = os.path.join(data_dir, "sf0.001")
    first = report_json_roundtrip(spark, folder, store=scratch_dir).collect()
    stored = sorted(os.listdir(scratch_dir))
    second = report_json_roundtrip(spark, folder, store=scratch_dir).collect()
    assert first == second and stored == ["bureau_records.json", "loan_applications.json"]
