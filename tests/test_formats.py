import pytest
from frames import objects_frame

from sluice.sources.formats import records
from sluice.sources.landing import read_document_convention, read_line_convention


def _rows(df):
    return [tuple(r) for r in df.orderBy("file_key", "row_no").collect()]


def test_csv_quotes_newlines_bom_crlf(spark):
    body = '﻿name,Home City," Height In "\r\n"Doe, Jane","Say ""hi""\nthere", 70 \r\n\r\nbo,,NA'
    recs = records(objects_frame(spark, [("raw/a.csv", body)]))
    got = [(r.row_no, r.names, r.values) for r in recs.collect()]
    assert got == [
        (1, ["name", "Home City", " Height In "], ["Doe, Jane", 'Say "hi"\nthere', " 70 "]),
        (2, ["name", "Home City", " Height In "], ["bo", None, "NA"]),
    ]


def test_csv_files_align_by_name_not_position(spark):
    objs = objects_frame(spark, [("r/raw/a.csv", "name,height_in\nx,1\n"), ("r/raw/b.csv", "height_in,name\n2,y\n")])
    got = _rows(read_line_convention(objs, "r/raw", formats=("csv",)).select("file_key", "row_no", "name", "height_in"))
    assert got == [("r/raw/a.csv", 1, "x", 1.0), ("r/raw/b.csv", 1, "y", 2.0)]


def test_csv_typed_tokens_and_text_in_numbers(spark):
    body = "name,height_in,weight_lb,home_city\n#N/A,5ft 9in, 160.20 ,n/a\nNULL,70,,None\n"
    got = _rows(read_line_convention(objects_frame(spark, [("r/raw/a.csv", body)]), "r/raw", formats=("csv",)))
    assert got == [
        ("r/raw/a.csv", 1, None, None, 160.2, None, None, None),
        ("r/raw/a.csv", 2, None, 70.0, None, None, None, None),
    ]


def test_csv_strings_keep_text(spark):
    body = "name,height_in\n NA ,70\nNULL,70.0\n,\n"
    got = _rows(read_document_convention(objects_frame(spark, [("r/raw/a.csv", body)]), "r/raw", formats=("csv",)))
    assert [g[2:4] for g in got] == [(" NA ", "70"), ("NULL", "70.0"), (None, None)]


def test_header_only_csv_has_no_records(spark):
    assert records(objects_frame(spark, [("r/raw/a.csv", "name,height_in\n")])).count() == 0


def test_json_lines_keys_and_values(spark):
    body = '{"name": "a", "Home City": "Oslo", "height_in": "70"}\n\n{"name": null, "weight_lb": 150.0, "x": [1]}\r\n'
    got = _rows(read_line_convention(objects_frame(spark, [("r/raw/a.json", body)]), "r/raw", formats=("json",)))
    assert got == [
        ("r/raw/a.json", 1, "a", 70.0, None, "Oslo", None, None),
        ("r/raw/a.json", 2, None, None, 150.0, None, None, None),
    ]


def test_json_documents(spark):
    objs = objects_frame(
        spark,
        [("r/raw/a.json", '[{"name": "\\u00e9", "height_in": 56}, {"height_in": 62.0}]'),
         ("r/raw/b.json", '{"name": "solo", "weight_lb": "150"}')],
    )
    got = _rows(read_document_convention(objs, "r/raw", formats=("json",)))
    assert [(g[0], g[1], g[2], g[3], g[4]) for g in got] == [
        ("r/raw/a.json", 1, "é", "56", None),
        ("r/raw/a.json", 2, None, "62.0", None),
        ("r/raw/b.json", 1, "solo", None, "150"),
    ]


def test_json_lines_in_document_layout_fails(spark):
    objs = objects_frame(spark, [("r/raw/a.json", '{"name": "a"}\n{"name": "b"}\n')])
    with pytest.raises(Exception, match="not one JSON document"):
        read_document_convention(objs, "r/raw", formats=("json",)).collect()


def test_xml_children_any_tag(spark):
    body = '<r><item code="1"><name>A &amp; B</name><height_in>1.5</height_in><a/></item><person><name></name></person></r>'
    got = _rows(read_line_convention(objects_frame(spark, [("r/raw/a.xml", body)]), "r/raw", formats=("xml",)))
    assert got == [
        ("r/raw/a.xml", 1, "A & B", 1.5, None, None, None, None, "1"),
        ("r/raw/a.xml", 2, None, None, None, None, None, None, None),
    ]


def test_xml_records_prefix_attributes_and_keep_text(spark):
    body = '<people><record code="MB-1"><height_in>62.00</height_in></record><note/><record><name>x</name></record></people>'
    got = _rows(read_document_convention(objects_frame(spark, [("r/raw/a.xml", body)]), "r/raw", formats=("xml",)))
    assert [(g[1], g[2], g[3], g[-1]) for g in got] == [(1, None, "62.00", "MB-1"), (2, "x", None, None)]


def test_xml_without_record_fails(spark):
    objs = objects_frame(spark, [("r/raw/a.xml", "<r><item><name>x</name></item></r>")])
    with pytest.raises(Exception, match="no <record> element"):
        read_document_convention(objs, "r/raw", formats=("xml",)).collect()


def test_object_selection_rules(spark):
    objs = objects_frame(
        spark,
        [("b/raw/a.csv", "name\nx\n"), ("b/raw/sub/c.csv", "name\ny\n"), ("b/raw/D.CSV", "name\nz\n"),
         ("b/raw/notes.txt", "hi"), ("b/raw/.h.csv", "name\nh\n"), ("b/raw/_SUCCESS", ""), ("b/raw/e.csv", ""),
         ("b/raw/_tmp/f.csv", "name\nf\n"), ("b/raw/x.json.tmp", "{}")],
    )
    lines = sorted(r.file_key for r in read_line_convention(objs, "b/raw").collect())
    docs = sorted(r.file_key for r in read_document_convention(objs, "b/raw").collect())
    assert lines == ["b/raw/a.csv", "b/raw/sub/c.csv"]
    assert docs == ["b/raw/a.csv"]


def test_quotes_inside_cells_are_text(spark):
    body = "\n\nname,height_in\nann,5'9\"\nbo,6'1\"\ncy,69\"\n\"d, \"\"e\"\"\",\"70\"\n"
    got = _rows(read_document_convention(objects_frame(spark, [("r/raw/a.csv", body)]), "r/raw", formats=("csv",)))
    assert [g[2:4] for g in got] == [("ann", "5'9\""), ("bo", "6'1\""), ("cy", '69"'), ('d, "e"', "70")]


def test_json_numbers_keep_their_spelling(spark):
    document = '[{"name": "a 1, 2: 3 \\\" 4", "height_in": 62.00, "weight_lb": 12345678.5}]'
    lines = '{"name": "x", "height_in": 12345678.5, "weight_lb": 1.5e2}\n'
    docs = _rows(read_document_convention(objects_frame(spark, [("r/raw/a.json", document)]), "r/raw", formats=("json",)))
    assert docs[0][2:5] == ('a 1, 2: 3 " 4', "62.00", "12345678.5")
    typed = _rows(read_line_convention(objects_frame(spark, [("r/raw/a.json", lines)]), "r/raw", formats=("json",)))
    assert typed[0][2:5] == ("x", 12345678.5, 150.0)


def test_malformed_json_line_fails(spark):
    objs = objects_frame(spark, [("r/raw/a.json", '{"name": "a"}\n{"name": \n')])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_line_convention(objs, "r/raw", formats=("json",)).collect()


def test_xml_records_at_any_depth_and_declared_encoding(spark):
    body = '<?xml version="1.0" encoding="ISO-8859-1"?><p><g><record><name>Zoë</name></record></g><record><name>b</name></record></p>'
    got = _rows(read_document_convention(objects_frame(spark, [("r/raw/a.xml", body)]), "r/raw", formats=("xml",)))
    assert [g[2] for g in got] == ["Zoë", "b"]
