"""The XML scan on made-up documents, well formed and broken."""

from __future__ import annotations

from feedloom.sources.xml_scan import attr, scan_xml, xml_records, xml_verdicts

# Made-up feed documents for the test; ids and values are invented.
GOOD = b"""<?xml version="1.0" encoding="UTF-8"?>
<export>
  <info_update date="2026-01-09T18:00:00"/>
  <delete> TRUE </delete>
  <lines>
    <line id_1c="p-1" it_ya="true"/>
    <!-- <line id_1c="hidden" it_ya="true"/> -->
    <line id_1c="p&amp;2" it_ya="a\tb"/>
    <group><line it_ya="false"/></group>
  </lines>
  <delete>false</delete>
</export>
"""

STOCK = b"""<export><Reset>true</Reset><lines>
<line product_id_1c="p-1"><price>199.9900</price><price>5</price><total_quantity>7.5</total_quantity>
<stocks><stock stock_id_1c="s-1" Quantity="7.5"/><stock stock_id_1c="s-2" Quantity=""/></stocks>
<stocks><stock stock_id_1c="s-9" Quantity="1"/></stocks></line>
<line product_id_1c="p-2"><price/></line>
</lines></export>"""

CP1251 = '<?xml version="1.0" encoding="windows-1251"?><export><line id_1c="тест" it_ya="да"/></export>'.encode("cp1251")
BOM = b"\xef\xbb\xbf" + b'<?xml version="1.0" encoding="UTF-8"?><export><line id_1c="b" it_ya="true"/></export>'

BROKEN = {
    10: b"",
    11: GOOD[: GOOD.index(b"<line id_1c=\"p&amp;2\"")],
    12: GOOD[: GOOD.index(b"it_ya=\"a")],
    13: b"<export><lines></export>",
    14: b"<export/><junk/>",
    15: b"<export>\xff</export>",
}


def files(spark, docs):
    return spark.createDataFrame(list(docs.items()), "file_id long, content binary")


def test_well_formed_records_and_header(spark):
    scan = scan_xml(files(spark, {1: GOOD, 2: CP1251, 3: BOM}))
    recs = {
        (r.file_id, r.line_no): (r.id_1c, r.it_ya)
        for r in xml_records(scan).select("file_id", "line_no", attr("id_1c").alias("id_1c"), attr("it_ya").alias("it_ya")).collect()
    }
    assert recs == {
        (1, 1): ("p-1", "true"),
        (1, 2): ("p&2", "a b"),
        (1, 3): (None, "false"),
        (2, 1): ("тест", "да"),
        (3, 1): ("b", "true"),
    }
    v = {r.file_id: r for r in xml_verdicts(scan).collect()}
    assert all(v[i].well_formed for i in (1, 2, 3))
    assert v[1].export_date == "2026-01-09T18:00:00"
    assert v[1].delete_text == " TRUE "
    assert v[2].export_date is None and v[2].delete_text is None


def test_nested_stock_elements(spark):
    scan = scan_xml(files(spark, {5: STOCK}))
    rows = xml_records(scan).orderBy("line_no").collect()
    first, second = rows
    assert first.price == ["199.9900", "5"] and first.total_quantity == ["7.5"]
    assert [[(e.stock_id_1c, e.quantity) for e in s.stock] for s in first.stocks] == [
        [("s-1", "7.5"), ("s-2", "")],
        [("s-9", "1")],
    ]
    assert second.price == [""] and second.stocks == []
    v = xml_verdicts(scan).first()
    assert v.reset_text == "true"


def test_broken_files_fail_alone(spark):
    docs = dict(BROKEN)
    docs[1] = GOOD
    scan = scan_xml(files(spark, docs))
    v = {r.file_id: r for r in xml_verdicts(scan).collect()}
    assert v[1].well_formed and v[1].records == 3
    for i in BROKEN:
        assert v[i].well_formed is False, i
        assert v[i].error
    assert {r.file_id for r in xml_records(scan).collect()} == {1}
