"""Integer lines, field splitting, item line parsing and the catalog constraints."""

from shelfline.operators import lines as ln


def _lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "file_name STRING, line_no INT, value STRING")


def test_text_to_int(spark):
    values = [" 7 ", "+3", "abc", "", "2147483648", "1.5", "-7.5", "1e2", "12,5", "NaN", "٣٤", "-2147483648", "7328.5"]
    got = [r.as_int for r in ln.integer_lines(_lines(spark, values)).orderBy("line_no").collect()]
    assert got == [7, 3, None, None, None, 1, -7, None, None, None, None, -2147483648, 7328]


def test_running_sum_totals(spark):
    lines = _lines(spark, ["1", "2", "zz", "2", "10"]).union(_lines(spark, ["1"]))  # a repeated line counts once
    row = ln.number_file_totals(lines).collect()[0]
    assert (row.lines, row.file_sum, row.ignored) == (5, 15, 1)


def test_split_fields(spark):
    out = ln.split_item_lines(_lines(spark, ["a:b:", ":", "x", "a::b"])).orderBy("line_no").collect()
    assert [r.fields for r in out] == [["a", "b", ""], ["", ""], ["x"], ["a", "", "b"]]
    assert [r.field_count for r in out] == [3, 2, 1, 3]


def test_parse_item_lines(spark):
    values = [
        "1:name:desc:100:0.15:100.15",
        "2:name::100:0.15:100.15",
        "3:name:a: colon:100:0.15:100.15",
        "4:name:100:0.15:100.15",
        "x1:name:d:100:0.15:100.15",
        "2147483648:name:d:100:0.15:100.15",
        "5:name:d:abc:0.15:100.15",
        "6:name:d:100::100.15",
        " 7 :name:d:1e2:0.15:100.15",
    ]
    out = {r.line_no: r for r in ln.parse_item_lines(_lines(spark, values)).collect()}
    assert out[1].accepted and out[1].item_id == 1 and out[1].description == "desc"
    assert out[2].accepted and out[2].description == ""
    assert out[3].reject_reason == "field_count" and out[4].reject_reason == "field_count"
    assert out[5].reject_reason == "id_invalid" and out[6].reject_reason == "id_invalid"
    assert out[7].reject_reason == "price_invalid" and out[8].reject_reason == "tax_invalid"
    assert out[9].accepted and out[9].item_id == 7 and out[9].price == 100.0


def test_enforce_constraints(spark):
    catalog = spark.createDataFrame([(10, "n", None, 1.0, None, None)], "item_id BIGINT, item_name STRING, description STRING, price FLOAT, tax FLOAT, tax_with_price FLOAT")
    values = [
        "1:" + "a" * 50 + ":d:1:0.1:1.1",
        "2:" + "a" * 51 + ":d:1:0.1:1.1",
        "3:n:" + "d" * 251 + ":1:0.1:1.1",
        "4::d:1:0.1:1.1",
        "0:n:d:1:0.1:1.1",
        "10:n:d:1:0.1:1.1",
        "1:n:d:1:0.1:1.1",
    ]
    parsed = ln.parse_item_lines(_lines(spark, values))
    out = {r.line_no: r.reject_reason for r in ln.enforce_constraints(parsed, catalog).collect()}
    assert out == {1: None, 2: "name_too_long", 3: "description_too_long", 4: "name_missing",
                   5: "id_out_of_range", 6: "duplicate_key", 7: "duplicate_key"}
