from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ebbline.operators import integrity
from tests.support import NOW, to_multiset, frame, ids


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    schema = StructType.fromDDL(
        "flag boolean, owner bigint, seen timestamp_ntz, note string"
    )
    df = frame(spark, "FLAG boolean", [(None,), (True,)])
    filled_df = integrity.fill_defaults(
        df, schema, {"flag": False, "owner": 9, "seen": NOW}
    )
    assert [field.dataType for field in filled_df.schema] == [
        field.dataType for field in schema
    ]
    assert to_multiset(filled_df) == to_multiset(
        [(None, 9, NOW, None), (True, 9, NOW, None)]
    )


def test_length_check_counts_code_points_and_trailing_spaces(spark):
    df = frame(
        spark,
        "id int, a string, b string",
        [(1, "😀😀", None), (2, "", "a  "), (3, None, "abcd")],
    )
    violations = integrity.find_column_violations(df, ["id"], ["a"], {"a": 2, "b": 2})
    assert to_multiset(violations) == to_multiset(
        [(2, "b", "TOO_LONG", 3), (3, "a", "NULL_VALUE", None), (3, "b", "TOO_LONG", 4)]
    )


def test_empty_string_counts_as_non_null(spark):
    df = frame(
        spark,
        "id int, a string, b string",
        [(1, None, None), (2, "", None), (3, "", "")],
    )
    assert to_multiset(
        integrity.find_partially_null_rows(df, ["a", "b"])
    ) == to_multiset([(2, "", None, 1)])


def test_json_check_ignores_nulls(spark):
    df = frame(spark, "id int, body string", [(1, None), (2, "[]"), (3, "7")])
    assert ids(integrity.find_invalid_json_rows(df, "body")) == [3]


def test_unique_key_check_is_null_safe_and_reports_only_incoming_rows(spark):
    incoming = frame(spark, "id int, code int", [(1, None), (2, None), (3, 5), (4, 6)])
    existing = frame(spark, "code int", [(5,), (8,), (8,)])
    conflicts = integrity.find_unique_key_conflicts(
        incoming, existing, ["id"], {"code": col("code")}
    )
    assert to_multiset(conflicts) == to_multiset(
        [(1, "code", 2, 0), (2, "code", 2, 0), (3, "code", 1, 1)]
    )
