import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from carequorum.operators.fields import apply_schema, split_fields
from tests.support import create_df, get_physical_plan, to_sorted_rows


def create_lines_df(spark, *lines):
    return create_df(spark, "line string", [(line,) for line in lines])


@pytest.mark.parametrize("sep", [",", "|", ".", "\t", "::"])
def test_split_uses_literal_delimiter_and_keeps_empty_fields(spark, sep):
    fields = ["", ' "a', 'b" ', "", ""]
    assert (
        split_fields(create_lines_df(spark, sep.join(fields)), sep).first().fields
        == fields
    )


def test_drop_mode_removes_malformed_rows(spark):
    lines_df = create_lines_df(spark, "1,a", "+2,,surplus", "3", " 4,a", "2147483648,a")
    typed_df = apply_schema(
        split_fields(lines_df), StructType.fromDDL("id int, name string"), "drop"
    )
    assert to_sorted_rows(typed_df.drop("line")) == [(1, "a"), (2, "")]


def test_malformed_row_raises_even_if_filtered_downstream(spark):
    split_df = split_fields(create_lines_df(spark, "1,a", "x,b"))
    typed_df = apply_schema(split_df, StructType.fromDDL("id int, name string"))
    with pytest.raises(SparkRuntimeException, match=r"\[x, b\]"):
        typed_df.filter("name = 'a' AND line = '1,a'").count()


def test_rejects_unknown_error_mode(spark):
    with pytest.raises(ValueError, match="on_error"):
        apply_schema(
            split_fields(create_lines_df(spark)), StructType.fromDDL("id int"), "ignore"
        )


def test_line_is_split_once_when_validating_multiple_fields(spark):
    schema = StructType.fromDDL("a int, b int, c string")
    typed_df = apply_schema(
        split_fields(create_lines_df(spark, "1,2,3")), schema, "drop"
    )
    assert get_physical_plan(typed_df.filter("a < b")).count("split(") == 1
