"""Table schemas and the labels published by the model."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Published labels. They are in Portuguese because downstream reports filter on these values.
SALE = "Venda"
RETURN = "Devolução"
REVIEW = "Avaliar"
ANONYMOUS = "Não Informado"
NO_CATEGORY = "Não Informada"

UNIT_PRICE = DecimalType(18, 4)
MONEY = "decimal(38,4)"
MAX_TEXT_LENGTH = 200


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def _build_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


LINE_SCHEMA = StructType(
    _build_fields(
        cd_order=StringType(),
        ts_order=StringType(),
        cd_customer=StringType(),
        ds_store=StringType(),
        ds_province=StringType(),
        cd_sku=StringType(),
        ds_category=StringType(),
        vl_full_price=UNIT_PRICE,
        vl_price=UNIT_PRICE,
        vl_cost=UNIT_PRICE,
        qt_ordered_units=IntegerType(),
        qt_returned_units=IntegerType(),
    )
)
LINE_COLUMNS = tuple(LINE_SCHEMA.names)

STAGING_SCHEMA = StructType(_build_fields(id_item=LongType()) + LINE_SCHEMA.fields)

FEED_SCHEMA = StructType(
    _build_fields(id_item=LongType(), ts_received=TimestampNTZType())
    + LINE_SCHEMA.fields
)

CHANGE_SCHEMA = StructType(
    _build_fields(change_id=LongType(), change_type=StringType())
    + STAGING_SCHEMA.fields
)

SHEET_ROW_SCHEMA = StructType(
    _build_fields(
        file_name=StringType(), row_no=LongType(), cells=ArrayType(StringType())
    )
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema``; raise ``SchemaError`` on a missing column or wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}, "
        f"but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df if df.columns == schema.names else df.select(*schema.names)
