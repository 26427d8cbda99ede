"""Explicit schemas for all input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_SMALLINT = ShortType()
_INT = IntegerType()
_BIGINT = LongType()
_DATE = DateType()
_LOCAL_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "fact_sales": _build_schema(
        order_number=_TEXT,
        product_key=_BIGINT,
        customer_key=_BIGINT,
        order_date=_DATE,
        shipping_date=_DATE,
        due_date=_DATE,
        sales_amount=_INT,
        quantity=_SMALLINT,
        price=_INT,
    ),
    "dim_customers": _build_schema(
        customer_key=_BIGINT,
        customer_id=_BIGINT,
        customer_number=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        country=_TEXT,
        marital_status=_TEXT,
        gender=_TEXT,
        birthdate=_DATE,
        create_date=_DATE,
    ),
    "dim_products": _build_schema(
        product_key=_BIGINT,
        product_id=_BIGINT,
        product_number=_TEXT,
        product_name=_TEXT,
        category_id=_TEXT,
        category=_TEXT,
        subcategory=_TEXT,
        maintenance=_TEXT,
        cost=_INT,
        product_line=_TEXT,
        start_date=_DATE,
    ),
    "export_lines": _build_schema(
        line_id=_BIGINT,
        target_table=_TEXT,
        file_name=_TEXT,
        line_no=_INT,
        line_text=_TEXT,
    ),
    "titles": _build_schema(
        show_id=_TEXT,
        type=_TEXT,
        title=_TEXT,
        director=_TEXT,
        casts=_TEXT,
        country=_TEXT,
        date_added=_TEXT,
        release_year=_INT,
        rating=_TEXT,
        duration=_TEXT,
        listed_in=_TEXT,
        description=_TEXT,
    ),
    "layoffs": _build_schema(
        company=_TEXT,
        location=_TEXT,
        industry=_TEXT,
        total_laid_off=_INT,
        percentage_laid_off=_TEXT,
        date=_TEXT,
        stage=_TEXT,
        country=_TEXT,
        funds_raised_millions=_INT,
    ),
    "inventory_raw": _build_schema(
        source_row=_BIGINT,
        category=_TEXT,
        name=_TEXT,
        mrp=_INT,
        discount_percent=_INT,
        available_quantity=_INT,
        discounted_selling_price=_INT,
        weight_in_gms=_INT,
        out_of_stock=_TEXT,
        quantity=_INT,
    ),
    "job_postings": _build_schema(
        job_id=_BIGINT,
        job_title=_TEXT,
        salary_year=_INT,
        skills=_TEXT,
    ),
    "cafe_sales": _build_schema(
        transaction_id=_BIGINT,
        line_no=_INT,
        sold_at=_LOCAL_TIME,
        store_location=_TEXT,
        product_category=_TEXT,
        product=_TEXT,
        size=_TEXT,
        quantity=_INT,
        unit_price=DecimalType(10, 2),
        received_at=_LOCAL_TIME,
    ),
    "retail_orders": _build_schema(
        order_line_id=_BIGINT,
        order_date=_DATE,
        customer=_TEXT,
        state=_TEXT,
        category=_TEXT,
        product=_TEXT,
        sales=DecimalType(12, 2),
        profit=DecimalType(14, 4),
    ),
}
