"""Tests for scans and shuffles in the physical plans."""

import re

import pytest
from pyspark.sql.functions import col, current_date, expr, lit, md5, when

from tallymill.plans.layoffs import queries as layoffs
from tallymill.plans.retail import queries as retail
from tallymill.plans.salaries import queries as salaries
from tallymill.plans.sales import queries as sales
from tallymill.plans.sales.extract import build_sales_cube
from tallymill.plans.sales.reports import build_customer_report
from tallymill.plans.sales.summaries import customer_summary, product_summary
from tallymill.plans.titles import queries as titles
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.tables import read_table, read_tables
from tests.support import NO_BROADCAST_OR_COALESCE_CONF, sample_dir, settings


@pytest.fixture(autouse=True)
def planned_as_large(spark):
    with settings(
        spark,
        {**NO_BROADCAST_OR_COALESCE_CONF, "spark.sql.maxMetadataStringLength": "1000"},
    ):
        yield


def get_final_plan(df):
    """Execute the DataFrame and return its physical plan without the AQE initial plan sections."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def get_shuffle_keys(df):
    """Return the hash partitioning columns of each executed shuffle."""
    shuffles = re.findall(
        r"- Exchange hashpartitioning\((.*), \d+\)", get_final_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (sales.running_total, [{"order_date", "sales_amount", "price"}]),
        (
            sales.category_share,
            [{"product_key", "category"}, {"product_key", "sales_amount"}],
        ),
        (titles.top_actors, [{"casts", "country"}]),
        (layoffs.maxima, [{"total_laid_off", "percentage_laid_off"}]),
        (salaries.range_by_role, [{"job_id", "job_title", "salary_year"}]),
        (retail.state_year_pivot, [{"order_line_id", "order_date", "state", "sales"}]),
    ],
)
def test_each_table_is_scanned_once_with_column_pruning(spark, job, columns):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", get_final_plan(job(spark, sample_dir("sf0.001")))
    )
    assert sorted(sorted(re.findall(r"(\w+):", scan)) for scan in scans) == sorted(
        map(sorted, columns)
    )


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (sales.customer_report, "IsNotNull(order_date)"),
        (sales.csv_rejects, "EqualTo(target_table,fact_sales)"),
        (titles.movies_of_year, "EqualTo(release_year,2020)"),
        (titles.country_year_share, "EqualTo(country,India)"),
    ],
)
def test_filters_are_pushed_down(spark, job, condition):
    assert re.search(
        rf"PushedFilters: .*{re.escape(condition)}",
        get_final_plan(job(spark, sample_dir("sf0.001"))),
    )


def test_csv_lines_are_tokenized_once(spark):
    plan = get_final_plan(sales.csv_rejects(spark, sample_dir("sf0.001")))
    assert plan.count("regexp_extract_all") == 3 and "Exchange" not in plan


def test_audit_scans_each_table_once(spark):
    assert (
        get_final_plan(sales.star_audit(spark, sample_dir("sf0.001"))).count(
            "ReadSchema"
        )
        == 3
    )


def test_top_k_per_group_discards_rows_before_shuffle(spark):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(layoffs.top_per_year(spark, sample_dir("sf0.001"))),
    )


def test_cube_partition_count_scales_with_fact_size(spark):
    customers = spark.range(100).selectExpr("id AS customer_key", "'Chile' AS country")
    products = spark.range(10).selectExpr("id AS product_key", "'Sails' AS category")

    def get_num_partitions(fact_size):
        key_exprs = [
            "id % 10 AS product_key",
            "id % 100 AS customer_key",
            "DATE '2020-01-01' AS order_date",
        ]
        fact = spark.range(fact_size).selectExpr(
            *key_exprs, "1 AS sales_amount", "1 AS quantity"
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
            plan = (
                build_sales_cube(fact, customers, products)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
        return int(
            re.search(
                r"hashpartitioning\(customer_key#\w+, (\d+)\), REPARTITION", plan
            )[1]
        )

    assert get_num_partitions(6 * 10**8) > 5 * get_num_partitions(10**8)


def uniform_sales(spark):
    """Return sales lines spread over enough customers and products that no key needs pre-aggregation."""
    return spark.range(20_000).selectExpr(
        "concat('SO', id DIV 2) AS order_number",
        "id % 499 AS product_key",
        "id DIV 2 % 500 AS customer_key",
        "date_add(DATE '2020-01-01', int(id % 700)) AS order_date",
        "int(id) AS sales_amount",
        "int(id % 3) AS quantity",
    )


def test_cube_preaggregates_hot_customer(spark):
    fact = uniform_sales(spark).withColumn(
        "customer_key", expr("if(quantity = 0, 1, customer_key)")
    )
    dimensions = read_tables(
        spark, sample_dir("sf0.01"), "dim_customers", "dim_products"
    )
    assert ["customer_key", "order_year", "category"] in get_shuffle_keys(
        build_sales_cube(fact, *dimensions)
    )


def test_cube_shuffles_unskewed_fact_by_customer_once(spark):
    dimensions = read_tables(
        spark, sample_dir("sf0.01"), "dim_customers", "dim_products"
    )
    shuffles = get_shuffle_keys(build_sales_cube(uniform_sales(spark), *dimensions))
    fact_shuffles = [["customer_key"]]
    dimension_shuffles = [["customer_key"], ["customer_key", "country"]]
    assert (
        sorted(keys for keys in shuffles if "customer_key" in keys)
        == fact_shuffles + dimension_shuffles
    )


@pytest.mark.parametrize(
    ("summary", "table", "key"),
    [
        (customer_summary, "dim_customers", "customer_key"),
        (product_summary, "dim_products", "product_key"),
    ],
)
def test_summary_shuffles_unskewed_fact_once(spark, summary, table, key):
    shuffles = get_shuffle_keys(
        summary(uniform_sales(spark), read_table(spark, sample_dir("sf0.01"), table))
    )
    # The dimension is shuffled twice: once to count its duplicate rows and once for the join.
    assert len(shuffles) == 3 and shuffles.count([key]) == 2


def test_summary_partitions_hot_customer_by_order_and_product(spark):
    fact = uniform_sales(spark).withColumn(
        "customer_key", expr("if(quantity = 0, 1, customer_key)")
    )
    shuffles = get_shuffle_keys(
        customer_summary(fact, read_table(spark, sample_dir("sf0.01"), "dim_customers"))
    )
    assert any(
        {"customer_key", "order_number", "product_key"} <= set(keys)
        for keys in shuffles
    )


@pytest.mark.parametrize(("lines", "listed"), [(3 * 10**7, 10**6), (10**6, 3 * 10**7)])
def test_summary_partition_count_scales_with_either_table(spark, lines, listed):
    def make_table(table, num_rows):
        null_cols = {
            field.name: lit(None).cast(field.dataType) for field in SCHEMAS[table]
        }
        return spark.range(num_rows).withColumns(
            {**null_cols, "customer_key": col("id"), "order_date": current_date()}
        )

    def get_num_partitions(fact_size, dimension_size):
        summary = customer_summary(
            make_table("fact_sales", fact_size),
            make_table("dim_customers", dimension_size),
        )
        plan = summary._jdf.queryExecution().executedPlan().toString()
        return int(
            re.search(
                r"hashpartitioning\(customer_key#\w+, (\d+)\), REPARTITION", plan
            )[1]
        )

    assert get_num_partitions(lines, listed) > 10 * get_num_partitions(10**6, 10**6)


def test_report_uses_aqe_skew_join_for_hot_dimension_key(spark):
    fact = read_table(spark, sample_dir("sf0.001"), "fact_sales")
    customers = spark.range(30_000, numPartitions=16).select(
        when(col("id") % 3 == 0, 1).otherwise(col("id")).alias("customer_key"),
        *(
            md5(col("id").cast("string")).alias(name)
            for name in ("customer_number", "first_name", "last_name")
        ),
        lit(None).cast("date").alias("birthdate"),
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(build_customer_report(fact, customers))
