"""Business rules for customer and product segmentation.

The rules are Spark SQL expressions, so catalog views, batch jobs and streams all share one definition.

The legacy rules have two gaps but remain the default because published figures depend on them:
spend equal to the VIP threshold is classified as ``New``, and ages 30-39 fall into
``50 and Above``. ``corrected=True`` fixes both.
"""

# A VIP has at least this many months of tenure and a total spend above this threshold.
MIN_TENURE_MONTHS = 12
VIP_SPEND_THRESHOLD = 5000

# Inclusive lower and upper bounds on total sales for a mid-range product.
MID_RANGE_SALES = (10_000, 50_000)


def customer_segment_sql(
    lifespan: str,
    spend: str,
    corrected: bool = False,
    min_months: int = MIN_TENURE_MONTHS,
    threshold: int = VIP_SPEND_THRESHOLD,
) -> str:
    """Return SQL for the customer segment: ``VIP`` or ``Regular`` by spend given enough tenure, else ``New``."""
    comparison_op = "<=" if corrected else "<"
    spend_segment = f"CASE WHEN {spend} > {threshold} THEN 'VIP' WHEN {spend} {comparison_op} {threshold} THEN 'Regular' END"
    return f"coalesce(if({lifespan} >= {min_months}, {spend_segment}, NULL), 'New')"


def age_group_sql(age: str, corrected: bool = False) -> str:
    """Return SQL that buckets an age in years into an age group. Null ages fall into the oldest group."""
    decades = (
        {2: "20-29", 3: "30-39", 4: "40-49"} if corrected else {2: "20-29", 4: "40-49"}
    )
    when_clauses = " ".join(
        f"WHEN {decade} THEN '{label}'" for decade, label in decades.items()
    )
    return f"if({age} < 20, 'Below 20', CASE {age} DIV 10 {when_clauses} ELSE '50 and Above' END)"


def product_segment_sql(sales: str) -> str:
    """Return SQL that segments products by total sales. Null sales are classified as ``Low Performer``."""
    min_sales, max_sales = MID_RANGE_SALES
    return f"if({sales} > {max_sales}, 'High Performer', if({sales} >= {min_sales}, 'Mid Range', 'Low Performer'))"
