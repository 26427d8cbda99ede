"""End-to-end layoffs pipeline: builds a cleaned table and eight analyses from the raw reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.operators.collation import build_canonical_mapping, canonicalize_values
from tallymill.operators.merging import union_all
from tallymill.plans.layoffs import analysis
from tallymill.plans.layoffs.cleaning import write_clean
from tallymill.sources.store import TableStore

ANALYSES = {
    "layoffs_maxima": analysis.maxima,
    "layoffs_shutdowns": analysis.shutdowns,
    "layoffs_by_company": analysis.by_company,
    "layoffs_by_date": analysis.by_date,
    "layoffs_by_year": analysis.by_year,
    "layoffs_rolling_total": analysis.rolling_total,
    "layoffs_by_company_year": analysis.by_company_year,
    "layoffs_top_per_year": analysis.top_per_year,
}
BREAKDOWNS = ("company", "date", "year", "company_year")
_COMPANY_ANALYSES = (
    analysis.by_company,
    analysis.by_company_year,
    analysis.top_per_year,
)


def write_report(
    raw_df: DataFrame, store: TableStore, collated: bool = False
) -> dict[str, DataFrame]:
    """Write the cleaned table and the analyses, and return the written tables by name.

    If ``collated``, case and accents are ignored. Individual reports keep their original spellings, and
    company totals use the spelling that sorts first.
    """
    reports = write_clean(raw_df, store, collated)
    canonical_df = (
        canonicalize_values(reports, build_canonical_mapping(reports, "company"))
        if collated
        else reports
    )
    analysis_results = {
        name: query(canonical_df if query in _COMPANY_ANALYSES else reports)
        for name, query in ANALYSES.items()
    }
    return {"layoffs_clean": reports, **store.write_all(analysis_results)}


def run_report(
    raw_df: DataFrame, store: TableStore, collated: bool = False
) -> DataFrame:
    """Run the pipeline and return the union of the four breakdowns, with nulls in unused grouping columns."""
    written_tables = write_report(raw_df, store, collated)
    breakdowns_df = union_all(
        (
            written_tables[f"layoffs_by_{name}"].withColumn("breakdown", lit(name))
            for name in BREAKDOWNS
        ),
        pad=True,
    )
    return breakdowns_df.select(
        "breakdown", "company", "layoff_date", "layoff_year", "total_laid_off"
    )
