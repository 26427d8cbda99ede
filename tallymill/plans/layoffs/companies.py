"""Entity resolution for company name variants."""

from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    replace,
    struct,
    trim,
    when,
    xxhash64,
)

from tallymill.functions.text import empty_to_null, fold_case_and_accents
from tallymill.operators.graph import connected_components
from tallymill.operators.similarity import build_fuzzy_match_keys
from tallymill.operators.skew import skew_safe_join
from tallymill.sources.scratch import materialize

# Legal suffixes that are ignored when comparing company names.
LEGAL_SUFFIXES = (
    "inc",
    "incorporated",
    "corp",
    "corporation",
    "llc",
    "ltd",
    "limited",
    "plc",
    "gmbh",
)

# Maps the attributes two companies share to the maximum edit distance allowed, as a fraction of name length.
# Shorter names are more likely to be one edit from an unrelated name, so they need more matching attributes.
MATCH_THRESHOLDS = {
    ("location",): 1 / 6,
    ("country", "industry"): 1 / 6,
    ("location", "country", "industry"): 1 / 5,
    ("location", "country", "industry", "stage"): 1 / 4,
    ("location", "country", "industry", "stage", "funds_raised_millions"): 1 / 2,
}


def spellings(reports: DataFrame) -> DataFrame:
    """Return the report count and total layoffs for each company spelling."""
    return reports.groupBy("company").agg(
        count("*").alias("reports"), F.sum("total_laid_off").alias("total_laid_off")
    )


def collated_totals(reports: DataFrame) -> DataFrame:
    """Return totals per company, ignoring case and accents, labelled with the spelling that sorts first."""
    grouped = spellings(reports).groupBy(
        fold_case_and_accents("company").alias("folded")
    )
    return grouped.agg(F.min("company").alias("company"), *_group_aggregates()).drop(
        "folded"
    )


def resolved_totals(reports: DataFrame) -> DataFrame:
    """Return totals per company, also ignoring legal suffixes and typos, labelled with the most frequent spelling."""
    grouped = _resolve_entities(reports).groupBy("entity")
    return grouped.agg(
        _most_frequent_spelling().alias("company"), *_group_aggregates()
    ).drop("entity")


def build_alias_map(reports: DataFrame) -> DataFrame:
    """Map each ``spelling`` to its canonical ``company``, for review or use as a lookup table."""
    resolved_df = materialize(_resolve_entities(reports))
    canonical_names_df = resolved_df.groupBy("entity").agg(
        _most_frequent_spelling().alias("usual")
    )
    return skew_safe_join(
        resolved_df, canonical_names_df, ["entity"], match_nulls=True
    ).select(col("company").alias("spelling"), col("usual").alias("company"), "reports")


def normalize_company_name(company_col: str) -> Column:
    """Fold case and accents and strip legal suffixes and non-alphanumerics. Keep the original if nothing remains."""
    words = trim(
        regexp_replace(fold_case_and_accents(company_col), r"[^\p{L}\p{N}]+", " ")
    )
    base_name = regexp_replace(words, rf"(?: (?:{'|'.join(LEGAL_SUFFIXES)})\b)++$", "")
    return coalesce(empty_to_null(replace(base_name, lit(" "))), company_col)


def _resolve_entities(reports: DataFrame) -> DataFrame:
    """Return totals per spelling, with an ``entity`` ID shared by all spellings of the same company."""
    profiles_df = materialize(
        reports.groupBy("company", *max(MATCH_THRESHOLDS, key=len))
        .agg(
            count("*").alias("reports"), F.sum("total_laid_off").alias("total_laid_off")
        )
        .withColumn("name", normalize_company_name("company"))
        .withColumn("node", xxhash64("name"))
    )
    components_df = connected_components(_find_fuzzy_matches(profiles_df))
    totals_df = profiles_df.groupBy("node", "company").agg(
        F.sum("reports").alias("reports"),
        F.sum("total_laid_off").alias("total_laid_off"),
    )
    return skew_safe_join(totals_df, components_df, ["node"], "left").withColumn(
        "entity", coalesce("component", "node")
    )


def _find_fuzzy_matches(profiles_df: DataFrame) -> DataFrame:
    """Return edges between normalized names that are one edit apart and have matching company attributes.

    Names must have the same digits and satisfy ``MATCH_THRESHOLDS`` for the length of the longer name. Each
    blocking key (``pattern``) has one wildcard character, so block size is bounded by the alphabet size.
    """
    candidates_df = (
        build_fuzzy_match_keys(profiles_df.select("node", "name").distinct())
        .withColumn("names", count("*").over(Window.partitionBy("pattern")))
        .filter(col("names") > 1)
    )
    digits = regexp_replace("name", r"\P{N}", "")

    def build_match_signature(fields: tuple[str, ...], max_edit_ratio: float) -> Column:
        attribute_hash = when(
            isnotnull(concat(*fields)), xxhash64(lit(len(fields)), digits, *fields)
        )
        return struct(attribute_hash.alias("fact"), lit(max_edit_ratio).alias("share"))

    signatures_df = (
        profiles_df.select(
            "node",
            inline(array(*starmap(build_match_signature, MATCH_THRESHOLDS.items()))),
        )
        .dropna()
        .distinct()
    )
    return (
        skew_safe_join(signatures_df, candidates_df, ["node"], probe=profiles_df)
        .filter(1 / col("length") <= col("share"))
        .select(
            "node",
            F.min("node")
            .over(Window.partitionBy("pattern", "fact"))
            .alias("neighbour"),
        )
    )


def _most_frequent_spelling() -> Column:
    return min_by("company", struct(-col("reports"), "company"))


def _group_aggregates() -> list[Column]:
    return [
        count("company").alias("spellings"),
        F.sum("reports").alias("reports"),
        F.sum("total_laid_off").alias("total_laid_off"),
    ]
