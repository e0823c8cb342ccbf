"""Cleaning and profiling of recorded property sales.

The table ``property_sales`` has one row per recorded sale with a unique
``unique_id``; a parcel sells several times, a sale may lack its property
address, addresses are free text ("NUMBER STREET, CITY" and
"STREET, CITY, STATE"), the sold-as-vacant flag has several spellings, and some
sales were keyed twice under new ids.

Each step is a DataFrame function; the ``(spark, folder)`` jobs read
``<folder>/property_sales.parquet``. Steps that change the table write a new
version under the session's shared work folder and return the stored rows, so
no step ever writes over the table it reads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import part_from_right, recode_yes_no, split_at_first_comma, to_day
from quarry.operators.columns import drop_columns, require_columns
from quarry.operators.correlation import correlation_matrix
from quarry.operators.duplicates import keep_first, ranked_repeats
from quarry.operators.fill import fill_from_peers, peer_pairs
from quarry.operators.frequency import value_counts
from quarry.operators.profile import missing_counts
from quarry.operators.quantiles import approx_quantiles, box_summary, drop_outliers, grouped_approx_quantiles
from quarry.sources.tables import read_table, write_version

SALES = "property_sales"
# Columns that identify one sale regardless of its recording number.
SALE_KEY = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
# Raw columns dropped once their split versions exist.
UNUSED_COLUMNS = ["owner_address", "tax_district", "property_address"]
# Price, size and assessment columns.
VALUE_COLUMNS = [
    "sale_price",
    "acreage",
    "land_value",
    "building_value",
    "total_value",
    "year_built",
    "bedrooms",
    "full_bath",
    "half_bath",
]
# Columns tested for interquartile outliers.
OUTLIER_COLUMNS = ["sale_price", "acreage", "land_value", "building_value", "total_value"]


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES)


# ---------------------------------------------------------------- column steps


def with_property_split(df: DataFrame, address: str = "property_address") -> DataFrame:
    """Add ``property_split_address`` and ``property_split_city`` (split at the first comma)."""
    street, city = split_at_first_comma(address)
    return df.withColumns({"property_split_address": street, "property_split_city": city})


def with_owner_split(df: DataFrame, address: str = "owner_address") -> DataFrame:
    """Add owner street, city and state, counted from the right after commas become periods."""
    return df.withColumns(
        {
            "owner_split_address": part_from_right(address, 3),
            "owner_split_city": part_from_right(address, 2),
            "owner_split_state": part_from_right(address, 1),
        }
    )


def fill_addresses(df: DataFrame) -> DataFrame:
    """Fill a missing property address from other sales of the same parcel (smallest address)."""
    return fill_from_peers(df, "parcel_id", "property_address")


def recode_vacancy(df: DataFrame) -> DataFrame:
    """Spell out 'Y' and 'N' sold-as-vacant flags as 'Yes' and 'No'."""
    return df.withColumn("sold_as_vacant", recode_yes_no("sold_as_vacant"))


# ---------------------------------------------------------------- jobs: browsing and previews


def sale_date_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's timestamp beside the calendar date it standardises to."""
    sales = _sales(spark, folder)
    return sales.select("unique_id", "sale_date", to_day("sale_date").alias("sale_day"))


def housing_browse_by_parcel(spark: SparkSession, folder: str) -> DataFrame:
    """All sales ordered by parcel, so repeat sales and address gaps sit side by side.

    The recording number breaks ties, which lets the range partitioner split a
    parcel with very many sales across tasks.
    """
    return _sales(spark, folder).orderBy("parcel_id", "unique_id")


def address_fill_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale lacking an address paired with each other sale of its parcel and the address it would take."""
    return peer_pairs(
        _sales(spark, folder),
        key="parcel_id",
        row_id="unique_id",
        column="property_address",
        peer_id_name="peer_unique_id",
        peer_value_name="peer_address",
        fill_name="fill",
    )


def sold_as_vacant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each spelling of the sold-as-vacant flag with its count (the NULL group counts 0)."""
    sales = _sales(spark, folder)
    counts = sales.groupBy("sold_as_vacant").agg(F.count("sold_as_vacant").alias("value_count"))
    return counts.orderBy(F.asc("value_count"), F.asc_nulls_first("sold_as_vacant"))


def find_sale_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Sales recorded more than once under the business key: every copy after the first, with its rank."""
    repeats = ranked_repeats(_sales(spark, folder), SALE_KEY, "unique_id", "row_num")
    return repeats.orderBy(F.asc_nulls_first("property_address"), F.asc("unique_id"))


# ---------------------------------------------------------------- jobs: stored changes


def fill_property_address(spark: SparkSession, folder: str) -> DataFrame:
    """Store a version of the sales with missing addresses filled from sibling sales."""
    return write_version(fill_addresses(_sales(spark, folder)), "property_sales_filled")


def split_property_address(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales with the property address split into street and city; return the split."""
    stored = write_version(with_property_split(_sales(spark, folder)), "property_sales_property_split")
    return stored.select("unique_id", "property_address", "property_split_address", "property_split_city")


def split_owner_address(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales with the owner address split into street, city and state; return the split."""
    stored = write_version(with_owner_split(_sales(spark, folder)), "property_sales_owner_split")
    return stored.select("unique_id", "owner_address", "owner_split_address", "owner_split_city", "owner_split_state")


def recode_sold_as_vacant(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales with the sold-as-vacant flag spelled out."""
    return write_version(recode_vacancy(_sales(spark, folder)), "property_sales_recoded")


def delete_sale_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales keeping only the lowest recording number of each business key."""
    return write_version(keep_first(_sales(spark, folder), SALE_KEY, "unique_id"), "property_sales_deduplicated")


def drop_unused_housing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales without the raw owner address, tax district and property address."""
    return write_version(drop_columns(_sales(spark, folder), UNUSED_COLUMNS), "property_sales_narrowed")


# ---------------------------------------------------------------- the cleaning pipeline

Preview = Callable[[str, Callable[[], DataFrame]], None]


def store_preview(step: str, changes: Callable[[], DataFrame], rows: int = 5) -> None:
    """Store a few changed values beside the ones they replace, as a small table named for the step."""
    write_version(changes().limit(rows), f"property_sales_preview_{step}")


@dataclass
class CleanedSales:
    """The cleaned sales and, per change, a builder of its preview frame."""

    rows: DataFrame
    previews: dict[str, Callable[[], DataFrame]]


def clean_sales(
    sales: DataFrame, preview: Preview | None = None, store: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> CleanedSales:
    """Clean the sales in order: date, address fill, address splits, vacancy recode,
    duplicate removal and column drop.

    Before each change, ``preview`` receives the step name and a function that
    builds a frame of the new values beside the values they replace (built only
    if called). Filling runs before the duplicate test because the filled address
    is part of the business key, and the raw columns are dropped last. ``store`` receives the
    rows with filled and split addresses and returns them, stored or not; previews and
    later steps all start from these.
    """
    require_columns(sales, UNUSED_COLUMNS + SALE_KEY + ["unique_id", "sold_as_vacant"])
    previews: dict[str, Callable[[], DataFrame]] = {}

    def show(step: str, frame: Callable[[], DataFrame]) -> None:
        previews[step] = frame
        if preview is not None:
            preview(step, frame)

    show("sale_date", lambda: sales.select("unique_id", "sale_date", to_day("sale_date").alias("sale_day")))
    dated = sales.withColumn("sale_date", to_day("sale_date"))

    split = store(with_owner_split(with_property_split(fill_addresses(dated))))
    show(
        "property_address",
        lambda: split.filter(F.col("property_address").isNotNull())
        .join(dated.filter(F.col("property_address").isNull()).select("unique_id"), "unique_id", "left_semi")
        .select("unique_id", "parcel_id", F.lit(None).cast("string").alias("replaced_address"), "property_address"),
    )

    show(
        "property_split",
        lambda: split.select("unique_id", "property_address", "property_split_address", "property_split_city"),
    )
    show(
        "owner_split",
        lambda: split.select("unique_id", "owner_address", "owner_split_address", "owner_split_city", "owner_split_state"),
    )

    recoded = recode_yes_no("sold_as_vacant")
    show(
        "sold_as_vacant",
        lambda: split.filter(~F.col("sold_as_vacant").eqNullSafe(recoded)).select("unique_id", "sold_as_vacant", recoded.alias("recoded")),
    )
    vacancy = recode_vacancy(split)

    show("duplicates", lambda: ranked_repeats(vacancy, SALE_KEY, "unique_id", "row_num").select("unique_id", *SALE_KEY, "row_num"))
    unique = keep_first(vacancy, SALE_KEY, "unique_id")

    show("drop_columns", lambda: unique.select(*UNUSED_COLUMNS))
    return CleanedSales(drop_columns(unique, UNUSED_COLUMNS), previews)


def housing_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the sales end to end and store them as a new table; return the stored rows.

    A preview of every change is stored as well, before the cleaned table is written.
    """
    cleaned = clean_sales(_sales(spark, folder), store_preview, lambda rows: write_version(rows, "property_sales_split"))
    return write_version(cleaned.rows, "property_sales_cleaned")


# ---------------------------------------------------------------- profiles and statistics


def housing_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL, or NaN in a double column) per column of the sales table."""
    return missing_counts(_sales(spark, folder))


def land_use_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per land-use class, most frequent first."""
    return value_counts(_sales(spark, folder), "land_use", "sales")


def property_city(address: str = "property_address"):
    """City of a property address: the text after the first comma, trimmed."""
    _, city = split_at_first_comma(address)
    return F.trim(city)


def sales_by_property_city(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and total price per property city, after filling addresses from sibling sales."""
    filled = fill_addresses(_sales(spark, folder))
    return filled.groupBy(property_city().alias("city")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("sale_price").cast("long").alias("total_sale_price"),
    )


def owner_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each owner state (split from the right, trimmed), most frequent first."""
    sales = _sales(spark, folder)
    states = sales.select(F.trim(part_from_right("owner_address", 1)).alias("state"))
    present = states.filter(F.col("state").isNotNull() & (F.col("state") != F.lit("")))
    return value_counts(present, "state", "owners")


def sale_price_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of sale prices: quartiles, fences, whiskers and the outlier count."""
    return box_summary(_sales(spark, folder), ["sale_price"])


def housing_value_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between every pair of price, size and assessment columns."""
    return correlation_matrix(_sales(spark, folder), VALUE_COLUMNS)


def sale_price_outliers_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Sales without any price, acreage or assessed value more than 1.5 IQR outside its quartiles."""
    return drop_outliers(_sales(spark, folder), OUTLIER_COLUMNS)


def approx_sale_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and median of sale prices in one pass, within 1% of the row count in rank."""
    quantiles = approx_quantiles(_sales(spark, folder), ["sale_price"], [0.25, 0.5, 0.75])
    return quantiles.select("q", F.col("value").cast("long").alias("value")).orderBy("q")


def sale_price_by_year_and_land_use(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and approximate sale-price quartiles per sale year and land-use class.

    The market summary of the sales table: per (year, land use), the number of
    priced sales and the lower quartile, median and upper quartile of their
    prices, each within 1% of the group's sales in rank.
    """
    sales = _sales(spark, folder)
    summary = grouped_approx_quantiles(
        sales,
        [F.year("sale_date").alias("sale_year"), F.col("land_use")],
        "sale_price",
        [0.25, 0.5, 0.75],
        ["q1_price", "median_price", "q3_price"],
        count_name="sales",
    )
    return summary.orderBy("sale_year", F.asc_nulls_first("land_use"))
