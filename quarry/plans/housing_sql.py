"""Checking SQL (DuckDB dialect) stating what each property-sale job returns.

Run over ``<folder>/property_sales.parquet`` registered as the view
``property_sales``; the tests compare these rows with the Spark jobs in
``quarry.plans.housing``.
"""

from __future__ import annotations

from quarry.plans.panel_sql import correlation_sql

_KEY = "parcel_id, property_address, sale_price, sale_date, legal_reference"

_FILLED = """
SELECT * REPLACE (COALESCE(a.property_address,
        (SELECT MIN(b.property_address) FROM property_sales b
         WHERE b.parcel_id = a.parcel_id AND b.unique_id <> a.unique_id)) AS property_address)
FROM property_sales a
"""


def _before_comma(c: str) -> str:
    return f"CASE WHEN strpos({c}, ',') > 0 THEN substr({c}, 1, strpos({c}, ',') - 1) ELSE {c} END"


def _after_comma(c: str) -> str:
    return f"CASE WHEN strpos({c}, ',') > 0 THEN substr({c}, strpos({c}, ',') + 1) END"


def _from_right(c: str, n: int) -> str:
    parts = f"string_split(replace({c}, ',', '.'), '.')"
    return f"CASE WHEN len({parts}) <= 4 THEN NULLIF({parts}[-{n}], '') END"


_RECODE = (
    "CASE WHEN lower(rtrim(sold_as_vacant)) = 'y' THEN 'Yes' "
    "WHEN lower(rtrim(sold_as_vacant)) = 'n' THEN 'No' ELSE sold_as_vacant END"
)

SALE_DATE_STANDARDIZE_SQL = "SELECT unique_id, sale_date, CAST(sale_date AS DATE) AS sale_day FROM property_sales"

HOUSING_BROWSE_BY_PARCEL_SQL = "SELECT * FROM property_sales ORDER BY parcel_id"

ADDRESS_FILL_PREVIEW_SQL = """
SELECT a.parcel_id, a.unique_id, a.property_address, b.unique_id AS peer_unique_id,
       b.property_address AS peer_address, COALESCE(a.property_address, b.property_address) AS fill
FROM property_sales a JOIN property_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""

FILL_PROPERTY_ADDRESS_SQL = _FILLED

SPLIT_PROPERTY_ADDRESS_SQL = f"""
SELECT unique_id, property_address,
       {_before_comma('property_address')} AS property_split_address,
       {_after_comma('property_address')} AS property_split_city
FROM property_sales
"""

SPLIT_OWNER_ADDRESS_SQL = f"""
SELECT unique_id, owner_address,
       {_from_right('owner_address', 3)} AS owner_split_address,
       {_from_right('owner_address', 2)} AS owner_split_city,
       {_from_right('owner_address', 1)} AS owner_split_state
FROM property_sales
"""

SOLD_AS_VACANT_COUNTS_SQL = """
SELECT sold_as_vacant, COUNT(sold_as_vacant) AS value_count
FROM property_sales GROUP BY sold_as_vacant ORDER BY value_count
"""

RECODE_SOLD_AS_VACANT_SQL = f"SELECT * REPLACE ({_RECODE} AS sold_as_vacant) FROM property_sales"

FIND_SALE_DUPLICATES_SQL = f"""
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY unique_id) AS row_num FROM property_sales
)
SELECT * FROM ranked WHERE row_num > 1 ORDER BY property_address NULLS FIRST
"""

DELETE_SALE_DUPLICATES_SQL = f"""
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY unique_id) AS row_num FROM property_sales
)
SELECT * EXCLUDE (row_num) FROM ranked WHERE row_num = 1
"""

DROP_UNUSED_HOUSING_COLUMNS_SQL = "SELECT * EXCLUDE (owner_address, tax_district, property_address) FROM property_sales"

HOUSING_CLEANING_SQL = f"""
WITH dated AS (SELECT * REPLACE (CAST(sale_date AS DATE) AS sale_date) FROM property_sales),
filled AS (
  SELECT * REPLACE (COALESCE(a.property_address,
          (SELECT MIN(b.property_address) FROM dated b
           WHERE b.parcel_id = a.parcel_id AND b.unique_id <> a.unique_id)) AS property_address)
  FROM dated a
),
split AS (
  SELECT * REPLACE ({_RECODE} AS sold_as_vacant),
         {_before_comma('property_address')} AS property_split_address,
         {_after_comma('property_address')} AS property_split_city,
         {_from_right('owner_address', 3)} AS owner_split_address,
         {_from_right('owner_address', 2)} AS owner_split_city,
         {_from_right('owner_address', 1)} AS owner_split_state
  FROM filled
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY unique_id) AS row_num FROM split)
SELECT * EXCLUDE (row_num, owner_address, tax_district, property_address) FROM ranked WHERE row_num = 1
"""

_SALE_COLUMNS = {
    "unique_id": "n", "parcel_id": "s", "land_use": "s", "property_address": "s", "sale_date": "t",
    "sale_price": "n", "legal_reference": "s", "sold_as_vacant": "s", "owner_name": "s",
    "owner_address": "s", "acreage": "d", "tax_district": "s", "land_value": "n",
    "building_value": "n", "total_value": "n", "year_built": "n", "bedrooms": "n",
    "full_bath": "n", "half_bath": "n",
}

HOUSING_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "
    + (f"{c} IS NULL OR isnan({c})" if kind == "d" else f"{c} IS NULL")
    + ") AS missing FROM property_sales"
    for c, kind in _SALE_COLUMNS.items()
)

LAND_USE_COUNTS_SQL = """
SELECT land_use, COUNT(*) AS sales FROM property_sales WHERE land_use IS NOT NULL
GROUP BY land_use ORDER BY sales DESC, land_use
"""

SALES_BY_PROPERTY_CITY_SQL = f"""
WITH filled AS ({_FILLED})
SELECT trim({_after_comma('property_address')}) AS city, COUNT(*) AS sales,
       CAST(SUM(sale_price) AS BIGINT) AS total_sale_price
FROM filled GROUP BY 1
"""

OWNER_STATE_COUNTS_SQL = f"""
WITH s AS (SELECT trim({_from_right('owner_address', 1)}) AS state FROM property_sales)
SELECT state, COUNT(*) AS owners FROM s WHERE state IS NOT NULL AND state <> ''
GROUP BY state ORDER BY owners DESC, state
"""


def box_summary_sql(table: str, column: str) -> str:
    """Quartiles, fences, whiskers and outliers of one column; NULL and NaN are missing."""
    value = f"CASE WHEN isnan(CAST({column} AS DOUBLE)) THEN NULL ELSE CAST({column} AS DOUBLE) END"
    return f"""
WITH v AS (SELECT {value} AS x FROM {table}),
q AS (SELECT COUNT(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT '{column}' AS column_name, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       (SELECT MIN(x) FROM v WHERE x >= f.lower_fence) AS lower_whisker,
       (SELECT MAX(x) FROM v WHERE x <= f.upper_fence) AS upper_whisker,
       (SELECT COUNT(*) FROM v WHERE x < f.lower_fence OR x > f.upper_fence) AS outliers
FROM f
"""


SALE_PRICE_BOX_SUMMARY_SQL = box_summary_sql("property_sales", "sale_price")

HOUSING_VALUE_CORRELATION_SQL = correlation_sql(
    "property_sales",
    ["sale_price", "acreage", "land_value", "building_value", "total_value", "year_built", "bedrooms", "full_bath", "half_bath"],
)


def outliers_removed_sql(table: str, columns: list[str], select: str = "*") -> str:
    """Rows with no tested value strictly outside 1.5 IQR of its quartiles (NULL and NaN never are)."""

    def clean(c: str) -> str:
        return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"

    quartiles = ", ".join(
        f"quantile_cont({clean(c)}, 0.25) AS q1_{i}, quantile_cont({clean(c)}, 0.75) AS q3_{i}" for i, c in enumerate(columns)
    )
    tests = " OR ".join(
        f"COALESCE({clean(c)} < q1_{i} - 1.5 * (q3_{i} - q1_{i}) OR {clean(c)} > q3_{i} + 1.5 * (q3_{i} - q1_{i}), FALSE)"
        for i, c in enumerate(columns)
    )
    return f"""
WITH q AS (SELECT {quartiles} FROM {table})
SELECT {select} FROM {table}, q WHERE NOT ({tests})
"""


SALE_PRICE_OUTLIERS_REMOVED_SQL = outliers_removed_sql(
    "property_sales",
    ["sale_price", "acreage", "land_value", "building_value", "total_value"],
    select="property_sales.*",
)
