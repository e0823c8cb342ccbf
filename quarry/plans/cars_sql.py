"""Checking SQL (DuckDB dialect) stating what each car exploration job returns.

Run over ``<folder>/car_models.parquet`` registered as the view ``car_models``;
the tests compare these rows with the Spark jobs in ``quarry.plans.cars``.
"""

from __future__ import annotations

from quarry.plans.housing_sql import box_summary_sql, outliers_removed_sql
from quarry.plans.panel_sql import correlation_sql

_MEASURES = ["year", "hp", "cylinders", "mpg_h", "mpg_c", "price"]
_RAW_MEASURES = ["year", "engine_hp", "engine_cylinders", "number_of_doors", "highway_mpg", "city_mpg", "popularity", "msrp"]
_DATA = ["make", "model", "year", "hp", "cylinders", "transmission", "drive_mode", "mpg_h", "mpg_c", "price"]
_DOUBLES = {"hp", "cylinders"}


def _clean(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c in _DOUBLES else c


RENAMED = """
SELECT line_no, make, model, year, engine_hp AS hp, engine_cylinders AS cylinders,
       transmission_type AS transmission, driven_wheels AS drive_mode, highway_mpg AS mpg_h,
       city_mpg AS mpg_c, msrp AS price
FROM car_models
"""

_PARTITION = ", ".join(_clean(c) for c in _DATA)
RANKED = f"SELECT *, ROW_NUMBER() OVER (PARTITION BY {_PARTITION} ORDER BY line_no) AS rn FROM ({RENAMED})"
DEDUPLICATED = f"SELECT * EXCLUDE (rn) FROM ({RANKED}) WHERE rn = 1"
_MISSING = " OR ".join(f"{c} IS NULL" + (f" OR isnan({c})" if c in _DOUBLES else "") for c in _DATA)
COMPLETE = f"SELECT * FROM ({DEDUPLICATED}) WHERE NOT ({_MISSING})"
CLEANED = f"SELECT * FROM ({outliers_removed_sql('complete', _MEASURES, select='complete.*')})"


def _with_stages(body: str) -> str:
    return (
        f"WITH renamed AS ({RENAMED}), deduplicated AS ({DEDUPLICATED}), complete AS ({COMPLETE}), "
        f"cleaned AS ({CLEANED})\n{body}"
    )


CAR_HEAD_SQL = "SELECT * FROM car_models ORDER BY line_no LIMIT 5"

CAR_TAIL_SQL = "SELECT * FROM (SELECT * FROM car_models ORDER BY line_no DESC LIMIT 5) ORDER BY line_no"

CAR_COLUMN_TYPES_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        ELSE lower(column_type) END AS data_type
FROM (DESCRIBE car_models)
"""

DROP_CAR_COLUMNS_SQL = """
SELECT * EXCLUDE (engine_fuel_type, market_category, vehicle_style, popularity, number_of_doors, vehicle_size)
FROM car_models
"""

RENAME_CAR_COLUMNS_SQL = RENAMED

CAR_DUPLICATE_ROWS_SQL = f"SELECT * EXCLUDE (rn) FROM ({RANKED}) WHERE rn > 1"

CAR_DROP_DUPLICATES_SQL = DEDUPLICATED

CAR_COUNT_MISSING_SQL = f"WITH deduplicated AS ({DEDUPLICATED})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _DOUBLES else "")
    + ") AS missing FROM deduplicated"
    for c in _DATA
)

CAR_COUNT_PRESENT_SQL = f"WITH deduplicated AS ({DEDUPLICATED})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NOT NULL"
    + (f" AND NOT isnan({c})" if c in _DOUBLES else "")
    + ") AS present FROM deduplicated"
    for c in _DATA
)

CAR_DROP_MISSING_SQL = COMPLETE

CAR_BOX_SUMMARY_SQL = f"WITH complete AS ({COMPLETE})\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM ({box_summary_sql('complete', c)})" for c in ["price", "hp", "cylinders"]
)

CAR_QUANTILES_SQL = f"WITH complete AS ({COMPLETE})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3 FROM complete"
    for c in _MEASURES
)

CAR_IQR_SQL = f"SELECT column_name, q3 - q1 AS iqr FROM ({CAR_QUANTILES_SQL})"

CAR_DROP_OUTLIERS_SQL = outliers_removed_sql("car_models", _RAW_MEASURES, select="car_models.*")

CAR_EXPLORATION_SQL = _with_stages("SELECT * FROM cleaned")

CAR_SHAPE_SQL = _with_stages(
    """
SELECT 'renamed' AS stage, COUNT(*) AS rows, 10 AS columns FROM renamed
UNION ALL SELECT 'deduplicated', COUNT(*), 10 FROM deduplicated
UNION ALL SELECT 'complete', COUNT(*), 10 FROM complete
UNION ALL SELECT 'cleaned', COUNT(*), 10 FROM cleaned
"""
)

MAKE_COUNTS_TOP40_SQL = _with_stages(
    "SELECT make, COUNT(*) AS cars FROM cleaned WHERE make IS NOT NULL GROUP BY make ORDER BY cars DESC, make LIMIT 40"
)

CAR_CORRELATION_MATRIX_SQL = _with_stages(f"SELECT * FROM ({correlation_sql('cleaned', _MEASURES)})")

HP_PRICE_SCATTER_SQL = _with_stages("SELECT hp, price, COUNT(*) AS points FROM cleaned GROUP BY hp, price")

HP_PRICE_TREND_LINE_SQL = _with_stages(
    """
SELECT COUNT(*) AS n,
       CASE WHEN regr_count(price, hp) >= 2 AND regr_sxx(price, hp) > 0 THEN regr_sxy(price, hp) / regr_sxx(price, hp) END AS slope,
       CASE WHEN regr_count(price, hp) >= 2 AND regr_sxx(price, hp) > 0
            THEN regr_avgy(price, hp) - regr_sxy(price, hp) / regr_sxx(price, hp) * regr_avgx(price, hp) END AS intercept,
       CASE WHEN regr_count(price, hp) >= 2 AND regr_sxx(price, hp) > 0 AND regr_syy(price, hp) > 0
            THEN regr_sxy(price, hp) * regr_sxy(price, hp) / (regr_sxx(price, hp) * regr_syy(price, hp)) END AS r_squared
FROM cleaned
"""
)

IMPUTE_MISSING_WITH_MEAN_SQL = f"""
WITH deduplicated AS ({DEDUPLICATED}),
means AS (SELECT AVG({_clean('hp')}) AS mean_hp, AVG({_clean('cylinders')}) AS mean_cylinders FROM deduplicated)
SELECT deduplicated.* REPLACE (COALESCE({_clean('hp')}, mean_hp) AS hp,
                                COALESCE({_clean('cylinders')}, mean_cylinders) AS cylinders)
FROM deduplicated, means
"""

MAKE_LISTINGS_SQL = "SELECT make, COUNT(*) AS listings FROM car_models GROUP BY make"
