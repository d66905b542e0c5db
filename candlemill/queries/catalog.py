"""Queries for the symbol universe, symbol names and category maps."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import universe
from candlemill.operators.ordering import with_row_number
from candlemill.plans.ingest import write_symbol_names
from candlemill.queries import shared_sql as sql
from candlemill.sources.inputs import Inputs
from candlemill.sources.warehouse import Warehouse

_PRECEDENCE = (
    "(CASE WHEN kind = 'index' THEN 2 WHEN exchange = 'OTC' THEN 1 ELSE 0 END, seq)"
)


def build_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contracts to download, numbered in download order."""
    inputs = Inputs(spark, folder)
    return universe.order_by_code(
        universe.build_universe(inputs.contracts, inputs.categories)
    )


BUILD_UNIVERSE_SQL = f"""
WITH {sql.UNIVERSE_CTE}
SELECT *, row_number() OVER (ORDER BY code, {_PRECEDENCE}) AS sort_no FROM wanted
"""


def exclude_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog, excluding contracts in their exchange's derivatives categories."""
    inputs = Inputs(spark, folder)
    excluded = universe.get_excluded_categories(inputs.categories)
    return universe.exclude_categories(inputs.contracts, excluded)


EXCLUDE_CATEGORIES_SQL = """
SELECT contract_catalog.* FROM contract_catalog LEFT JOIN categories USING (exchange, category)
WHERE label IS DISTINCT FROM '期權'
"""


def full_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog entries used for symbol names: all listed stocks and the market index."""
    return universe.full_catalog(Inputs(spark, folder).contracts)


FULL_CATALOG_SQL = """
SELECT * FROM contract_catalog
WHERE (kind = 'stock' AND exchange IN ('TSE', 'OTC'))
   OR (kind = 'index' AND exchange = 'TSE' AND code = '001')
"""


def refresh_symbol_names(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the code-to-name lookup table, and return it numbered in code order."""
    names_table = Warehouse.temporary(spark).names
    write_symbol_names(Inputs(spark, folder).contracts, names_table)
    return with_row_number(names_table.read(), "sort_no", ["code"])


REFRESH_SYMBOL_NAMES_SQL = f"""
SELECT code, arg_max_null(name, {_PRECEDENCE}) AS name, row_number() OVER (ORDER BY code) AS sort_no
FROM ({FULL_CATALOG_SQL}) GROUP BY code
"""


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List entries that conflict on a code's name, exchange or category, flagging the one used."""
    return universe.catalog_conflicts(Inputs(spark, folder).contracts)


CATALOG_CONFLICTS_SQL = f"""
WITH conflicts AS (
    SELECT code, count(*) AS entries, count(DISTINCT [name]) > 1 AS name_differs,
        count(DISTINCT [exchange]) > 1 AS exchange_differs,
        count(DISTINCT [category]) > 1 AS category_differs
    FROM contract_catalog GROUP BY code
    HAVING name_differs OR exchange_differs OR category_differs)
SELECT seq, code, exchange, kind, name, category, conflicts.* EXCLUDE (code),
    seq IN (SELECT arg_max(seq, {_PRECEDENCE}) FROM ({FULL_CATALOG_SQL}) GROUP BY code) AS wins
FROM contract_catalog JOIN conflicts USING (code)
"""


def load_category_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten hand-edited category maps and report the invalid files."""
    return universe.flatten_category_maps(Inputs(spark, folder).table("category_files"))
