"""Derivation of the symbol universe and symbol names from the broker's contract catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions import json5
from candlemill.market import (
    DERIVATIVES_LABEL,
    INDEX_CODE,
    INDEX_EXCHANGE,
    STOCK_EXCHANGES,
)
from candlemill.operators.lookups import lookup_join
from candlemill.operators.ordering import with_row_number


def flatten_category_maps(
    files: DataFrame, label: str = DERIVATIVES_LABEL
) -> DataFrame:
    """Flatten JSON5 category maps into one row per file, exchange and category.

    `excluded` flags the categories with `label`. A file without entries yields a single row with
    `status` set to `missing`, `empty` or `unreadable`. Duplicate keys resolve to their last value
    before the structure is validated, so an overridden value only needs to be syntactically valid.
    """
    parsed = files.select(
        "file_name",
        F.col("body").isNull().alias("is_missing"),
        json5.object_members(json5.parse_value(F.col("body"))).alias("exchanges"),
    ).withColumn("fits", F.col("exchanges").isNotNull())
    exchanges = (
        _explode_last_entries(parsed, "exchanges", ["file_name"], "exchange", "labels")
        .withColumn("labels", json5.object_members(F.col("labels")))
        .withColumn(
            "fits",
            F.col("fits") & (F.col("exchange").isNull() | F.col("labels").isNotNull()),
        )
    )
    entries = _explode_last_entries(
        exchanges, "labels", ["file_name", "exchange"], "category", "label"
    )

    by_file = Window.partitionBy("file_name")
    is_valid_label = F.col("label").isNull() | json5.as_text(F.col("label")).isNotNull()
    is_entry = F.col("is_readable") & F.col("category").isNotNull()
    status = (
        F.when(is_entry, "ok")
        .when(F.col("is_missing"), "missing")
        .when(F.col("is_readable"), "empty")
        .otherwise("unreadable")
    )
    entry_cols = ("exchange", "category", "label")
    return (
        entries.withColumn(
            "is_readable", F.bool_and(F.col("fits") & is_valid_label).over(by_file)
        )
        .withColumn(
            "is_first", F.row_number().over(by_file.orderBy(is_entry.desc())) == 1
        )
        .filter(is_entry | F.col("is_first"))
        .withColumns(
            {name: F.when(is_entry, json5.as_text(F.col(name))) for name in entry_cols}
        )
        .withColumn("excluded", F.col("label").eqNullSafe(label))
        .select("file_name", *entry_cols, "excluded", status.alias("status"))
    )


def _explode_last_entries(
    df: DataFrame, map_col: str, parent_keys: list[str], key: str, value: str
) -> DataFrame:
    """Explode `map_col`, keeping the last entry per key. A null or empty map yields a null entry."""
    entries = df.select("*", F.posexplode_outer(map_col).alias("_at", key, value)).drop(
        map_col
    )
    dedup_window = Window.partitionBy(*parent_keys, key).orderBy(F.desc("_at"))
    ranked = entries.withColumn("_at", F.row_number().over(dedup_window))
    return ranked.filter(F.col("_at") == 1).drop("_at")


def filter_listed_stocks(contracts: DataFrame) -> DataFrame:
    return contracts.filter(
        (F.col("kind") == "stock") & F.col("exchange").isin(*STOCK_EXCHANGES)
    )


def filter_market_index(contracts: DataFrame, code: str = INDEX_CODE) -> DataFrame:
    return contracts.filter(
        (F.col("kind") == "index")
        & (F.col("exchange") == INDEX_EXCHANGE)
        & (F.col("code") == code)
    )


def exclude_index(df: DataFrame) -> DataFrame:
    return df.filter(F.col("code") != INDEX_CODE)


def filter_numeric_codes(contracts: DataFrame) -> DataFrame:
    """Keep codes made of ASCII digits only; letters mark preferred shares and the like."""
    return contracts.filter(F.col("code").rlike(r"^[0-9]+\z"))


def get_excluded_categories(
    categories: DataFrame, label: str = DERIVATIVES_LABEL
) -> DataFrame:
    return categories.filter(F.col("label") == label).select("exchange", "category")


def exclude_categories(contracts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop contracts whose category is excluded on their exchange. Unknown categories are kept."""
    return contracts.join(excluded, ["exchange", "category"], "anti").select(
        *contracts.columns
    )


def build_universe(
    contracts: DataFrame,
    categories: DataFrame,
    label: str = DERIVATIVES_LABEL,
    index_code: str = INDEX_CODE,
) -> DataFrame:
    """Return the contracts to ingest: ordinary stocks and the market index. Codes may repeat."""
    stocks = filter_numeric_codes(filter_listed_stocks(contracts))
    ordinary_stocks = exclude_categories(
        stocks, get_excluded_categories(categories, label)
    )
    return ordinary_stocks.unionByName(filter_market_index(contracts, index_code))


def universe_codes(contracts: DataFrame, categories: DataFrame) -> DataFrame:
    return build_universe(contracts, categories).select("code").distinct()


def full_catalog(contracts: DataFrame) -> DataFrame:
    """Return all listed stocks, regardless of code or category, and the market index."""
    return filter_listed_stocks(contracts).unionByName(filter_market_index(contracts))


def _precedence() -> Column:
    """Return a sort key for a code's entries: TSE stocks < OTC stocks < index, then by `seq`."""
    exchange_rank = F.array_position(F.lit(list(STOCK_EXCHANGES)), F.col("exchange"))
    return F.struct(F.col("kind") == "index", exchange_rank, "seq")


def order_by_code(contracts: DataFrame) -> DataFrame:
    """Add `sort_no`, the download order. Codes sort as strings: `0050` < `10000` < `1101`."""
    ranked = contracts.withColumn("_precedence", _precedence())
    return with_row_number(ranked, "sort_no", ["code", "_precedence"]).drop(
        "_precedence"
    )


def symbol_names(catalog: DataFrame) -> DataFrame:
    """Return one name per code, taken from its highest-precedence entry."""
    return catalog.groupBy("code").agg(F.max_by("name", _precedence()).alias("name"))


def catalog_conflicts(contracts: DataFrame) -> DataFrame:
    """Return the entries of codes listed with conflicting names, exchanges or categories.

    Null counts as a distinct value. `wins` flags the entry, if any, that supplies the code's name.
    """
    conflict_flags = {
        f"{name}_differs": F.min(F.struct(name)) != F.max(F.struct(name))
        for name in ("name", "exchange", "category")
    }
    code_stats = contracts.groupBy("code").agg(
        F.count("*").alias("entries"),
        *(flag.alias(name) for name, flag in conflict_flags.items()),
    )
    preferred_entries = (
        full_catalog(contracts)
        .groupBy("code")
        .agg(F.max(_precedence())["seq"].alias("winner"))
    )
    conflicts = code_stats.filter(F.greatest(*conflict_flags)).join(
        preferred_entries, "code", "left"
    )
    return lookup_join(contracts, conflicts, ["code"]).select(
        *(
            "seq",
            "code",
            "exchange",
            "kind",
            "name",
            "category",
            "entries",
            *conflict_flags,
        ),
        F.col("seq").eqNullSafe(F.col("winner")).alias("wins"),
    )


def get_listings(contracts: DataFrame) -> DataFrame:
    """Return each stock's exchange and category, taken from its highest-precedence entry."""
    listing = F.max_by(F.struct("exchange", "category"), _precedence())
    stocks = exclude_index(filter_listed_stocks(contracts))
    return (
        stocks.groupBy("code").agg(listing.alias("listing")).select("code", "listing.*")
    )
