"""Declared schemas of the input tables.

Jobs read their sources with these schemas instead of inferring them, so a
drifting file or database column fails loudly instead of changing types.
"""

from __future__ import annotations

WEEKLY_SALES = "regionid STRING, product STRING, yearweek STRING, qty DOUBLE"

PROMO_ITEM_SALES = (
    "regionid STRING, productgroup STRING, product STRING, item STRING, yearweek STRING, "
    "year STRING, week STRING, qty DOUBLE, holiday STRING, hclus STRING, promotion STRING, "
    "pro_percent DOUBLE"
)

GROUP_SALES_RAW = "regionid STRING, productgroup STRING, yearweek STRING, qty STRING"

GROUP_VOLUME = "regionid STRING, productgroup STRING, yearweek STRING, volume DECIMAL(15,3)"

PRODUCT_MASTER = "product_id STRING, product_name STRING"

GROUP_MASTER = "productid STRING, productname STRING"

REGION_MASTER = "regionid STRING, regionname STRING"

ITEM_PRICES = "item STRING, price DOUBLE"

MEMO_LINES = "value STRING"

TABLES: dict[str, str] = {
    "weekly_sales": WEEKLY_SALES,
    "promo_item_sales": PROMO_ITEM_SALES,
    "group_sales_raw": GROUP_SALES_RAW,
    "group_volume": GROUP_VOLUME,
    "product_master": PRODUCT_MASTER,
    "group_master": GROUP_MASTER,
    "region_master": REGION_MASTER,
    "item_prices": ITEM_PRICES,
    "memo_lines": MEMO_LINES,
}


def schema_of(table: str) -> str:
    """The declared schema of a named input table, as Spark DDL."""
    return TABLES[table]
