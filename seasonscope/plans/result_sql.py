"""SQL stating what each job returns, in the DuckDB dialect over
views named like the input tables.  The tests run it on small table folders
and compare it with the Spark jobs; jobs whose result SQL cannot state
exactly (tree and forest models, streams, exports' side effects) have none.

Most statements are ``sql/<job>.sql`` files beside this module; the
seasonality and forecast ones are constants in ``seasonality`` and ``outlook``.
"""

from __future__ import annotations

from pathlib import Path

from seasonscope.plans import outlook, seasonality

SQL_DIR = Path(__file__).parent / "sql"

_SEASONALITY = {
    "seasonality_moving_average": seasonality.SEASONALITY_MOVING_AVERAGE_SQL,
    "seasonality_two_products": seasonality.SEASONALITY_TWO_PRODUCTS_SQL,
    "seasonality_with_region_names": seasonality.SEASONALITY_WITH_REGION_NAMES_SQL,
    "seasonality_refined": seasonality.SEASONALITY_REFINED_SQL,
    "seasonality_refined_unrounded": seasonality.SEASONALITY_REFINED_UNROUNDED_SQL,
    "refined_series_detail": seasonality.REFINED_SERIES_DETAIL_SQL,
    "seasonality_rounded_mean": seasonality.SEASONALITY_ROUNDED_MEAN_SQL,
    "seasonality_mean": seasonality.SEASONALITY_MEAN_SQL,
    "seasonality_named_report": seasonality.SEASONALITY_NAMED_REPORT_SQL,
    "band_clamp_report": seasonality.BAND_CLAMP_REPORT_SQL,
    "seasonal_sales_forecast": outlook.SEASONAL_SALES_FORECAST_SQL,
    "seasonal_forecast_backtest": outlook.SEASONAL_FORECAST_BACKTEST_SQL,
}


def result_sql(name: str) -> str:
    """The result SQL of job ``name``."""
    if name in _SEASONALITY:
        return _SEASONALITY[name]
    return (SQL_DIR / f"{name}.sql").read_text()


def all_result_sql() -> dict[str, str]:
    """Every job name with result SQL, mapped to that SQL."""
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    out.update(_SEASONALITY)
    return out
