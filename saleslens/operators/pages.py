"""The figures of a dashboard page for every request at once.

A request selects lines by region and category. All its figures can be put
together from those of (region, category) cells: sums, counts, and the moments
of a trend line. ``dashboard_cells`` works them out in one scan, for whole
cells and per month, state and product of each. The result is bounded by the
sizes of those dimensions, not by the number of lines, and any number of
requests, batches of them or panels reads it instead of the lines.

Distinct orders don't add up over cells, since an order can touch several.
They are counted by the set of cells that they touch.

Requests are reduced to their distinct selections first, and those to the
distinct sets of cells that they pick, so the figures of a set are worked out
once however many requests there are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.functions.expressions import as_amount
from saleslens.functions.moments import merged_moments
from saleslens.operators.topk import top_k_per_group
from saleslens.workspace import stored


class DashboardCells(NamedTuple):
    """``figures``: one row per (region, category, part, item), where part is
    ``all``, ``month``, ``state`` or ``product``. ``orders``: the number of
    orders for each set of cells that orders touch."""

    figures: DataFrame
    orders: DataFrame


def dashboard_cells(lines: DataFrame) -> DashboardCells:
    """Reduce cleaned lines to figures that can be added up for any selection.
    Amounts are summed in decimals, so sums are the same in any order."""
    parts = {"month": "order_yearmonth", "state": "state", "product": "product_name"}
    cell = ["region", "category"]
    both = F.col("discount").isNotNull() & F.col("profit").isNotNull()
    grouped = (
        lines.withColumn("_x", F.when(both, F.col("discount"))).withColumn("_y", F.when(both, F.col("profit")))
        .groupingSets([cell, *[[*cell, c] for c in parts.values()]], *cell, *parts.values())
    )
    figures = grouped.agg(
        F.grouping_id().alias("_set"),
        *[F.sum(as_amount(c)).alias(c) for c in ("sales", "profit", "quantity")],
        F.sum("discount").alias("discount"), F.count("discount").alias("n_discounts"),
        F.count("_x").alias("n"), F.avg("_x").alias("x_mean"), F.avg("_y").alias("y_mean"),
        F.regr_sxx("_y", "_x").alias("xx"), F.regr_syy("_y", "_x").alias("yy"), F.regr_sxy("_y", "_x").alias("xy"),
        F.min("_x").alias("x_min"), F.max("_x").alias("x_max"), F.min("_y").alias("y_min"), F.max("_y").alias("y_max"),
    )
    # In the set's number, the bits of columns that it doesn't group by are 1.
    part, item = F.lit("all"), F.lit(None).cast("string")
    for place, (name, column) in enumerate(reversed(parts.items())):
        own = F.col("_set") == 7 - 2**place
        part, item = F.when(own, name).otherwise(part), F.when(own, F.col(column)).otherwise(item)
    figures = figures.select(*cell, part.alias("part"), item.alias("item"),
                             *[c for c in figures.columns if c not in (*cell, *parts.values(), "_set")])
    orders = (
        lines.where("order_id is not null").select("order_id", F.struct(*cell).alias("cell")).distinct()
        .groupBy("order_id").agg(F.array_sort(F.collect_list("cell")).alias("touched"))
        .groupBy("touched").agg(F.count("*").alias("orders"))
    )
    return DashboardCells(figures, orders)


# --- selections ------------------------------------------------------------------


def _with_selection(requests: DataFrame) -> DataFrame:
    """Requests with their lists as sorted sets of values and a text that is
    equal for equal selections. A null list selects all and stays null."""
    as_set = lambda c: F.array_sort(F.array_distinct(F.array_compact(c)))
    return (requests.select("request_id", as_set("regions").alias("regions"), as_set("categories").alias("categories"))
            .withColumn("selection", F.to_json(F.struct("regions", "categories"))))


def _wanted(values: str) -> Column:
    """Join keys of a list: its values, or one key for all if it is null."""
    return F.when(F.col(values).isNull(), F.array(_key(True, F.lit("")))).otherwise(
        F.transform(values, lambda x: _key(False, x)))


def _offered(value: str) -> Column:
    """Join keys of a cell: its value, unless null, and the one for all."""
    own = F.when(F.col(value).isNotNull(), _key(False, F.col(value)))
    return F.array_compact(F.array(_key(True, F.lit("")), own))


def _key(all_values: bool, value: Column) -> Column:
    return F.struct(F.lit(all_values).alias("all"), value.alias("value"))


def _selected_cells(selections: DataFrame, cells: DashboardCells) -> DataFrame:
    """(selection, region, category) for every cell that a selection picks."""
    asked = (selections.select("selection", F.explode(_wanted("regions")).alias("r"), "categories")
             .select("selection", "r", F.explode(_wanted("categories")).alias("c")))
    offered = (cells.figures.where("part = 'all'").select("region", "category", F.explode(_offered("region")).alias("r"))
               .select("*", F.explode(_offered("category")).alias("c")))
    return asked.join(offered, ["r", "c"]).select("selection", "region", "category")


def _figures(picked: DataFrame, cells: DashboardCells, part: str) -> DataFrame:
    """Figures of one part of the cells, for every selection that picks them."""
    own = picked.select("selection", F.col("region").alias("_region"), F.col("category").alias("_category"))
    same = F.col("region").eqNullSafe(F.col("_region")) & F.col("category").eqNullSafe(F.col("_category"))
    return cells.figures.where(F.col("part") == part).join(own, same).drop("_region", "_category")


# --- panels: figures per selection ------------------------------------------------


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c)


def _kpis(picked: DataFrame, cells: DashboardCells) -> DataFrame:
    sums = _figures(picked, cells, "all").groupBy("selection").agg(
        _total("sales"), _total("profit"), F.sum("discount").alias("discount"), F.sum("n_discounts").alias("n"))
    touching = cells.orders.select("touched", "orders", F.explode("touched").alias("cell"))
    same = (F.col("cell.region").eqNullSafe(F.col("region")) & F.col("cell.category").eqNullSafe(F.col("category")))
    orders = (touching.join(picked, same).select("selection", "touched", "orders").distinct()
              .groupBy("selection").agg(F.sum("orders").alias("orders")))
    margin = F.when(F.col("sales") == 0, 0.0).otherwise(F.try_divide("profit", "sales") * 100)
    return sums.join(orders, "selection", "left").select(
        "selection", F.col("sales").alias("total_sales"), F.col("profit").alias("total_profit"),
        margin.alias("profit_margin_pct"), "orders", (F.try_divide("discount", "n") * 100).alias("avg_discount_pct"))


def _sums(part: str, item: str, measures: list[str]) -> Callable[[DataFrame, DashboardCells], DataFrame]:
    def panel(picked: DataFrame, cells: DashboardCells) -> DataFrame:
        named = _figures(picked, cells, part).withColumn("item", F.col("category" if part == "all" else "item"))
        return (named.where("item is not null").groupBy("selection", F.col("item").alias(item))
                .agg(*[_total(m) for m in measures]))

    return panel


def _trend(picked: DataFrame, cells: DashboardCells) -> DataFrame:
    parts = _figures(picked, cells, "all").where("category is not null")
    ends = [F.min(c).cast("double").alias(c) for c in ("x_min", "y_min")] + [F.max(c).cast("double").alias(c) for c in ("x_max", "y_max")]
    fitted = merged_moments(parts, ["selection", "category"], *ends).withColumn(
        "slope", F.when(F.col("x_min") < F.col("x_max"), F.try_divide("xy", "xx")))
    return fitted.select(
        "selection", "category", "n", "slope", (F.col("y_mean") - F.col("slope") * F.col("x_mean")).alias("intercept"),
        F.when(F.col("y_min") < F.col("y_max"), F.try_divide(F.col("slope") * F.col("xy"), F.col("yy"))).alias("r2"),
        "x_min", "x_max")


def deal_products(figures: DataFrame, sets: int, most: int = 1_000_000) -> DataFrame:
    """Figures per product, dealt by product so that a task has at most about
    ``most`` rows when each of them is added up for ``sets`` sets of cells."""
    products = figures.where("part = 'product'")
    parts = max(figures.sparkSession.sparkContext.defaultParallelism, products.count() * sets // most)
    return products.repartition(parts, "item")


def _products(k: int) -> Callable[[DataFrame, DashboardCells], DataFrame]:
    sums = _sums("product", "product_name", ["sales", "profit", "quantity"])
    order = [F.col("sales").desc(), F.col("product_name").asc()]

    def panel(picked: DataFrame, cells: DashboardCells) -> DataFrame:
        # Each task adds up its own products and passes on k of them per set.
        picked = stored(picked, "cell_sets")
        sets = picked.select("selection").distinct().count()
        dealt = cells._replace(figures=deal_products(cells.figures, sets))
        return top_k_per_group(sums(picked, dealt), ["selection"], order, k, "product_rank").select(
            "selection", "product_rank", "product_name", "sales", "profit", "quantity")

    return panel


_MONTHS = _sums("month", "order_yearmonth", ["sales"])
_STATES = _sums("state", "state", ["profit"])
_CATEGORIES = _sums("all", "category", ["sales", "profit"])


def _per_request(requests: DataFrame, cells: DashboardCells, panel, how: str = "inner") -> DataFrame:
    asked = _with_selection(requests)
    picked = (_selected_cells(asked.dropDuplicates(["selection"]), cells)
              .groupBy("selection").agg(F.array_sort(F.collect_list(F.struct("region", "category"))).alias("cells"))
              .withColumn("picked", F.unhex(F.md5(F.to_json("cells")))))
    different = picked.dropDuplicates(["picked"]).select(F.col("picked").alias("selection"), F.inline("cells"))
    figures = panel(different, cells).withColumnRenamed("selection", "picked")
    return (asked.select("request_id", "selection").join(picked.select("selection", "picked"), "selection", how)
            .join(figures, "picked", how).drop("selection", "picked"))


def slice_kpis_per_request(requests: DataFrame, cells: DashboardCells) -> DataFrame:
    """Total sales, profit, margin, distinct orders and mean discount of every
    request, one row each, also when nothing is selected."""
    nothing = {"total_sales": 0.0, "total_profit": 0.0, "profit_margin_pct": 0.0, "orders": 0}
    return _per_request(requests, cells, _kpis, "left").fillna(nothing)


def slice_monthly_sales_per_request(requests: DataFrame, cells: DashboardCells) -> DataFrame:
    """Sales per (request, order month)."""
    return _per_request(requests, cells, _MONTHS)


def slice_state_profit_per_request(requests: DataFrame, cells: DashboardCells) -> DataFrame:
    """Profit per (request, state), for the map of each request."""
    return _per_request(requests, cells, _STATES)


def slice_category_totals_per_request(requests: DataFrame, cells: DashboardCells) -> DataFrame:
    """Sales and profit per (request, category)."""
    return _per_request(requests, cells, _CATEGORIES)


def discount_profit_trend_per_request(requests: DataFrame, cells: DashboardCells) -> DataFrame:
    """The least-squares line of profit on discount per (request, category)."""
    return _per_request(requests, cells, _trend)


def slice_top_products_per_request(requests: DataFrame, cells: DashboardCells, k: int = 10) -> DataFrame:
    """The k best-selling product names of each request."""
    return _per_request(requests, cells, _products(k))


def dashboard_pages(requests: DataFrame, cells: DashboardCells, k: int = 10) -> DataFrame:
    """Whole pages as one long table: request_id, panel, item, measure, value.

    ``item`` names the row of the panel: a month, state, category or product,
    and ``all`` for the headline figures. A request that selects nothing has
    only those."""
    panels = {
        "kpis": (F.lit("all"), slice_kpis_per_request(requests, cells)),
        "months": ("order_yearmonth", slice_monthly_sales_per_request(requests, cells)),
        "states": ("state", slice_state_profit_per_request(requests, cells)),
        "categories": ("category", slice_category_totals_per_request(requests, cells)),
        "trend": ("category", discount_profit_trend_per_request(requests, cells)),
        "products": ("product_name", slice_top_products_per_request(requests, cells, k)),
    }
    long = []
    for name, (item, rows) in panels.items():
        measures = [c for c in rows.columns if c not in ("request_id", item if isinstance(item, str) else "")]
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        item = F.col(item) if isinstance(item, str) else item
        long.append(rows.select("request_id", F.lit(name).alias("panel"), item.alias("item"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, long)
