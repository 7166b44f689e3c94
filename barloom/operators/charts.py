"""Convert query results with arbitrary schemas into chart points.

Results for all statements share one table (see ``operators.results``), so any number of them can
be charted in a single query plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    lower,
    nullif,
    size,
    struct,
    transform,
    when,
)

from barloom.functions.cells import cell_day, cast_and_filter_numeric, two_decimals
from barloom.operators.keyed import with_global_row_number, salted_join
from barloom.operators.monthly import PCT
from barloom.operators.rankings import round_for_ranking
from barloom.operators.results import as_cells, for_each_question
from barloom.sources.scratch import stage

DATE_COLUMNS = ("date", "month_start_date")
POINT_COLUMNS = ["kind", "series", "x", "y"]

_CHART_KEY = ["statement_id", "wants_ranking"]


def choose_charts(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Add the chart ``kind`` and its column indices to each (``statement_id``, ``wants_ranking``).

    The first matching kind is used: ``ranking`` if requested and the result has tickers and
    percentages, ``multi_line`` for time series with multiple tickers, ``line`` for other time
    series, otherwise ``bar``. It is null if the result is empty or lacks the required columns.
    """
    return salted_join(
        requests,
        _infer_layouts(results),
        _CHART_KEY,
        "left",
        spread_by=requests.columns,
    )


def build_chart_points(charts: DataFrame, results: DataFrame) -> DataFrame:
    """Build the points for each question's chart, one per result row with a numeric y value.

    The output has ``POINT_COLUMNS``, the question's ``subject``, the ``measure`` plotted as y, and
    rendering columns. ``position`` is 1-based and orders bars by descending value and lines by
    series and x. ``is_up`` and ``label`` are null only for ``line`` charts of non-percentage
    values. Each chart is computed once, even if several questions share it.
    """
    valid_charts = charts.filter(col("kind").isNotNull())
    layouts = valid_charts.select(
        *_CHART_KEY, "kind", "series_at", "x_at", "y_at"
    ).distinct()
    joined_df = salted_join(
        results, layouts, ["statement_id"], "inner", spread_by=["row_no"]
    )
    with_measure = joined_df.withColumn("measure", lower(get("columns", col("y_at"))))
    kind, y = col("kind"), col("y")
    bar_order = when(kind.isin("ranking", "bar"), round_for_ranking("y")).desc()
    sort_keys = [
        *_CHART_KEY,
        bar_order,
        asc_nulls_last("series"),
        asc_nulls_last("x"),
        y,
    ]
    points = with_global_row_number(
        _extract_points(with_measure, *_CHART_KEY, "measure"), sort_keys
    )
    chart_offsets = points.groupBy(_CHART_KEY).agg(F.min("position").alias("first"))
    question_charts = salted_join(
        valid_charts.select("question_id", "subject", *_CHART_KEY),
        chart_offsets,
        _CHART_KEY,
        "inner",
        ["question_id"],
    )

    is_percentage = kind.isin("ranking", "multi_line") | col("measure").contains("pct")
    unit = when(is_percentage, "%").when(kind == "bar", "")
    return for_each_question(stage(question_charts), points, _CHART_KEY).select(
        "question_id",
        (col("position") - col("first") + 1).alias("position"),
        *("kind", "subject", "measure", "series", "x", "y"),
        when(unit.isNotNull(), y > 0).alias("is_up"),
        concat(two_decimals(y), unit).alias("label"),
    )


def build_chart_series(result: DataFrame, wants_ranking: bool = False) -> DataFrame:
    """Build the chart points for a single query result, or no rows if it cannot be charted."""
    results = stage(as_cells(result)).withColumn("statement_id", lit(""))
    layout = _infer_layouts(results).filter(col("wants_ranking") == wants_ranking)
    return _extract_points(results.join(broadcast(layout), "statement_id"))


def _extract_points(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    series, x, y = (get("cells", col(f"{axis}_at")) for axis in ("series", "x", "y"))
    x_date = when(col("kind").isin("line", "multi_line"), cell_day(x).cast("string"))
    points = df.select(
        *passthrough_cols,
        "kind",
        series.alias("series"),
        coalesce(x_date, x).alias("x"),
        y.alias("y"),
    )
    return cast_and_filter_numeric(points, "y")


def _infer_layouts(results: DataFrame) -> DataFrame:
    """Infer up to two chart layouts per statement, one for each value of ``wants_ranking``."""
    ticker_at = _find_column_index(lambda name: name == "ticker")
    pct_at = _find_column_index(lambda name: name == PCT)
    date_at = _find_column_index(lambda name: name.isin(*DATE_COLUMNS))
    close_at = _find_column_index(lambda name: name.contains("close"))
    value_at = _find_column_index(lambda name: ~name.isin("ticker", *DATE_COLUMNS))
    second_at = when(size("columns") > 1, 1)
    is_ranking = col("wants_ranking") & ticker_at.isNotNull() & pct_at.isNotNull()
    layout = (
        when(is_ranking, _layout_struct("ranking", ticker_at, pct_at))
        .when(
            date_at.isNotNull() & col("several_tickers"),
            _layout_struct(
                "multi_line", date_at, coalesce(pct_at, close_at), series_at=ticker_at
            ),
        )
        .when(date_at.isNotNull(), _layout_struct("line", date_at, value_at))
        .otherwise(_layout_struct("bar", lit(0), second_at))
    )
    ticker = struct(get("cells", ticker_at))
    return (
        results.groupBy("statement_id", "columns")
        .agg((F.min(ticker) != F.max(ticker)).alias("several_tickers"))
        .withColumn("wants_ranking", explode(lit([False, True])))
        .select("statement_id", "wants_ranking", inline(array(layout)))
        .filter(col("y_at").isNotNull())
    )


def _find_column_index(predicate: Callable[[Column], Column]) -> Column:
    """Return the 0-based index of the first column whose lowercased name matches, or null."""
    matches = transform("columns", lambda name: predicate(lower(name)))
    return (nullif(array_position(matches, True), lit(0)) - 1).cast("int")


def _layout_struct(
    kind: str, x_at: Column, y_at: Column, series_at: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        lit(series_at).cast("int").alias("series_at"),
        x_at.alias("x_at"),
        y_at.alias("y_at"),
    )
