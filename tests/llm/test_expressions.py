from itertools import accumulate

from pyspark.sql.functions import col

from barloom.llm.expressions import prefix_sums
from tests.support import make_df, rows_of


def test_prefix_sums_returns_running_totals(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 7, 8, 9, 300)]
    totals_df = make_df(spark, "a array<int>", [(a,) for a in arrays]).select(
        prefix_sums(col("a"))
    )
    assert rows_of(totals_df) == [(list(accumulate(a)),) for a in arrays]
