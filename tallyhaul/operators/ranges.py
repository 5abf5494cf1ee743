"""Count the values in each of many ranges without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhaul.operators.ordering import with_row_number

# On ties, range starts sort first and range ends last, which makes both bounds inclusive.
_START, _VALUE, _END = range(3)


def count_in_ranges(
    ranges: DataFrame, keys: Sequence[str], low: str, high: str, values: DataFrame
) -> DataFrame:
    """Return each range's unique `keys` and, as `holds`, its count of the single-column `values`.

    Bounds and values are sorted together once. A bound's overall row number minus its row number
    among the bounds is the number of values before it, so the cost does not depend on how much the
    ranges overlap. Null values are ignored, and a range with null or reversed bounds is empty.
    """
    bounds = ranges.selectExpr(
        f"struct({', '.join(keys)}) AS owner",
        f"stack(2, {low}, {_START}, IF({low} <= {high}, {high}, NULL), {_END}) AS (mark, kind)",
    )
    points = values.toDF("mark").dropna().withColumn("kind", lit(_VALUE))
    combined = bounds.unionByName(points, allowMissingColumns=True)
    ranked_bounds = with_row_number(combined, ["mark", "kind"], "place").filter(
        f"kind <> {_VALUE}"
    )
    count_expr = f"sum(IF(kind = {_END}, 1, -1) * (place - bound_place))"
    return (
        with_row_number(ranked_bounds, ["place"], "bound_place")
        .groupBy("owner")
        .agg(expr(f"greatest({count_expr}, 0) AS holds"))
        .select("owner.*", "holds")
    )
