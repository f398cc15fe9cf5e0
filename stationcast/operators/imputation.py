"""Per-station median imputation of missing daily measures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stationcast.operators.windows import STATION_KEY


def impute_medians(
    daily_df: DataFrame,
    columns: Sequence[str],
    cutoff: date | None = None,
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Fill nulls with the month-of-year median, then the median of the partially imputed column.

    Medians are exact and computed per series, using only days before `cutoff` if given. All-null
    columns stay null. `filled_monthly` and `filled_overall` count the values imputed in each row
    by each step.
    """
    cutoff_filter = f"date < DATE '{cutoff}'" if cutoff else "true"

    def fill_nulls(df: DataFrame, partition_by: str, count_column: str) -> DataFrame:
        medians = [
            f"median(if({cutoff_filter}, {c}, NULL)) OVER (PARTITION BY {partition_by}) AS median_{c}"
            for c in columns
        ]
        filled = [
            f"coalesce({c}, median_{c}) AS {c}" if c in columns else c
            for c in df.columns
        ]
        count_terms = "".join(
            f" + int({c} IS NULL AND median_{c} IS NOT NULL)" for c in columns
        )
        return df.selectExpr("*", *medians).selectExpr(
            *filled, f"0{count_terms} AS {count_column}"
        )

    keys_sql = ", ".join(keys)
    with_month = daily_df.selectExpr("*", "month(date) AS month_of_year")
    monthly_imputed = fill_nulls(
        with_month, f"{keys_sql}, month_of_year", "filled_monthly"
    )
    return fill_nulls(monthly_imputed.drop("month_of_year"), keys_sql, "filled_overall")
