"""Market risk metrics for each symbol over its full price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.statistics import has_variation
from flowlens.operators.joins import skew_join
from flowlens.operators.prices import ETH_SYMBOL, compute_daily_prices, read_candles
from flowlens.operators.series import day_ordered_window
from flowlens.sources.scratch import ScratchTable


def compute_risk_profile(
    prices: DataFrame, benchmark: str = ETH_SYMBOL, min_days: int = 10
) -> DataFrame:
    """Compute 5% value at risk and expected shortfall (both as returns), maximum drawdown and beta per symbol."""
    market_returns = prices.filter(F.col("symbol") == benchmark).selectExpr(
        "day", "daily_return AS market_return"
    )
    price = F.expr("if(price_usd > 0, price_usd, NULL)")
    cumulative_window = day_ordered_window(["symbol"]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    symbol_window = Window.partitionBy("symbol")
    paired_market = F.expr("if(daily_return IS NULL, NULL, market_return)")
    beta = F.try_divide(
        F.covar_samp("daily_return", paired_market),
        F.covar_samp(paired_market, paired_market),
    )
    return (
        skew_join(prices, market_returns, ["day"])
        .withColumns(
            {
                "drawdown": 1 - price / F.max(price).over(cumulative_window),
                "loss_rank": F.row_number().over(
                    symbol_window.orderBy(F.asc_nulls_last("daily_return"))
                ),
                "returns": F.count("daily_return").over(symbol_window),
            }
        )
        .groupBy("symbol")
        .agg(
            F.expr("count(daily_return) AS return_days"),
            F.expr("percentile(daily_return, 0.05) AS var_05"),
            F.expr(
                "avg(daily_return) FILTER (WHERE loss_rank <= ceil(returns / 20)) AS shortfall_05"
            ),
            F.expr("max(drawdown) AS max_drawdown"),
            F.when(
                (F.count(paired_market) >= min_days) & has_variation(paired_market),
                beta,
            ).alias("eth_beta"),
        )
    )


def price_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's tail risk, maximum drawdown and beta to ETH."""
    return compute_risk_profile(
        ScratchTable(
            compute_daily_prices(read_candles(spark, data_dir)).drop("rolling_vol_7d")
        ).frame
    )
