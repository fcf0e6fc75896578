"""Which purchase each sold share came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tax_lots(ledger: DataFrame) -> DataFrame:
    """Sales matched with purchases, first in, first out: account, ticker, sale_id, buy_id,
    sold_on, bought_on, shares, proceeds, cost, gain.

    The n-th share sold is the n-th share bought, even if it was bought later. Shares sold
    beyond all purchases give one row without a purchase.

    Purchases and sales each cover a line of numbered shares without gaps. Every trade ends
    at some number, and between two neighbouring ends all shares belong to one purchase and
    one sale: the next to end on either side. So no pairs are tried, and the ledger is
    shuffled once. Numbers are decimals, so ends that should meet do.
    """
    pair = ["account", "ticker"]
    rows = (ledger.select(*pair, "entry_id", "trade_time", F.expr("try_cast(quantity AS decimal(28, 6))").alias("moved"),
                          F.coalesce("price", F.lit(0.0)).alias("price"), F.coalesce("commission", F.lit(0.0)).alias("fee"))
            .where("account is not null and ticker is not null and moved != 0").repartition(*pair))
    bought = F.col("moved") > 0
    so_far = (Window.partitionBy(*pair, bought).orderBy("trade_time", "entry_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    trade = F.struct("entry_id", F.to_date("trade_time").alias("day"), F.abs("moved").cast("double").alias("shares"), "price", "fee")
    ends = rows.select(*pair, F.sum(F.abs("moved")).over(so_far).alias("end"), bought.alias("bought"), trade.alias("trade"))
    marks = ends.groupBy(*pair, "end").agg(F.max(F.when(F.col("bought"), F.col("trade"))).alias("buy"),
                                           F.max(F.when(~F.col("bought"), F.col("trade"))).alias("sale"))
    down = Window.partitionBy(*pair).orderBy(F.desc("end"))
    from_here_on = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begin = F.coalesce(F.lead("end").over(down), F.lit(0))
    pieces = marks.select(*pair, (F.col("end") - begin).cast("double").alias("shares"),
                          F.last("sale", True).over(from_here_on).alias("sale"), F.last("buy", True).over(from_here_on).alias("buy"))
    shares = F.col("shares")
    proceeds = shares * F.col("sale.price") - F.col("sale.fee") * shares / F.col("sale.shares")
    cost = shares * F.col("buy.price") + F.col("buy.fee") * shares / F.col("buy.shares")
    return pieces.where("sale is not null").select(
        *pair, F.col("sale.entry_id").alias("sale_id"), F.col("buy.entry_id").alias("buy_id"), F.col("sale.day").alias("sold_on"),
        F.col("buy.day").alias("bought_on"), "shares", proceeds.alias("proceeds"), cost.alias("cost"), (proceeds - cost).alias("gain"))
