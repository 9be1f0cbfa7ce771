"""Every state that each clean trade has had, with when it began and ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marktide.operators.dedupe import keep_first
from marktide.plans.bronze import BRONZE_TRADES_STAGE, TRADE_KEYS, trade_rank
from marktide.plans.silver import CAST_TRADE_FIELDS_STAGE, FLAGGED_TRADES_STAGE, flag_trades, silver_chain

#: What a state consists of; a message that repeats all of it begins none.
STATE_COLUMNS = ("version", "symbol", "side", "qty", "price", "trade_ts", "book")


#: The moments of a trade are numbered from 0 and lie in blocks of 1, 2, 4, ... moments. A message that holds from
#: moment ``no`` until moment ``until`` fills few blocks, at most two of each size.
_FILLED_BLOCKS = """
flatten(transform(sequence(0, length(bin(until - no)) - 1), size ->
  transform(
    filter(
      array(shiftright(no - 1, size) + 1, shiftright(until, size) - 1),
      (block, side) -> block % 2 = 1 - side AND shiftright(no - 1, size) + 1 < shiftright(until, size)),
    block -> struct(size, block, state, CAST(NULL AS timestamp) AS moment))))
"""
#: Every block that the moment ``no`` lies in, one of each size.
_BLOCKS_AROUND = """
transform(sequence(0, length(bin(moments)) - 1), size ->
  struct(size, shiftright(no, size) AS block, CAST(NULL AS {state}) AS state, moment))
"""


def clean_trade_history(feed: DataFrame, known: DataFrame) -> DataFrame:
    """One row per trade and unbroken stretch of time in which the clean trades hold it unchanged.

    Each message makes its version what it is until the next message of that
    version. At every moment at which something arrives for a trade, the
    highest version that is valid then is the trade's state; it may be absent
    when a re-sent message spoils the only valid version. Messages of one
    moment take effect together.

    Placeholder ids such as ``N/A`` can stand on a large share of the feed, so
    messages and moments of a trade are never paired. Both are laid out in blocks
    of moments and meet there, which takes a few rows for each of them.
    """
    named = feed.where("trade_id != '' and version is not null").repartition("trade_id")
    messages = flag_trades(keep_first(named, [*TRADE_KEYS, "received_at"], trade_rank()), known)
    state = F.struct(
        "version", "symbol", "side", F.col("qty_cast").alias("qty"), F.col("price_cast").alias("price"),
        F.col("ts_cast").alias("trade_ts"), "book",
    )
    trade = Window.partitionBy("trade_id")
    numbered = messages.select(
        *TRADE_KEYS,
        F.col("received_at").alias("moment"),
        F.when(F.col("rejection_reason") == "", state).alias("state"),
        (F.dense_rank().over(trade.orderBy("received_at")) - 1).alias("no"),
    ).withColumn("moments", F.max("no").over(trade) + 1)
    next_of_version = F.lead("no").over(Window.partitionBy(*TRADE_KEYS).orderBy("moment"))
    held = numbered.withColumn("until", F.coalesce(next_of_version, "moments"))

    around = F.expr(_BLOCKS_AROUND.format(state=held.schema["state"].dataType.simpleString()))
    filled = F.when(F.col("state").isNotNull(), F.expr(_FILLED_BLOCKS))
    met = held.select("trade_id", F.inline(F.concat(around, F.coalesce(filled, F.array()))))
    # the greatest struct is that of the highest version; NULL where no version is valid
    highest = F.max("state").over(Window.partitionBy("trade_id", "size", "block"))
    met = met.withColumn("state", highest).where("moment is not null")
    states = met.groupBy("trade_id", "moment").agg(F.max("state").alias("state"))
    ordered = trade.orderBy("moment")
    turns = states.withColumn("before", F.lag("state").over(ordered)).where(~F.col("state").eqNullSafe(F.col("before")))
    stretches = turns.withColumn("known_to", F.lead("moment").over(ordered)).where("state is not null")
    return stretches.select("trade_id", *[F.col(f"state.{c}") for c in STATE_COLUMNS], F.col("moment").alias("known_from"), "known_to")


# The clean trade of every moment, looked up anew among all messages received until then.
_MESSAGES = BRONZE_TRADES_STAGE[1].replace("PARTITION BY trade_id, version", "PARTITION BY trade_id, version, received_at")
_STATES = """
SELECT trade_id, moment, arg_max(state, state.version) FILTER (valid) AS state
FROM (
  SELECT m.trade_id, m.moment, f.rejection_reason = '' AS valid,
         {'version': f.version, 'symbol': f.symbol, 'side': f.side, 'qty': f.qty_cast, 'price': f.price_cast,
          'trade_ts': f.ts_cast, 'book': f.book} AS state
  FROM (SELECT DISTINCT trade_id, received_at AS moment FROM trade_feed) m
  JOIN flagged_messages f ON f.trade_id = m.trade_id AND f.received_at <= m.moment
  QUALIFY row_number() OVER (PARTITION BY m.trade_id, m.moment, f.version ORDER BY f.received_at DESC) = 1
)
GROUP BY trade_id, moment
"""
_TURNS = "SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY trade_id ORDER BY moment)"
CLEAN_TRADE_HISTORY_SQL = silver_chain(
    """
SELECT trade_id, state.version, state.symbol, state.side, state.qty, state.price, state.trade_ts, state.book,
       moment AS known_from, known_to
FROM (SELECT *, lead(moment) OVER (PARTITION BY trade_id ORDER BY moment) AS known_to FROM turns)
WHERE state IS NOT NULL
""",
    (
        ("messages", _MESSAGES),
        ("cast_messages", CAST_TRADE_FIELDS_STAGE[1].replace("bronze_trades", "messages")),
        ("flagged_messages", FLAGGED_TRADES_STAGE[1].replace("cast_trade_fields", "cast_messages")),
        ("states", _STATES),
        ("turns", _TURNS),
    ),
)
