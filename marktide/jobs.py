"""Runnable jobs over a data folder of raw inputs, one per published result.

Each job takes a session and the folder holding the raw inputs (see
:mod:`marktide.sources.inputs`) and returns a DataFrame. Jobs whose result is
a stored table run the layers into a fresh set of tables under the shared
folder named by ``spark.checkpoint.dir`` and return the table as stored;
reports compose the layer rows lazily and let Spark plan them as one query.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktide.operators.upsert import upsert_plain
from marktide.plans import (
    audit,
    bars,
    bulk_load,
    correlations,
    estimates,
    features,
    history,
    intake,
    intraday,
    lots,
    repair,
    reports,
    restatements,
    risk,
    trials,
)
from marktide.plans.batch import backfill, month_ends
from marktide.plans.batch import compact_tables as compact_all
from marktide.plans.batch import run_daily_batch as run_batch
from marktide.plans.batch import table_dictionary as dictionary_of
from marktide.plans.bronze import merge_prices, merge_trades
from marktide.plans.bronze import load_bronze_prices as load_prices
from marktide.plans.bronze import load_bronze_trades as load_trades
from marktide.plans.delta import apply_arrivals
from marktide.plans.gold import book_positions as positions_of
from marktide.plans.gold import build_gold
from marktide.plans.gold import daily_pnl as pnl_of
from marktide.plans.layout import (
    BRONZE_PRICES,
    BRONZE_TRADES,
    GOLD_PNL,
    GOLD_POSITIONS,
    SILVER_CLEAN,
    SILVER_PRICES,
    SILVER_QUARANTINE,
)
from marktide.plans import silver as silver_layer
from marktide.plans.silver import build_silver
from marktide.session import fresh_folder, pin_session
from marktide.sources.bulk import read_bulk_bars as bulk_bars_of
from marktide.sources.inputs import read_input
from marktide.sources.landing import landed_price_bars as bars_of
from marktide.sources.landing import screen_landing as screen_of
from marktide.sources.tables import CODEC, Lakehouse

DEFAULT_CATALOG = "workspace"
DEFAULT_ENV = "dev"
DEFAULT_RUN_DATE = "2025-01-02"
WINDOW_END = date(2024, 6, 28)
RESTATED_YEAR = 2024
SENTINEL_SYMBOL = "QQXQQ.US"
SAMPLE_SEED = 7
#: Two runs in a row, of the last trading days.
NIGHTLY_RUNS = (datetime(2024, 12, 31, 7, tzinfo=timezone.utc), datetime(2025, 1, 2, 7, tzinfo=timezone.utc))
PLAIN_UPSERT_SPLIT = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Stages stored once by jobs whose plans read them more than once: marks read
# the clean trades twice (lookups and join back) and bronze prices twice
# (known tickers and silver bars); funnels read bronze trades several times.
MARK_STAGES = ("bronze_prices", "clean")
TRADE_STAGES = ("bronze_prices", "bronze_trades")
PRICE_STAGES = ("bronze_prices",)


class Layers:
    """The layer rows of one data folder, composed for one job.

    Stages named in ``keep`` (any of ``bronze_prices``, ``bronze_trades``,
    ``clean``) are written once as Parquet under a fresh folder in the shared
    location and read back. A job keeps the stages its plan would otherwise
    compute twice: the write cuts their lineage, and later branches scan
    stored columns instead of repeating the parse and shuffles that made
    them. Stages read once stay lazy so Catalyst plans them with their
    consumer.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, at: datetime | None = None, keep: tuple[str, ...] = ()
    ):
        pin_session(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.at = at or datetime.now(timezone.utc)
        self.keep = frozenset(keep)
        self._folder: str | None = None

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        if name not in self.keep:
            return df
        if self._folder is None:
            self._folder = fresh_folder(self.spark, "stages")
        path = f"{self._folder}/{name}"
        df.write.option("compression", CODEC).parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def bars(self) -> DataFrame:
        return bars_of(self.input("landed_files"))

    @cached_property
    def bronze_prices(self) -> DataFrame:
        return self._stored(merge_prices(None, self.bars, self.at), "bronze_prices")

    @cached_property
    def bronze_trades(self) -> DataFrame:
        return self._stored(merge_trades(None, self.input("trade_feed"), self.at), "bronze_trades")

    @cached_property
    def known(self) -> DataFrame:
        return silver_layer.stored_symbols(self.bronze_prices)

    @cached_property
    def flagged(self) -> DataFrame:
        return silver_layer.flag_trades(self.bronze_trades, self.known)

    @cached_property
    def silver_prices(self) -> DataFrame:
        return silver_layer.silver_prices(self.bronze_prices)

    @cached_property
    def quarantine(self) -> DataFrame:
        return silver_layer.quarantine(self.flagged, self.at)

    @cached_property
    def clean(self) -> DataFrame:
        return self._stored(silver_layer.clean_trades(self.flagged), "clean")

    @cached_property
    def pnl(self) -> DataFrame:
        return pnl_of(self.clean, self.silver_prices, self.at)

    @cached_property
    def positions(self) -> DataFrame:
        return positions_of(self.clean, self.at)


def _lake(spark: SparkSession, purpose: str) -> Lakehouse:
    pin_session(spark)
    return Lakehouse(spark, fresh_folder(spark, purpose), new=True)


def _load_bronze(spark: SparkSession, data_dir: str, purpose: str) -> tuple[Lakehouse, dict]:
    lake = _lake(spark, purpose)
    at = datetime.now(timezone.utc)
    prices = load_prices(lake, read_input(spark, data_dir, "landed_files"), at)
    trades = load_trades(lake, read_input(spark, data_dir, "trade_feed"), at)
    return lake, {"prices": prices, "trades": trades, "at": at}


def _metric_row(spark: SparkSession, metrics: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [tuple(int(metrics[c]) for c in ("rows_in", "rows_out", "rejects", "duplicates"))],
        "rows_in bigint, rows_out bigint, rejects bigint, duplicates bigint",
    )


# --- landing and bronze -------------------------------------------------------


def landed_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every landed price file, typed, with its ticker and path."""
    return Layers(spark, data_dir).bars


def screen_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's name, size and status (empty, not_csv or ok)."""
    pin_session(spark)
    return screen_of(read_input(spark, data_dir, "landed_files"))


def load_bronze_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed price files into bronze.market_prices_raw and return the table."""
    lake = _lake(spark, "bronze-prices")
    load_prices(lake, read_input(spark, data_dir, "landed_files"))
    return lake.read(BRONZE_PRICES)


def load_bronze_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trade feed into bronze.trades_raw and return the table."""
    lake = _lake(spark, "bronze-trades")
    load_trades(lake, read_input(spark, data_dir, "trade_feed"))
    return lake.read(BRONZE_TRADES)


def normalize_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean requested tickers, first occurrence kept with its position."""
    pin_session(spark)
    return intake.require_tickers(intake.normalize_watchlist(read_input(spark, data_dir, "watchlist")))


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested ticker, landed files by status and whether a usable one landed."""
    pin_session(spark)
    tickers = intake.require_tickers(intake.normalize_watchlist(read_input(spark, data_dir, "watchlist")))
    return intake.ingest_coverage(tickers, read_input(spark, data_dir, "landed_files"))


def download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date windows that the next download must cover, per requested ticker."""
    pin_session(spark)
    tickers = intake.require_tickers(intake.normalize_watchlist(read_input(spark, data_dir, "watchlist")))
    return intake.download_plan(tickers, read_input(spark, data_dir, "landed_files"))


def read_bulk_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk history dump conformed to bronze bar columns."""
    pin_session(spark)
    return bulk_bars_of(read_input(spark, data_dir, "bulk_files"))


def upsert_prices_plain_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of files landed from 2024 upserted by plain key equality into the earlier bronze rows."""
    pin_session(spark)
    files = read_input(spark, data_dir, "landed_files")
    split = F.lit(PLAIN_UPSERT_SPLIT)
    target = merge_prices(None, bars_of(files.where(F.col("modified_at") < split)))
    source = merge_prices(None, bars_of(files.where(F.col("modified_at") >= split)))
    return upsert_plain(target, source, ["ticker", "date"]).drop("ingested_at")


# --- silver -------------------------------------------------------------------


def cast_trade_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trades with typed qty, price and time beside the raw strings."""
    trades = Layers(spark, data_dir).bronze_trades.drop("ingested_at")
    return silver_layer.cast_trade_fields(trades)


def known_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable bronze tickers; fails when there are none."""
    known = Layers(spark, data_dir).known
    silver_layer.require_known(known)
    return known


def flag_known_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze trade with whether its symbol is a known ticker."""
    layers = Layers(spark, data_dir)
    return silver_layer.flag_known_symbols(layers.bronze_trades, layers.known).select("trade_id", "version", "symbol", "known")


def trade_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze trade with all its failed rules in one string."""
    return Layers(spark, data_dir).flagged.select("trade_id", "version", "rejection_reason")


def _silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake, loaded = _load_bronze(spark, data_dir, "silver")
    build_silver(lake, loaded["at"])
    return lake.read(name)


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return silver.trades_quarantine."""
    return _silver_table(spark, data_dir, SILVER_QUARANTINE)


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return silver.trades_clean."""
    return _silver_table(spark, data_dir, SILVER_CLEAN)


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return silver.market_prices."""
    return _silver_table(spark, data_dir, SILVER_PRICES)


def build_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, build the silver layer, return its metric row."""
    lake, loaded = _load_bronze(spark, data_dir, "silver")
    return _metric_row(spark, build_silver(lake, loaded["at"]))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trades rejected by each rule."""
    return reports.rule_hit_counts(Layers(spark, data_dir).flagged)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined trades per combined reason, largest first."""
    return reports.rejection_summary(Layers(spark, data_dir).quarantine)


def profile_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of bronze trades before validation."""
    return reports.profile_raw_trades(Layers(spark, data_dir).bronze_trades, SENTINEL_SYMBOL)


def silver_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row funnel of the silver layer."""
    layers = Layers(spark, data_dir, keep=TRADE_STAGES)
    return reports.silver_funnel(
        layers.bronze_prices, layers.silver_prices, layers.bronze_trades, layers.quarantine, layers.clean
    )


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars and date span per bronze ticker."""
    return reports.price_coverage(Layers(spark, data_dir).bronze_prices)


def bar_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest bronze bar date."""
    return reports.bar_date_bounds(Layers(spark, data_dir).bronze_prices)


def trade_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade keys sent more than once and whether the copies disagree."""
    pin_session(spark)
    return reports.trade_key_conflicts(read_input(spark, data_dir, "trade_feed"))


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade id: versions, valid versions, the live one."""
    layers = Layers(spark, data_dir)
    return reports.correction_history(layers.flagged, layers.clean)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trades received more than a day after execution."""
    return reports.late_arrivals(silver_layer.cast_trade_fields(Layers(spark, data_dir).bronze_trades))


def quarantine_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five quarantined trades per combined reason."""
    return reports.quarantine_sample(Layers(spark, data_dir).quarantine, 5, SAMPLE_SEED)


# --- gold ---------------------------------------------------------------------


def _gold_lake(spark: SparkSession, data_dir: str) -> tuple[Lakehouse, dict]:
    lake, loaded = _load_bronze(spark, data_dir, "gold")
    loaded["silver"] = build_silver(lake, loaded["at"])
    loaded["gold"] = build_gold(lake, loaded["at"])
    return lake, loaded


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold; return gold.daily_pnl."""
    lake, _ = _gold_lake(spark, data_dir)
    return lake.read(GOLD_PNL)


def book_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold; return gold.positions."""
    lake, _ = _gold_lake(spark, data_dir)
    return lake.read(GOLD_POSITIONS)


def build_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze and silver, build gold, return its metric row."""
    _, loaded = _gold_lake(spark, data_dir)
    return _metric_row(spark, loaded["gold"])


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row reconciliation of the stored gold tables against silver."""
    lake, _ = _gold_lake(spark, data_dir)
    return reports.gold_reconciliation(lake.read(SILVER_CLEAN), lake.read(GOLD_PNL), lake.read(GOLD_POSITIONS))


def pnl_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten P&L rows by trade date and trade id."""
    return reports.pnl_preview(Layers(spark, data_dir, keep=MARK_STAGES).pnl)


def positions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All positions numbered by book then symbol."""
    return reports.positions_report(Layers(spark, data_dir).positions)


def pnl_by_book_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L per book and trade date."""
    return reports.pnl_by_book_day(Layers(spark, data_dir, keep=MARK_STAGES).pnl)


def pnl_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L summary per symbol."""
    return reports.pnl_by_symbol(Layers(spark, data_dir, keep=MARK_STAGES).pnl)


def stale_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades marked at an earlier day's close."""
    return reports.stale_marks(Layers(spark, data_dir, keep=MARK_STAGES).pnl)


def unmarked_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades without a close, with why."""
    layers = Layers(spark, data_dir, keep=MARK_STAGES)
    return reports.unmarked_trades(layers.pnl, layers.silver_prices)


def daily_trade_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade VWAP per symbol and day against the close."""
    layers = Layers(spark, data_dir, keep=PRICE_STAGES)
    return reports.daily_trade_vwap(layers.clean, layers.silver_prices)


def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net position per book and symbol at the end of each trade date."""
    return reports.running_positions(Layers(spark, data_dir).clean)


def position_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions valued at latest closes."""
    layers = Layers(spark, data_dir, keep=PRICE_STAGES)
    return reports.position_market_value(layers.positions, layers.silver_prices)


def book_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net exposure per book."""
    layers = Layers(spark, data_dir, keep=PRICE_STAGES)
    return reports.book_exposure(reports.position_market_value(layers.positions, layers.silver_prices))


def repair_quarantined_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined trades that pass all rules once their text is tidied."""
    layers = Layers(spark, data_dir, keep=TRADE_STAGES)
    return repair.repair_quarantined_trades(layers.quarantine, layers.known, layers.clean)


def clean_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each clean trade has had, with when it began and ended."""
    layers = Layers(spark, data_dir)
    return history.clean_trade_history(layers.input("trade_feed"), layers.known)


def trial_stricter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trades that stricter rules would reject or replace, with the P&L at stake."""
    layers = Layers(spark, data_dir, keep=TRADE_STAGES)
    return trials.trial_stricter_rules(layers.flagged, layers.silver_prices)


def fifo_trade_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buys and sells matched first in, first out, with realised profit, and the lots still open."""
    return lots.fifo_trade_lots(Layers(spark, data_dir, keep=("clean",)).clean)


def intraday_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trade marked at the latest hourly bar before it."""
    layers = Layers(spark, data_dir, keep=("clean",))
    return intraday.intraday_marks(layers.clean, intraday.hourly_bars(layers.input("intraday_files")))


def daily_book_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's profit per market day, from new trades and from positions carried over."""
    layers = Layers(spark, data_dir, keep=MARK_STAGES)
    return risk.daily_book_pnl(layers.clean, layers.silver_prices)


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's P&L per month of 2024 as reported at month end and as known now."""
    layers = Layers(spark, data_dir, keep=MARK_STAGES)
    reported = restatements.reported_pnl(layers.input("landed_files"), layers.input("trade_feed"), RESTATED_YEAR)
    return restatements.month_end_restatements(reported, layers.pnl, RESTATED_YEAR)


def book_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day 99 % value at risk per book over the last 250 market days."""
    layers = Layers(spark, data_dir, keep=PRICE_STAGES)
    return risk.book_value_at_risk(layers.positions, layers.silver_prices)


# --- bars ---------------------------------------------------------------------


def bars_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bars of the 90 days up to 2024-06-28."""
    return bars.bars_in_window(Layers(spark, data_dir).silver_prices, WINDOW_END)


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose values differ between overlapping downloads."""
    layers = Layers(spark, data_dir)
    return bars.bar_revisions(layers.bars, layers.bronze_prices)


def bar_sanity_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bars with inconsistent or implausible values."""
    return bars.bar_sanity_issues(Layers(spark, data_dir).silver_prices)


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold.price_features and return it."""
    return features.build_price_features(_lake(spark, "features"), Layers(spark, data_dir).silver_prices)


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the price moves of every pair of symbols."""
    return correlations.symbol_correlations(Layers(spark, data_dir, keep=PRICE_STAGES).silver_prices)


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, missing weekdays inside its span of bars."""
    return bars.bar_gaps(Layers(spark, data_dir).silver_prices)


def bulk_vs_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bulk dump with bronze prices."""
    layers = Layers(spark, data_dir)
    return bars.bulk_vs_landed(bulk_bars_of(layers.input("bulk_files")), layers.bronze_prices)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker in the landing folder: files, usable files, windows, lines, last arrival."""
    layers = Layers(spark, data_dir)
    return bars.landing_file_inventory(layers.input("landed_files"), layers.bars)


def stale_price_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose last bar trails the latest bar date by more than five weekdays."""
    return bars.stale_price_symbols(Layers(spark, data_dir).silver_prices)


def calendar_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's close carried forward to every calendar day up to the latest bar, with a close or not."""
    layers = Layers(spark, data_dir, keep=PRICE_STAGES)
    return bars.calendar_closes(layers.silver_prices, layers.bronze_prices.select(F.max("date")).scalar())


# --- runs and audit -------------------------------------------------------------


def run_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run into empty tables; returns its three audit rows."""
    lake = _lake(spark, "daily")
    return run_batch(
        lake,
        read_input(spark, data_dir, "landed_files"),
        read_input(spark, data_dir, "trade_feed"),
        DEFAULT_CATALOG,
        DEFAULT_ENV,
        DEFAULT_RUN_DATE,
    )


def layer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per layer of one full run into empty tables."""
    return run_daily_batch(spark, data_dir).select("task", "rows_in", "rows_out", "rejects", "duplicates")


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily batch at each month end of 2024."""
    lake = _lake(spark, "backfill")
    rows = backfill(
        lake,
        read_input(spark, data_dir, "landed_files"),
        read_input(spark, data_dir, "trade_feed"),
        month_ends(2024),
        DEFAULT_CATALOG,
    )
    return rows.select("run_date", "task", "rows_in", "rows_out", "rejects", "duplicates")


def table_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch, compact the tables, and list what their stored descriptions say about each column."""
    lake = _lake(spark, "dictionary")
    run_batch(lake, read_input(spark, data_dir, "landed_files"), read_input(spark, data_dir, "trade_feed"), DEFAULT_CATALOG)
    compact_all(lake)
    return dictionary_of(lake)


def nightly_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring all tables from the state of one run to the next by what arrived in between; count the changes."""
    lake = _lake(spark, "nightly")
    files, feed = (read_input(spark, data_dir, name) for name in ("landed_files", "trade_feed"))
    previous, now = (F.lit(at) for at in NIGHTLY_RUNS)
    load_prices(lake, files.where(F.col("modified_at") < previous))
    load_trades(lake, feed.where(F.col("received_at") < previous))
    build_silver(lake)
    build_gold(lake)
    return apply_arrivals(
        lake,
        files.where((F.col("modified_at") >= previous) & (F.col("modified_at") < now)),
        feed.where((F.col("received_at") >= previous) & (F.col("received_at") < now)),
    )


def load_bulk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch, load the bulk history over its prices, and compare each trade's P&L before and after."""
    lake = _lake(spark, "bulk-load")
    run_batch(lake, read_input(spark, data_dir, "landed_files"), read_input(spark, data_dir, "trade_feed"), DEFAULT_CATALOG)
    return bulk_load.load_bulk_history(lake, read_input(spark, data_dir, "bulk_files"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's audit rows by task."""
    pin_session(spark)
    return audit.run_report(read_input(spark, data_dir, "run_metrics"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest audit rows."""
    pin_session(spark)
    return audit.recent_runs(read_input(spark, data_dir, "run_metrics"))


def compaction_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs at which compaction falls due."""
    pin_session(spark)
    return audit.compaction_schedule(read_input(spark, data_dir, "run_metrics"))


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per audited run."""
    pin_session(spark)
    return audit.audit_run_summary(read_input(spark, data_dir, "run_metrics"))


# --- estimates -----------------------------------------------------------------


def approx_distinct_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trade ids per book and month of arrival."""
    pin_session(spark)
    return estimates.approx_distinct_trade_ids(read_input(spark, data_dir, "trade_feed"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile clean trade price per symbol."""
    return estimates.approx_price_quantiles(Layers(spark, data_dir).clean)


def approx_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols with at least one percent of feed messages."""
    pin_session(spark)
    return estimates.approx_top_symbols(read_input(spark, data_dir, "trade_feed"))


def approx_pnl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail quantiles of per-trade P&L per book."""
    return estimates.approx_pnl_quantiles(Layers(spark, data_dir, keep=MARK_STAGES).pnl)


def daily_position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's end-of-day positions valued at as-of closes, for every calendar day."""
    layers = Layers(spark, data_dir, keep=PRICE_STAGES)
    return reports.daily_position_values(layers.clean, layers.silver_prices)
