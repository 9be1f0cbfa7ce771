"""marktide: a Spark-native market-price and trade P&L pipeline.

Price files and a raw trade feed are loaded into bronze tables with repeatable
keyed upserts, validated and de-duplicated into silver, and marked to market
into gold. Every step is a DataFrame transformation, so Catalyst plans it and
the cluster runs it.
"""

__version__ = "0.1.0"
