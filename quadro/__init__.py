"""quadro: a PySpark engine for monthly company-registry loads.

The registry publishes, every month, ZIP archives of headerless ``;``-separated
files describing companies and their partners.  quadro turns them into three
layers of tables:

* Bronze: the raw rows, all strings, appended and partitioned by load month;
* Silver: cleaned, typed, one row per key, upserted month after month;
* Gold: one row per company with its partner count, a foreign-partner flag and
  a target flag, ready for export over JDBC or as CSV.

Every step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
