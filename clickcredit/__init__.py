"""clickcredit: last-paid-click marketing attribution on Apache Spark.

From site visits (``sessions``), CRM leads (``leads``) and the daily spend of
ad platforms (``vk_ads``, ``ya_ads``), it credits each visitor to its last
paid click and reports daily campaign performance, conversion funnels, cost
per visitor, lead and purchase, return on spend, time from click to lead and
organic versus paid traffic.

Layout:

* :mod:`clickcredit.operators` - lazy DataFrame-to-DataFrame operators
* :mod:`clickcredit.functions` - shared column expressions
* :mod:`clickcredit.sources` - reading, ingesting and exporting tables
* :mod:`clickcredit.plans` - whole queries and batch jobs over table folders
* :mod:`clickcredit.streaming` - incremental versions fed by arriving files
"""

__version__ = "0.1.0"
