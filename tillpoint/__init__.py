"""tillpoint: point-of-sale analytics on Spark.

Loads raw catalogue, customer, order and order-unit files, validates their
keys, prices order lines, totals orders, reports who bought what, keeps a
buyer summary and a price history current from batch or streaming change
sets, and exports one nested JSON document per customer.

Every job is a plain DataFrame plan; see ``tillpoint.plans`` for the jobs
that read a folder of tables and ``tillpoint.operators`` for the
DataFrame-to-DataFrame building blocks.
"""

from tillpoint.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
