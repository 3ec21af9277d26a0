"""shelfline: a Spark catalogue engine for scraped bookstore data.

Raw product records, listing pages and search results from three online
bookstores are cleaned, numbered, standardized, stacked into one catalogue,
harmonized onto a shared genre and format taxonomy, and summarized in
dimension tables and data-quality reports.  Every step is a DataFrame
transformation, so the work is planned by Catalyst and spread over the
cluster.
"""

import sys

from pyspark import cloudpickle

# Python functions that run on executors (the few pandas UDFs) are shipped
# by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
