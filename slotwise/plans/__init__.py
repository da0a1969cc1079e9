"""Runnable jobs.  Each job takes ``(spark, tables_dir)`` plus optional
parameters, reads the tables it needs from ``tables_dir`` and returns its
result DataFrame.  A ``<job>.sql`` file beside a job states the same result in
plain SQL over the same tables; the test suite compares the two.
"""

from slotwise.plans.capacity import *
from slotwise.plans.reports import *
from slotwise.plans.quality import *
from slotwise.plans.outbox import *
from slotwise.plans.abuse import *
from slotwise.plans.changes import *
from slotwise.plans.admin import *
from slotwise.plans.planning import *
from slotwise.plans.customers import *
