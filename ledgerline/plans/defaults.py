"""Default parameters of the jobs when they run over a shop folder.

The shop's order history spans 2018 to 2021.  Backfills cover the window
below; reports cover the whole history; loads are stamped for store EN at the
start of 2022 unless told otherwise.
"""

from __future__ import annotations

import datetime as dt

BACKFILL_START = "2018-01-01"
BACKFILL_END = "2021-12-01"
HISTORY_START = "2018-01-01"
HISTORY_END = "2022-01-01"
DEFAULT_ENV = "EN"
DEFAULT_BATCH_TIME = dt.datetime(2022, 1, 1, 0, 0, 0)
ORDER_LINES_TABLE = "order_lines"
