"""Run the streaming jobs by replaying a source folder's archived feed as a series of deliveries.

Each job starts in a new scratch folder and returns its stored table. To stream from a live inbox, see
:func:`ordermill.streaming.inbox.start_stream`.
"""

from pyspark.sql import DataFrame, SparkSession
from ordermill.incremental.monthly_revenue import IncrementalMonthlyRevenue
from ordermill.incremental.queries import materialize_lookups
from ordermill.models import queries as model
from ordermill.sources.raw import read_source
from ordermill.sources.scratch import create_scratch_folder
from ordermill.streaming.inbox import replay
from ordermill.streaming.order_status import OrderSettlement, StatusDistribution
from ordermill.streaming.quality_monitor import QualityMonitor

NUM_DELIVERIES = 3
