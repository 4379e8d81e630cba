"""Built-in queries that replay a dataset through a streaming job and return its output table.

The job is stopped after each batch of input files and resumed from its checkpoint for the next.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from headroom.layouts import PUBLISHED_COLUMNS
from headroom.operators.queries import load_label_lookup
from headroom.plans.publish import read_published
from headroom.plans.queries import create_seeded_warehouse
from headroom.plans.warehouse import Warehouse
from headroom.sources.dataset import AS_OF, load
from headroom.streaming import monitors
