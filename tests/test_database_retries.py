"""Database writes whose tasks fail: every key ends up in the table once.

Failed tasks are repeated only in a session that allows it, so this runs in its own process.
"""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from pyspark import TaskContext
from pyspark.sql import functions as F
from registrolake.plans.jobs import DERBY_PROPERTIES as derby
from registrolake.session import build_session
from registrolake.sinks.database import append_batches, write_database

spark = build_session("local[2,4]", shuffle_partitions=2)
url = "jdbc:derby:memory:retries;create=true"
df = spark.range(5000).select(F.col("id").cast("string").alias("cnpj"), F.lit(1).alias("n"))

def stored():
    back = spark.read.format("jdbc").options(url=url, dbtable="t", **derby).load()
    return back.count(), back.select(back.columns[0]).distinct().count()

# Creates the table.
assert write_database(spark, df.where("id < 10"), url, "t", ("cnpj",), properties=derby) == 10

@F.udf("int")
def fails_twice(n):
    # Made-up fault: the first two attempts of every task stop after some rows.
    seen.append(n)
    if len(seen) > 150 and TaskContext.get().attemptNumber() < 2:
        raise RuntimeError("lost")
    return n

seen = []
spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
rest = df.where("cnpj >= 10 AND cnpj < 2000")
import registrolake.sinks.database as database
plain = database.DataFrame.repartitionById
# The fault sits between the last shuffle and the write.
database.DataFrame.repartitionById = lambda self, *a: plain(self, *a).withColumn("n", fails_twice("n"))
append_batches(rest, url, "t", ("cnpj",), 1990, 400, 2, derby)
database.DataFrame.repartitionById = plain
assert stored() == (2000, 2000), stored()

# Another writer adds keys while this one is at work: its batches are refused, and only what
# is missing is written.
keys = database._stored_keys
def outdated(rows, *args):
    found = keys(rows, *args)
    database._stored_keys = keys
    return found.where("cnpj < 1000")
database._stored_keys = outdated
added = write_database(spark, df, url, "t", ("cnpj",), batch_size=500, properties=derby)
assert stored() == (5000, 5000), stored()
print("each key once")
"""


def test_repeated_tasks_write_each_key_once():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=root, capture_output=True, text=True,
                          timeout=300)
    assert "each key once" in done.stdout, done.stderr[-3000:]
