"""Which active users will probably stop using devices in the coming weeks.

Every ``AHEAD`` days the log answers the same question for the past: of the users
seen in the ``RECENT`` days before a date, who was not seen in the ``AHEAD`` days
from it on?  A logistic regression learns from these earlier dates and is then
asked about the present one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import columns as C
from fleetlens.functions import filters as FL
from fleetlens.session import materialize
from fleetlens.sources.tables import FleetTables

RECENT, AHEAD = 56, 28
FEATURES = ("log_sessions", "only_one", "log_days_since")


def active_users(t: FleetTables, cutoff: dt.date, earlier: int, internal_domain: str = FL.INTERNAL_DOMAIN) -> DataFrame:
    """Users seen in the ``RECENT`` days before ``cutoff`` and before each of ``earlier`` dates ``AHEAD`` days apart.

    ``ago`` numbers the dates backwards from ``cutoff`` (0).  ``left_`` is 1 if
    the user was not seen in the ``AHEAD`` days from the date on, and means
    nothing for ``cutoff`` itself, as later rows are not read.
    """
    customer = ~FL.ends_with_domain("username", internal_domain)
    sessions = FL.used_closes(t.session_events).filter((F.col("event_time") < C.ts_lit(cutoff)) & customer) \
        .select("fqdn", F.lower("username").alias("username"), "event_time").distinct()
    days_before = C.elapsed_us("event_time", C.ts_lit(cutoff)) / F.lit(86_400_000_000)
    # A session counts for the dates that follow it within RECENT days, and as a return for the date before it.
    dates = F.sequence(F.lit(0), F.lit(earlier))
    seen = sessions.withColumn("ago", F.explode(dates)).withColumn("_before", days_before - F.col("ago") * AHEAD) \
        .filter((F.col("_before") > -AHEAD) & (F.col("_before") <= RECENT))
    past = F.col("_before") > 0
    users = seen.groupBy("fqdn", "username", "ago").agg(
        F.count(F.when(past, 1)).alias("_n"), F.min(F.when(past, F.col("_before"))).alias("_since"),
        F.count(F.when(~past, 1)).alias("_after")).filter(F.col("_n") > 0)
    return users.select("fqdn", "username", "ago", F.log("_n").alias("log_sessions"),
                        (F.col("_n") == 1).cast("double").alias("only_one"), F.log1p("_since").alias("log_days_since"),
                        (F.col("_after") == 0).cast("double").alias("left_"))


def user_churn_risk(t: FleetTables, cutoff: dt.date, earlier: int = 4) -> DataFrame:
    """Per user seen in the ``RECENT`` days before ``cutoff``: the probability of no session in the ``AHEAD`` days from it on.

    Only rows before ``cutoff`` are read.  Where the log holds no earlier date to
    learn from, every risk is 0.5.
    """
    users = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="features")
                        .transform(active_users(t, cutoff, earlier)))
    known, now = users.filter(F.col("ago") > 0), users.filter(F.col("ago") == 0)
    if known.isEmpty():
        return now.select("fqdn", "username", F.lit(0.5).alias("risk"))
    model = LogisticRegression(labelCol="left_", regParam=0.001).fit(known)
    return model.transform(now).select("fqdn", "username", _second(vector_to_array("probability")).alias("risk"))


def _second(chances):
    """The chance of leaving; a model that never saw anyone leave knows one outcome only."""
    return F.coalesce(F.get(chances, F.lit(1)), F.lit(0.0))
