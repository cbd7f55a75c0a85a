"""How much each active account looks like those that left.

Accounts are described by their members' sign-ins and lesson use, a logistic
regression learns what sets the lost ones apart, and every active account gets
the probability of belonging to them, with the figure that speaks most for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days that count as recent, and the most that an account's silence counts for.
RECENT_DAYS, SILENT_DAYS = 90, 730
FIGURES = ["not_signed_in", "not_migrated", "not_learning", "few_lessons", "silent_days", "fewer_lessons_lately"]


def account_figures(members: DataFrame, activity: DataFrame, accounts: DataFrame, run_date: dt.date) -> DataFrame:
    """One row per account with members: their number, and figures that grow as use fades.

    ``members`` and ``activity`` are the enriched tables, ``accounts`` maps
    company names to accounts.  Lessons count by their purchase day, since the
    export holds no other; an account without any is as silent as can be.
    """
    by_member = members.join(accounts, members["company"] == accounts["name"]).groupBy("account").agg(
        F.count(F.lit(1)).alias("members"), F.count_distinct("email_key").alias("people"),
        F.count_if(~F.col("accessed")).alias("absent"), F.count_if(~F.col("migrated")).alias("pending"),
    )
    ago = F.date_diff(F.lit(run_date), F.col("purchase_day"))
    by_lesson = activity.where(~F.col("staff")).join(accounts, activity["company"] == accounts["name"]).groupBy("account").agg(
        F.count(F.lit(1)).alias("lessons"), F.count_distinct("email_key").alias("learners"), F.min(F.when(ago < 0, 0).otherwise(ago)).alias("silent"),
        F.count_if(ago <= RECENT_DAYS).alias("recent"), F.count_if(ago.between(RECENT_DAYS + 1, 2 * RECENT_DAYS)).alias("earlier"),
    )
    both = by_member.join(by_lesson, "account", "left").na.fill(0, ["lessons", "learners", "recent", "earlier"])
    size = F.col("members")
    return both.select(
        "account", "members", "lessons",
        (F.col("absent") / size).alias("not_signed_in"), (F.col("pending") / size).alias("not_migrated"),
        F.greatest(1 - F.col("learners") / F.greatest("people", F.lit(1)), F.lit(0.0)).alias("not_learning"),
        (-F.log1p(F.col("lessons") / size)).alias("few_lessons"),
        F.least(F.coalesce("silent", F.lit(SILENT_DAYS)), F.lit(SILENT_DAYS)).cast("double").alias("silent_days"),
        ((F.col("earlier") - F.col("recent")) / (F.col("earlier") + F.col("recent") + 1)).alias("fewer_lessons_lately"),
    )


def churn_risk(figures: DataFrame, status: DataFrame) -> DataFrame:
    """(account, members, lessons, …, risk, reason) of every active account, from 0 to 1.

    ``status`` says by ``folded_key`` whether an account is active.  Lost and
    active accounts weigh the same in total, so 0.5 means "as much like the one
    as the other".  ``reason`` is the figure that raises the risk most above that
    of an average account, and null if none does.  Without lost accounts to learn
    from, the risk is null.
    """
    labelled = figures.join(status.select(F.col("folded_key").alias("account"), "active"), "account")
    counts = labelled.agg(F.count_if("active").alias("kept"), F.count_if(~F.col("active")).alias("lost")).first()
    active = labelled.where("active").drop("active")
    if not counts["lost"] or not counts["kept"]:
        return active.select("*", F.lit(None).cast("double").alias("risk"), F.lit(None).cast("string").alias("reason"))
    weight = F.when(F.col("active"), 0.5 / counts["kept"]).otherwise(0.5 / counts["lost"]) * (counts["kept"] + counts["lost"])
    rows = VectorAssembler(inputCols=FIGURES, outputCol="raw").transform(
        labelled.select("account", *FIGURES, (~F.col("active")).cast("double").alias("label"), weight.alias("weight"))
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(rows)
    # Every figure grows as use fades, so none may lower the risk.
    floor = Matrices.dense(1, len(FIGURES), [0.0] * len(FIGURES))
    model = LogisticRegression(
        weightCol="weight", regParam=0.05, standardization=False, lowerBoundsOnCoefficients=floor
    ).fit(scaler.transform(rows))
    # Scored from the coefficients: the model itself holds its session, which can't be
    # sent to tasks once the session has observed a table.
    parts = [F.col("features")[n] * float(c) for n, c in enumerate(model.coefficients)]
    risk = 1 / (1 + F.exp(-sum(parts, F.lit(float(model.intercept)))))
    scored = scaler.transform(rows).select("account", vector_to_array("features").alias("features")).select(
        "account", risk.alias("risk"), "features"
    )
    raised = [F.struct(part.alias("by"), F.lit(name).alias("figure")) for name, part in zip(FIGURES, parts)]
    most = F.array_max(F.array(*raised))
    return active.join(scored, "account").select(*active.columns, "risk", F.when(most["by"] > 0, most["figure"]).alias("reason"))
