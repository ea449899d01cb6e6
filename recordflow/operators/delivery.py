"""What became of documents sent to a search cluster, told from its replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Replies after which a document is sent again: a broken connection, a busy or a failing cluster.
RETRIED = "status is null or status in (408, 429) or status >= 500"


def delivery_outcomes(replies: DataFrame, max_attempts: int = 5) -> DataFrame:
    """``(line_id, attempts, status, outcome)`` for every document with a reply.

    Replies count in the order of ``reply_id``. The first that isn't retried
    settles a document: ``delivered`` or ``refused``. It is ``given up`` after
    ``max_attempts`` replies without one, and ``waiting`` to be sent again
    before. Later replies change nothing, and repeated rows are one reply.

    Only the first replies of a document are shuffled, so one with very many
    replies doesn't crowd a task.
    """
    order = Window.partitionBy("line_id").orderBy("reply_id", F.col("status").asc_nulls_last())
    known = replies.where("line_id is not null").select("line_id", "reply_id", "status").distinct()
    tried = known.withColumn("attempt", F.row_number().over(order)).where(F.col("attempt") <= max_attempts)
    reply = F.struct("attempt", "status")
    ends = tried.groupBy("line_id").agg(F.min(F.when(~F.expr(RETRIED), reply)).alias("settled"), F.max(reply).alias("last"))
    outcome = (
        F.when(F.col("settled.status") < 300, "delivered")
        .when(F.col("settled").isNotNull(), "refused")
        .when(F.col("last.attempt") >= max_attempts, "given up")
        .otherwise("waiting")
    )
    end = F.coalesce("settled", "last")
    return ends.select("line_id", end["attempt"].alias("attempts"), end["status"].alias("status"), outcome.alias("outcome"))
