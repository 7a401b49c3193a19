"""Erase the personal data of members who asked to be deleted but are referred to by orders or group-buys.

Their rows stay, since money and statistics depend on them; names, addresses and
notes go from every stored version, repeated deliveries included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators import validate
from cobuy.plans.changes import DELETE_MEMBERS_SQL, delete_members
from cobuy.plans.database import Database

#: Columns that hold personal data, by table.
PERSONAL = {"members": ["member_name", "email"], "member_orders": ["note"]}


def members_to_erase(db: Database) -> DataFrame:
    """``member_id`` of the members whose requested deletion is refused because other rows refer to them."""
    _, outcomes = delete_members(db)
    return outcomes.where(F.col("outcome") == validate.REFERENCED).select("member_id")


def erased_table(db: Database, name: str, erased: DataFrame) -> DataFrame:
    """The whole change log of a table, without the personal data of the ``erased`` members."""
    log = db.history[name]
    marked = log.join(erased.select("member_id", F.lit(True).alias("_erased")), "member_id", "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL[name] else F.col(c) for c in log.columns])


def erased_row_counts(db: Database, erased: DataFrame) -> DataFrame:
    """Per erased member, the stored rows of each table that held personal data."""

    def held(name: str, count: str) -> DataFrame:
        some = F.coalesce(*PERSONAL[name]).isNotNull()
        return db.history[name].where(some).join(erased, "member_id", "left_semi").groupBy("member_id").agg(F.count(F.lit(1)).alias(count))

    counted = erased.join(held("members", "member_rows"), "member_id", "left").join(held("member_orders", "note_rows"), "member_id", "left")
    return counted.na.fill(0, ["member_rows", "note_rows"])


ERASE_MEMBERS_SQL = f"""
SELECT member_id,
       (SELECT count(*) FROM members m WHERE m.member_id = d.member_id AND (m.member_name IS NOT NULL OR m.email IS NOT NULL)) AS member_rows,
       (SELECT count(*) FROM member_orders o WHERE o.member_id = d.member_id AND o.note IS NOT NULL) AS note_rows
FROM ({DELETE_MEMBERS_SQL}) d WHERE d.outcome = 'referenced'
"""
