"""Payment reminders from streams that stop, resume and read rows out of order; the rows are made up."""

from cobuy import jobs
from cobuy.sources.schemas import MEMBER_ORDERS, PAYMENTS
from cobuy.streaming import reminders
from cobuy.streaming.orders import read_feed
from fixtures import D, T
from helpers import assert_same_as_sql

DAY = [T(2025, 1, d) for d in range(1, 12)]


def order(order_id, status, updated, arrived, amount="5.00"):
    return (order_id, 1, order_id * 10, 1, D(amount), status, DAY[0], updated, arrived, None)


def payment(order_id, status, updated, arrived):
    return (order_id, D("5.00"), status, None, None, updated, arrived)


def test_only_what_had_arrived_in_time_counts(spark, scratch_dir):
    feeds = {name: f"{scratch_dir}/{name}" for name in ("orders", "payments")}

    def run(orders, payments):
        for name, rows, schema in (("orders", orders, MEMBER_ORDERS), ("payments", payments, PAYMENTS)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feeds[name])
        streams = [read_feed(spark, feeds["orders"], files_per_trigger=1), read_feed(spark, feeds["payments"], files_per_trigger=1, schema=PAYMENTS)]
        reminders.reminder_stream(*streams, f"{scratch_dir}/out").awaitTermination()
        return {(r.order_id, r.amount, r.due_ts) for r in reminders.due_reminders(spark, f"{scratch_dir}/out").collect()}

    orders = [
        order(1, "pending", DAY[0], DAY[0]), order(2, "pending", DAY[0], DAY[0]), order(3, "pending", DAY[0], DAY[0]),
        order(4, "cancelled", DAY[1], DAY[5]), order(5, "pending", DAY[0], DAY[0]), order(6, "pending", DAY[2], DAY[2], "9.00"),
    ]
    payments = [
        payment(1, "paid", DAY[1], DAY[3]), payment(2, "paid", DAY[1], DAY[4]), payment(5, "paid", DAY[1], DAY[1]), payment(5, "failed", DAY[2], DAY[2]),
        payment(6, "paid", DAY[4], DAY[4]), payment(99, "pending", DAY[0], DAY[0]),
    ]
    five = D("5.00")
    assert run(orders, payments) == {(2, five, DAY[3]), (3, five, DAY[3]), (5, five, DAY[3])}
    # Earlier arrivals, read late: orders 4 and 6 came in before, so the cancellation and the payment were too late.
    late = [order(4, "pending", DAY[0], DAY[0]), order(6, "pending", DAY[0], DAY[0]), order(3, "cancelled", DAY[8], DAY[8]), orders[1]]
    want = {(2, five, DAY[3]), (3, five, DAY[3]), (4, five, DAY[3]), (5, five, DAY[3]), (6, D("9.00"), DAY[3])}
    assert run(late, payments) == want
    assert reminders.due_reminders(spark, f"{scratch_dir}/out", DAY[2]).count() == 0


def test_whole_feeds_give_what_the_statement_gives(spark, odd, scratch_dir):
    assert_same_as_sql(jobs.stream_payment_reminders(spark, odd, f"{scratch_dir}/out"), reminders.STREAM_PAYMENT_REMINDERS_SQL, odd)
