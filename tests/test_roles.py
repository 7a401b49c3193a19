import datetime as dt
from pathlib import Path

from cobuy.plans import organizer, roles
from cobuy.plans.database import Database

AS_OF = dt.datetime(2026, 12, 15)


def test_roles_own_7_3_and_11_views():
    assert [len(roles.views_of(r)) for r in ("member", "organizer", "admin")] == [7, 3, 11]


def test_all_23_statements_run_unchanged(spark, sf001):
    db = Database.from_exports(spark, sf001)
    rows = roles.sql_surface(db, AS_OF).orderBy("statement_no").collect()
    assert [r.statement_no for r in rows] == list(range(1, 24))
    assert rows[8].statement == "SELECT * FROM v_o_my_groupbuy_summary WHERE organizer_id = 1"
    assert rows[8].row_count == organizer.my_groupbuy_summary(db, 1).count()
    assert rows[10].row_count == organizer.my_groupbuy_orders(db, 1).count()


def test_published_role_reads_back_equal_and_rerun_replaces(spark, sf001, scratch_dir):
    db = Database.from_exports(spark, sf001)
    first = {r.view_name: r.row_count for r in roles.publish_role(db, "organizer", AS_OF, scratch_dir).collect()}
    second = {r.view_name: r.row_count for r in roles.publish_role(db, "organizer", AS_OF, scratch_dir).collect()}
    assert first == second and set(first) == set(roles.views_of("organizer"))
    views = roles.build_views(db, AS_OF)
    for name in first:
        back = spark.read.parquet(f"{scratch_dir}/organizer/{name}")
        assert back.exceptAll(views[name]).count() == 0 and views[name].exceptAll(back).count() == 0


def test_organizer_datasets_hold_only_their_rows(spark, sf001, scratch_dir):
    db = Database.from_exports(spark, sf001)
    first = {r.organizer_id: (r.summary_rows, r.order_rows) for r in roles.publish_organizer_datasets(db, scratch_dir).collect()}
    m = {r.organizer_id: (r.summary_rows, r.order_rows) for r in roles.publish_organizer_datasets(db, scratch_dir).collect()}
    assert first == m
    summary = organizer.groupbuy_summary(db)
    assert sum(v[0] for v in m.values()) == summary.count()
    assert sum(v[1] for v in m.values()) == organizer.groupbuy_orders(db).count()
    one = spark.read.parquet(f"{scratch_dir}/summary/organizer_id=1")
    assert one.count() == m[1][0]


def test_organizer_folders_are_dealt_over_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(roles, "ROWS_PER_FILE", 100)
    # Organizer 0 has half of the orders.
    rows = spark.range(2000).selectExpr("id AS order_id", "IF(id % 2 = 0, 0, id % 50) AS organizer_id")
    roles.write_organizer_folders(rows, scratch_dir)
    tasks = {p.name.split("-")[1] for p in Path(scratch_dir).glob("organizer_id=*/part-*")}
    assert len(tasks) > 1
    assert len(list(Path(scratch_dir).glob("organizer_id=0/part-*"))) > 1
    assert len(list(Path(scratch_dir).glob("organizer_id=7/part-*"))) == 1
    back = spark.read.parquet(scratch_dir).selectExpr("order_id", "CAST(organizer_id AS long) AS organizer_id")
    assert back.count() == 2000 and back.exceptAll(rows).isEmpty()


def test_build_database_rerun_gives_same_manifest_and_data(spark, sf001, scratch_dir):
    from cobuy import jobs

    first = sorted(tuple(r) for r in jobs.build_database(spark, sf001, out_dir=scratch_dir).collect())
    second = sorted(tuple(r) for r in jobs.build_database(spark, sf001, out_dir=scratch_dir).collect())
    assert first == second and len(first) == 21
    assert {r[0] for r in first} == {"member", "organizer", "admin"}
    for role, view, count in first:
        assert spark.read.parquet(f"{scratch_dir}/published/{role}/{view}").count() == count
