import datetime as dt

from staylens import catalog
from staylens.operators.model_drift import defined_columns, target_model_changes


def test_defined_columns():
    ddl = """
    create  table [Shop].[dbo].[Dim Stay] ( [Stay Key] INT IDENTITY(1,1) PRIMARY KEY, price decimal (10, 2) not null,
        primary_code varchar(max), Total AS (a * (b + 1)), price int, CONSTRAINT pk PRIMARY KEY (a, b), check(price > 0), lone );
    CREATE TABLE t(a [int], INDEX ix (a)); Create Table dbo.T (b int); CREATE TABLE never_closed (a int
    """
    assert defined_columns(ddl) == [
        ("dimstay", "staykey", "int"),
        ("dimstay", "price", "decimal(10,2)"),
        ("dimstay", "primary_code", "varchar(max)"),
        ("dimstay", "total", "as(a*(b+1))"),
        ("t", "a", "int"),
    ]
    assert defined_columns("") == []


def test_changes_between_replies(spark):
    day = dt.datetime(2024, 1, 1)
    ddls = {
        9: (0, "CREATE TABLE a (x int, y int); CREATE TABLE b (z int)", None),
        4: (1, None, "no_text"),
        7: (2, "CREATE TABLE a (x bigint, w int) -- , v int)", None),
        3: (3, "SELECT 1", None),
        5: (3, "CREATE TABLE A ([x] INT)", None),
    }
    replies = spark.createDataFrame([(i, day + dt.timedelta(n)) for i, (n, *_) in ddls.items()], "reply_id long, requested_at timestamp")
    extracted = spark.createDataFrame([(i, d, e) for i, (_, d, e) in ddls.items()], "reply_id long, ddl string, error string")
    assert sorted(map(tuple, target_model_changes(replies, extracted).collect())) == [
        (3, 7, "a", "w", "removed", "int", None),
        (3, 7, "a", "x", "removed", "bigint", None),
        (5, 3, "a", "x", "added", None, "int"),
        (7, 9, "a", "w", "added", None, "int"),
        (7, 9, "a", "x", "retyped", "int", "bigint"),
        (7, 9, "a", "y", "removed", "int", None),
        (7, 9, "b", "z", "removed", "int", None),
    ]
    assert target_model_changes(replies, extracted.limit(0)).count() == 0


def test_stored_replies_equal_a_sequential_pass(spark, sf001):
    ddl = {r.reply_id: r.ddl for r in catalog.extract_sql(spark, sf001).where("error IS NULL").collect()}
    replies = spark.read.parquet(f"{sf001}/agent_replies.parquet").orderBy("requested_at", "reply_id").collect()
    want, before = set(), None
    for reply in (r.reply_id for r in replies if r.reply_id in ddl):
        model = {(t, c): kind for t, c, kind in defined_columns(ddl[reply])}
        if before:
            for key in model.keys() | before[1].keys():
                if model.get(key) != before[1].get(key):
                    want.add((reply, before[0], *key, before[1].get(key), model.get(key)))
        before = reply, model
    got = catalog.target_model_changes(spark, sf001).drop("change").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0
